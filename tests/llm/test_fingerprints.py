"""Fingerprints estimate containment, and can be merged; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rulegrove.llm.fingerprints import SHINGLE, contained, fingerprint, kept_hashes, written


def made_up(seed: int, n: int) -> str:
    return "".join(np.random.default_rng(seed).choice(list("abcdefghijklmnopqrstuvwxyz é"), n))


def test_containment_of_a_short_text_in_a_long_one(spark):
    short, long = made_up(1, 4000), made_up(2, 90_000)
    half = short[:2000] + made_up(3, 2000)
    rows = [("inside", short, long[:500] + short + long[500:]), ("half", short, half), ("apart", short, long),
            ("null", None, short), ("empty", "", ""), ("tiny", "ab", "ab"), ("other", "ab", "ba"), ("in nothing", short, None)]
    prints = spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = {r["name"]: r["x"] for r in prints.select("name", contained(F.col("a"), F.col("b")).alias("x")).collect()}
    assert found["inside"] > 0.97 and abs(found["half"] - 0.5) < 0.1 and found["apart"] < 0.01
    assert [found[n] for n in ("null", "empty", "tiny", "other", "in nothing")] == [1, 1, 1, 0, 0]
    sizes = {r["name"]: (r["n"], r["s"]) for r in prints.select("name", F.size("b").alias("n"), written(F.col("b")).alias("s")).collect()}
    assert all(len(s) == 9 * n for n, s in sizes.values()) and sizes["in nothing"] == (0, "")


def test_fingerprints_of_parts_merge_into_that_of_the_whole():
    a, b = made_up(4, 5000).encode(), made_up(5, 300).encode()
    border = kept_hashes(a[1 - SHINGLE:] + b[:SHINGLE - 1])
    merged = set(kept_hashes(a)) | set(kept_hashes(b))
    assert merged <= set(kept_hashes(a + b)) <= merged | set(border)


def test_no_rows(spark):
    assert spark.createDataFrame([], "a string").select(fingerprint(F.col("a"))).count() == 0
