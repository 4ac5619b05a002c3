"""Judging URLs by a list of hosts and path prefixes.

A blocked Bloom filter of the listed entries, whose size is bounded whatever
their number, passes the few URLs that may be listed on to an exact hash join,
which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from rulegrove.llm.columns import Shielded

# Each entry sets BITS bits of one 64-bit word; at most 2**20 words (8 MB) are sent to the executors.
BITS, LEAST_WORDS, MOST_WORDS = 5, 1 << 10, 1 << 20
ADDED = ("host", "path", "rule", "verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``rule`` (a host followed by the start of a path, like
    ``example.org/en/``) and ``verdict`` (``allow`` or ``block``).  A rule fits
    its host and all subdomains if the URL's path starts with the rule's; the
    longest rule wins, and of equal ones ``block``.  Where none fits, ``rule``
    is null and the verdict is ``otherwise``.  Null URLs and those without
    ``://`` have an empty host and path.  Repeated rows are judged each, and
    input columns named like an added one are replaced.
    """
    rules = (rules.where("rule like '%/%'").groupBy("rule").agg(F.max("verdict").alias("verdict")))
    slash = F.instr("rule", "/")
    # The forms that entries have: labels of the host, and length of the path's start.
    forms = rules.select(F.size(F.split(F.substring("rule", F.lit(1), slash - 1), r"\.")).alias("labels"),
                         (F.length("rule") - slash + 1).alias("length")).distinct().collect()
    shielded = Shielded(pages)
    host, path = url_parts(shielded[url])
    judged = (
        shielded.frame.withColumn("host", host).withColumn("path", path)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("entry", F.explode_outer(_possible(_entries(F.col("host"), F.col("path"), forms), bloom_words(rules))))
        .join(rules.withColumnRenamed("rule", "entry"), "entry", "left")
        .groupBy("row").agg(
            *[F.any_value(c).alias(c) for c in [*shielded.frame.columns, "host", "path"]],
            F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("entry"), "entry", "verdict"))).alias("best")))
    return judged.select(*shielded.own(ADDED), "host", "path", F.col("best.entry").alias("rule"),
                         F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def _entries(host: Column, path: Column, forms: list) -> Column:
    """Everything that a listed entry would have to equal in order to fit."""
    labels = F.split(host, r"\.")
    found = [F.when((F.size(labels) >= n) & (F.length(path) >= length), F.concat(
        F.array_join(F.slice(labels, F.size(labels) - n + 1, F.lit(n)), "."), F.substring(path, 1, length)))
        for n, length in forms]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def _word_and_mask(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    bits = hashes.astype(np.uint64)
    mask = np.zeros(len(bits), np.uint64)
    for i in range(BITS):
        mask |= np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
    return ((bits >> np.uint64(40)) % np.uint64(n_words)).astype(np.int64), mask


def bloom_words(rules: DataFrame) -> np.ndarray:
    """The filter: one bit field per word, joined from all entries by Spark."""
    n_words = min(MOST_WORDS, max(LEAST_WORDS, 1 << rules.count().bit_length()))

    @F.pandas_udf("word long, mask long")
    def place(hashes: pd.Series) -> pd.DataFrame:
        word, mask = _word_and_mask(hashes.to_numpy(), n_words)
        return pd.DataFrame({"word": word, "mask": mask.view(np.int64)})

    found = (rules.select(place(F.xxhash64("rule")).alias("x")).groupBy("x.word")
             .agg(F.bit_or("x.mask").alias("mask")).toPandas())
    words = np.zeros(n_words, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return words


def _possible(entries: Column, words: np.ndarray) -> Column:
    """Those of a URL's entries that the filter lets pass."""
    shared = F.transform(entries, lambda e: F.xxhash64(e))

    @F.pandas_udf("array<boolean>")
    def passes(hashes: pd.Series) -> pd.Series:
        lengths = [len(h) for h in hashes]
        flat = np.concatenate([*hashes, np.zeros(0, np.int64)]).astype(np.int64)
        word, mask = _word_and_mask(flat, len(words))
        return pd.Series(np.split((words[word] & mask) == mask, np.cumsum(lengths)[:-1])) if len(lengths) else pd.Series([])

    return F.transform(F.filter(F.arrays_zip(entries.alias("entry"), passes(shared).alias("passes")),
                                lambda x: x["passes"]), lambda x: x["entry"])
