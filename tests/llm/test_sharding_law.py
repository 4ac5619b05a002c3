"""Over many seeds, every row reaches every slot equally often."""

from __future__ import annotations

import numpy as np
import pytest

from rulegrove.llm import sharding
from rulegrove.llm.sharding import shuffle_into_shards


def test_every_slot_is_equally_likely(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 4)
    # Unequal blocks; the last two rows are equal.
    rows = spark.createDataFrame([(min(i, 10), "mine") for i in range(12)], "k long, slot string").repartitionByRange(3, "k").coalesce(2)
    seen, seeds = np.zeros((11, 12)), 24
    for seed in range(seeds):
        found = shuffle_into_shards(rows, 3, "k", seed=seed * 17).collect()
        assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(3) for i in range(4)]
        for r in found:
            seen[r["k"], r["shard"] * 4 + r["slot"]] += 1
    expected = np.full(11, seeds / 12)
    expected[10] *= 2
    # Chi-squared with 110 degrees of freedom: under 175 in all but one of ten thousand cases.
    assert ((seen - expected[:, None]) ** 2 / expected[:, None]).sum() < 175


def test_no_row_is_lost_among_many_repeats(spark):
    df = spark.range(0, 20_000, 1, 7).selectExpr("if(id % 3 = 0, 5, id) as k", "cast(null as string) as t")
    found = shuffle_into_shards(df, 16, "k")
    assert sorted(r["k"] for r in found.select("k").collect()) == sorted(r["k"] for r in df.select("k").collect())
    slots = found.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert {r["max(slot)"] + 1 for r in slots} == {1250} == {r["count(1)"] for r in slots}


@pytest.mark.parametrize("n", [0, 1, 5])
def test_fewer_rows_than_shards(spark, n):
    assert shuffle_into_shards(spark.range(n), 8, "id").count() == n
