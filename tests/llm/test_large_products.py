"""Search by inner product with ties, repeated rows and scores beyond double precision."""

from __future__ import annotations

import math
import random

import pytest

from rulegrove.llm.topk_search import top_products


def brute_force(vectors, k, scale=64):
    """Whole-number products of every query with every other id, in plain Python."""
    usable = {i: [math.floor(scale * x) for x in v] for i, v in vectors}
    found = set()
    for q in (i for i in usable if i % 20 == 0):
        scores = sorted((-min(max(sum(a * b for a, b in zip(usable[q], v)), -2**63), 2**63 - 1), i)
                        for i, v in usable.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("sizes", [[1.0], [1.0, 1e8], [1e6, 3e7, 1e9], [1.0, 1e12, 1e30]],
                         ids=["small", "one large", "beyond doubles", "beyond longs"])
def test_equals_brute_force(spark, sizes):
    draw = random.Random(len(sizes))
    vectors = [(i, [draw.uniform(-1, 1) * (sizes[0] if i % 37 else draw.choice(sizes)) for _ in range(6)])
               for i in range(300)]
    vectors += [(1000 + i, v) for i, (_, v) in enumerate(vectors[:40])]  # ties
    rows = [*vectors, *vectors[:5], (2000, None), (2001, [math.nan] * 6), (2002, [math.inf] + [0.0] * 5)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0", k=7)
    assert {tuple(r) for r in got.collect()} == brute_force(vectors, 7)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_products(none, "id % 20 = 0").count() == 0
