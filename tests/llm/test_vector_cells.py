"""Near vectors on both sides of a cell's border; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from rulegrove.llm import embedding_dedup
from rulegrove.llm.embedding_dedup import find_near_vectors


def test_pairs_across_borders_are_found_when_few_dimensions_vary(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 64)
    rng = np.random.default_rng(11)
    x = rng.normal(size=(1000, 4)) @ rng.normal(size=(4, 256))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = find_near_vectors(rows).toPandas().set_index("vec_id")["n_links"]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert found.reindex(range(1000)).tolist() == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
