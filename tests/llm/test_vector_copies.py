"""How much is stored to compare vectors that are near few others; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from rulegrove.llm import embedding_dedup
from rulegrove.llm.embedding_dedup import find_near_vectors


def test_each_vector_is_stored_once_however_many_cells_it_borders(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 50)
    cut, stored = embedding_dedup.cut_lineage, []

    def counted(df, keep=False):
        out = cut(df, keep)
        if "packed" in out.columns:
            stored.append(out.agg({"packed": "count"}).first()[0] if "ids" not in out.columns else
                          sum(len(r["ids"]) // 8 for r in out.select("ids").collect()))
        return out

    monkeypatch.setattr(embedding_dedup, "cut_lineage", counted)
    # Directions without clusters: every vector lies close to the borders of most cells.
    x = np.random.default_rng(3).normal(size=(1000, 64)).astype(np.float32)
    x[500:510] = x[:10] * 3
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = find_near_vectors(rows).toPandas().set_index("vec_id")
    assert found["n_links"].sum() == 20 and found.loc[500:509, "component_id"].tolist() == list(range(10))
    assert stored and max(stored) <= 1000
