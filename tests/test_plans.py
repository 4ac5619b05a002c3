"""Physical plans stay in the JVM, read only needed columns and push filters down."""

from __future__ import annotations

import pytest

from rulegrove.plans import archive as A
from rulegrove.plans import learning as L

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
               "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_posts_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(A.build_examples(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema: "):]
        for unused in ("username", "subreddit", "reddit_id", "rawtime", "upvotes", "downvotes",
                       "localtime", "arrived_at"):
            assert unused not in schema
        assert "IsNotNull(image_id)" in line


def test_holdout_split_scans_posts_once(spark, sf001, monkeypatch):
    from rulegrove.operators import batch_learning

    scans = []

    def counting(df, keep=False):
        scans.append(plan_text(df).count("posts.parquet"))
        return cut(df, keep)

    cut = batch_learning.cut_lineage
    monkeypatch.setattr(batch_learning, "cut_lineage", counting)
    assert "posts.parquet" not in plan_text(L.holdout_error(spark, sf001))
    assert sum(scans) == 1
