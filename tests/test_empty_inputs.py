"""Jobs over empty posts and feed tables give their defined empty-input results."""

from __future__ import annotations

import tempfile

import pytest

from rulegrove.plans import archive as A
from rulegrove.plans import backfill as BF
from rulegrove.plans import feed as FD
from rulegrove.plans import learning as L
from rulegrove.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("posts", "daily_posts", "feed_lines", "repost_history"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    for name in ("bin_ranges", "tree_rules"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def test_archive_summaries(spark, empty_root):
    assert [tuple(r) for r in A.max_reposts(spark, empty_root).collect()] == [(None, 0)]
    assert sorted(tuple(r) for r in A.class_counts(spark, empty_root).collect()) == \
        [(0, 0, None), (1, 0, None)]
    assert [tuple(r) for r in L.entropy(spark, empty_root).collect()] == [(0, 0, 1.0)]
    assert A.build_examples(spark, empty_root).count() == 0


def test_learning_on_nothing(spark, empty_root):
    scores = {r["feature"]: r["entropy_sum"] for r in L.split_scores(spark, empty_root).collect()}
    assert scores == {"number_words_title": 2.0, "attention": 3.0, "rating": 3.0,
                      "engagement": 4.0}
    leaves = L.fit_tree(spark, empty_root).collect()
    assert len(leaves) == 6 and all(r["label"] is None for r in leaves)
    assert [r["error"] for r in L.holdout_error(spark, empty_root).collect()] == [None]
    assert L.cell_predictions(spark, empty_root).where("is_fallback").count() == 72


def test_backfill_and_feed_on_nothing(spark, empty_root):
    assert BF.select_champion(spark, empty_root).count() == 0
    assert BF.final_champion_rules(spark, empty_root).count() == 0
    assert BF.champion_over_days(spark, empty_root).count() == 0
    assert BF.next_day_errors(spark, empty_root).count() == 0
    assert A.repost_delays(spark, empty_root).count() == 0
    assert BF.fill_empty_batches(spark, empty_root).count() == 0
    assert FD.micro_batches(spark, empty_root).count() == 0
    counts = {r["reason"]: (r["n_rows"], r["n_line_ids"])
              for r in FD.reject_reason_counts(spark, empty_root).collect()}
    assert counts == {r: (0, 0) for r in ("field_count", "bad_key", "bad_number", "sentinel_key")}
