"""History and feed jobs agree with their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from rulegrove.plans import feed as FD
from rulegrove.plans import history as H
from rulegrove.session import job_dir

from conftest import duck_views
from frames import assert_same

CASES = [
    (H.compact_history, H.COMPACT_HISTORY_SQL),
    (H.merge_repost_counts, H.MERGED_HISTORY_SQL),
    (H.mix_reposts, H.MIXED_EXAMPLES_SQL),
    (H.running_repost_counts, H.RUNNING_COUNTS_SQL),
    (H.mixed_examples_per_batch, H.MIXED_BATCH_EXAMPLES_SQL),
    (FD.parse_submissions, FD.PARSE_SUBMISSIONS_SQL),
    (FD.reject_lines, FD.REJECT_LINES_SQL),
    (FD.reject_reason_counts, FD.REJECT_REASON_COUNTS_SQL),
    (FD.build_examples_from_lines, FD.LINE_EXAMPLES_SQL),
    (FD.feed_replays, FD.FEED_REPLAYS_SQL),
    (FD.micro_batches, FD.MICRO_BATCHES_SQL),
    (FD.batch_counts, FD.BATCH_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_views(root), sql)


def test_running_counts_leave_the_merged_history(spark, sf001):
    H.running_repost_counts(spark, sf001)
    stored = spark.read.parquet(f"{job_dir(spark, 'running_repost_counts', sf001)}/history")
    assert_same(stored, duck_views(sf001), H.MERGED_HISTORY_SQL)
