"""Final tables of the streaming jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from rulegrove.streaming import jobs as J

from conftest import duck_views
from frames import assert_same

CASES = [
    (J.stream_ingest_submissions, J.STREAM_INGEST_SQL),
    (J.stream_reject_counts, J.STREAM_REJECT_COUNTS_SQL),
    (J.stream_dedup_submissions, J.STREAM_DEDUP_SQL),
    (J.stream_reject_lines, J.STREAM_REJECT_LINES_SQL),
    (J.stream_repost_counts, J.STREAM_REPOST_COUNTS_SQL),
    (J.stream_history_upsert, J.STREAM_HISTORY_SQL),
    (J.stream_examples_per_batch, J.STREAM_EXAMPLES_SQL),
    (J.stream_cell_counts, J.STREAM_CELL_COUNTS_SQL),
    (J.stream_score_lines, J.STREAM_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_views(root), sql)
