"""Archive jobs agree with their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from rulegrove.plans import archive as A

from conftest import duck_views
from frames import assert_same

CASES = [
    (A.build_examples, A.EXAMPLES_SQL),
    (A.first_post_per_key, A.FIRST_POST_SQL),
    (A.repost_counts, A.REPOST_COUNTS_SQL),
    (A.label_reposts, A.LABEL_AT_THREE_SQL),
    (A.max_reposts, A.MAX_REPOSTS_SQL),
    (A.filter_by_time, A.EXAMPLES_BEFORE_2021_SQL),
    (A.examples_per_batch, A.EXAMPLES_PER_BATCH_SQL),
    (A.class_counts, A.CLASS_COUNTS_SQL),
    (A.holdout_split, A.HOLDOUT_SPLIT_SQL),
    (A.repost_count_distribution, A.REPOST_COUNT_DISTRIBUTION_SQL),
    (A.title_word_count, A.TITLE_WORD_COUNT_SQL),
    (A.extract_features, A.EXTRACT_FEATURES_SQL),
    (A.feature_label_pairs, A.FEATURE_LABEL_PAIRS_SQL),
    (A.repost_delays, A.REPOST_DELAYS_SQL),
    (A.filter_by_class, A.REPOSTED_EXAMPLES_SQL),
    (A.filter_feature_by_class, A.REPOSTED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_views(root), sql)
