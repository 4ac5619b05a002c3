"""Binning, cell counts, entropies and split ranking agree with their reference SQL."""

from __future__ import annotations

import pytest

from rulegrove.plans import learning as L

from conftest import duck_views
from frames import assert_same

CASES = [
    (L.bin_features, L.BIN_FEATURES_SQL),
    (L.filter_by_bin, L.FILTER_RATING_NEGATIVE_SQL),
    (L.cell_class_counts, L.CELL_CLASS_COUNTS_SQL),
    (L.majority_class, L.MAJORITY_CLASS_SQL),
    (L.entropy, L.ENTROPY_OF_ALL_SQL),
    (L.bin_entropy, L.BIN_ENTROPY_SQL),
    (L.split_scores, L.SPLIT_SCORES_SQL),
    (L.best_split, L.BEST_SPLIT_SQL),
    (L.split_segments, L.SPLIT_SEGMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck_views(root), sql)


def test_root_split_of_text_lines(spark, tmp_path):
    """Made-up submissions in two files: ties go to the largest features, a stray line is dropped."""
    from rulegrove.operators.bins import BinCatalog
    from rulegrove.sources.tables import read_feed_text

    def line(image, time, votes):
        return f'{image},{time},raw,"two words",{votes},id,0,pics,0,0,0,0,user,0,0'

    (tmp_path / "a.txt").write_text("\n".join([line(1, 5, 10), line(2, 5, 900), "no submission"]) + "\n")
    (tmp_path / "b.txt").write_text("\r\n".join([line(1, 5, 800), line(3, 7, 10)]) + "\n")
    cat = BinCatalog.from_rows([("number_words_title", 0, 0, "all", None, None), ("number_words_title", 0, 1, "none", 0, -1),
                                ("attention", 1, 0, "low", None, 99), ("attention", 1, 1, "high", 100, None)])
    got = sorted(tuple(r) for r in L.root_split_of_lines(read_feed_text(spark, str(tmp_path)), cat).collect())
    # Image 1 has label 1 and 800 votes; images 2 and 3 have label 0.
    assert got == [("attention", 0, "low", 1, 0, 0.0), ("attention", 1, "high", 1, 1, 1.0)]
