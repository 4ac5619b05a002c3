"""Backtest, ranking of new images and fitted bins, against plain Python over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rulegrove.operators.fitted_bins import fit_bins
from rulegrove.plans import archive as A
from rulegrove.plans import feed as FD
from rulegrove.plans import learning as L
from rulegrove.plans import outlook as O
from rulegrove.session import job_dir
from rulegrove.sources.tables import read_posts, read_repost_history

import test_tree
from test_backfill import FEATS, holdout
from test_tree import CAT, naive_tree


def use_catalog(monkeypatch, cat):
    """Let the plain Python learner work with the bins of ``cat``."""
    monkeypatch.setattr(test_tree, "CAT", cat)
    monkeypatch.setattr(test_tree, "CATALOG_ROWS", [
        (f.name, f.idx, b, "", lo, hi) for f in cat.features for b, lo, hi in f.ranges])


def judge(leaves, example):
    """(prediction, is_fallback, chance) of one example."""
    for path, n0, n1, label in leaves:
        if all(test_tree.bin_of(f, example[f]) == b for f, b in path):
            return label or 0, label is None, n1 / (n0 + n1) if n0 + n1 else 0.0
    return 0, True, 0.0


def figures(leaves, test):
    """n_test, n_label1, n_wrong, error and auc, the last by comparing all pairs."""
    judged = [(judge(leaves, e), e["label"]) for e in test]
    wrong = sum(p != y for (p, _, _), y in judged)
    ones, zeros = ([c for (_, _, c), y in judged if y == k] for k in (1, 0))
    won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    return (len(test), len(ones), wrong, pytest.approx(wrong / len(test)),
            pytest.approx(won / (len(ones) * len(zeros))) if ones and zeros else None)


def naive_periods(posts, seconds=O.PERIOD_SECONDS):
    by_image = defaultdict(dict)
    for p in posts:
        if p["image_id"] not in (None, -1) and p["unixtime"] is not None:
            by_image[p["image_id"]][p["post_seq"]] = p
    periods = defaultdict(list)
    for image in by_image.values():
        first, *others = sorted(image.values(), key=lambda p: (p["unixtime"], -p["post_seq"]))
        title = first["title"] or ""
        words = len(title.rstrip(" ").split(" ")) if title.rstrip(" ") else int(title == "")
        example = dict(zip(FEATS, (words, first["total_votes"] or 0, first["score"] or 0, first["number_of_comments"] or 0)))
        example["label"] = int(any(p["unixtime"] - first["unixtime"] < seconds for p in others))
        periods[first["unixtime"] // seconds].append(example)
    return periods


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backtest_by_period(spark, request, monkeypatch, which):
    root = request.getfixturevalue(which)
    use_catalog(monkeypatch, L.catalog(spark, root))
    periods = naive_periods(r.asDict() for r in read_posts(spark, root).collect())
    expected = {}
    for p, test in periods.items():
        train = [e for q, es in periods.items() if q <= p - 2 for e in es]
        if train:
            expected[p] = (len(train), *figures(naive_tree(train), test))
    got = {r["period"]: tuple(r)[1:] for r in O.backtest_by_period(spark, root).collect()}
    assert got == expected and got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rank_new_images(spark, request, monkeypatch, which):
    root = request.getfixturevalue(which)
    use_catalog(monkeypatch, L.catalog(spark, root))
    archive = [r.asDict() for r in A.build_examples(spark, root).collect()]
    known = {e["image_id"] for e in archive} | {r["image_id"] for r in read_repost_history(spark, root).collect()}
    leaves = naive_tree(archive)
    new = {r["image_id"]: (r["unixtime"], *judge(leaves, r.asDict()))
           for r in FD.build_examples_from_lines(spark, root).collect() if r["image_id"] not in known}
    chances = sorted((v[3] for v in new.values()), reverse=True)
    expected = {i: (*v, chances.index(v[3]) + 1) for i, v in new.items()}
    got = O.rank_new_images(spark, root).collect()
    assert {r["image_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def naive_cuts(values, m):
    ordered, n = sorted(values), len(values)
    cuts = {min(v for v in set(ordered) if sum(x <= v for x in ordered) * m >= j * n) for j in range(1, m)} if n else set()
    return sorted(cuts - {max(ordered, default=None)})


def test_cuts_with_ties_and_without_examples(spark):
    values = [-5000, -5000, 0, 0, 0, 1, 2, 4096, 9000, 9000, 9001]
    examples = spark.createDataFrame([(v, v * 2, 7, -v) for v in values], ", ".join(f"{f} int" for f in FEATS))
    got = fit_bins(examples, CAT)
    for f, column in zip(FEATS, zip(*[(v, v * 2, 7, -v) for v in values])):
        his = [r[5] for r in got if r[0] == f]
        assert his == [*naive_cuts(column, len(CAT.feature(f).bins)), None]
    assert [r[2:] for r in fit_bins(examples.limit(0), CAT)] == [(0, f"{f.name}_0", None, None) for f in CAT.features]


def test_learn_with_fitted_bins(spark, sf001, monkeypatch):
    train, test = holdout([r.asDict() for r in A.build_examples(spark, sf001).collect()])
    got = {r["catalog"]: tuple(r)[1:] for r in O.learn_with_fitted_bins(spark, sf001).collect()}
    stored = spark.read.parquet(f"{job_dir(spark, 'learn_with_fitted_bins', sf001)}/bin_ranges")
    given = L.catalog(spark, sf001)
    for f in given.features:
        cuts = sorted(r["hi"] for r in stored.where(f"feature = '{f.name}' AND hi IS NOT NULL").collect())
        counts = defaultdict(int)
        for e in train:
            counts[e[f.name]] += 1
        expected, below, j = set(), 0, 1
        for v in sorted(counts):
            below += counts[v]
            while j < len(f.bins) and below * len(f.bins) >= j * len(train):
                expected.add(v)
                j += 1
        assert cuts == sorted(expected - {max(counts)})
    for name, cat in (("given", given), ("fitted", type(given).from_table(stored))):
        use_catalog(monkeypatch, cat)
        leaves = naive_tree(train)
        n_test, _, n_wrong, error, auc = figures(leaves, test)
        assert got[name] == (sum(len(f.bins) for f in cat.features), len(leaves), n_test, n_wrong, error, auc)
