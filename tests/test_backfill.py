"""Per-batch learning against a plain Python learner over the same examples."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rulegrove.plans import archive as A
from rulegrove.plans import backfill as BF

from test_champion_split_parse import sequential_champion
from test_tree import bin_of, naive_tree

FEATS = ("number_words_title", "attention", "rating", "engagement")


def holdout(examples):
    h = {e["image_id"]: ((e["image_id"] % 2147483647) * 1103515245) % 2147483647 for e in examples}
    ordered = sorted(examples, key=lambda e: (h[e["image_id"]], e["image_id"]))
    n_train = len(ordered) * 80 // 100
    return ordered[:n_train], ordered[n_train:]


def naive_predict(leaves, example):
    bins = {f: bin_of(f, example[f]) for f in FEATS}
    for path, _, _, label in leaves:
        if all(bins[f] == b for f, b in path):
            return 0 if label is None else label
    return 0


@pytest.fixture(scope="module")
def naive_batches(spark, sf001):
    rows = A.examples_per_batch(spark, sf001).collect()
    batches = defaultdict(list)
    for r in rows:
        batches[r["batch_id"]].append(r.asDict())
    out = {}
    for b, exs in batches.items():
        train, test = holdout(exs)
        leaves = naive_tree(train)
        out[b] = (train, test, leaves)
    return out


def test_retrain_per_batch(spark, sf001, naive_batches):
    got = {r["batch_id"]: r for r in BF.retrain_per_batch(spark, sf001).collect()}
    assert set(got) == set(naive_batches)
    for b, (train, test, leaves) in naive_batches.items():
        wrong = sum(naive_predict(leaves, e) != e["label"] for e in test)
        r = got[b]
        assert (r["n_train"], r["n_test"], r["n_rules"], r["n_wrong"]) == \
            (len(train), len(test), len(leaves), wrong), b


def test_fit_tree_per_batch(spark, sf001, naive_batches):
    got = defaultdict(set)
    for r in BF.fit_tree_per_batch(spark, sf001).collect():
        path = tuple((s["feature"], s["bin_idx"]) for s in r["path"])
        got[r["batch_id"]].add((path, r["n0"], r["n1"], r["label"]))
    for b, (_, _, leaves) in naive_batches.items():
        assert got[b] == leaves, b


def test_select_champion(spark, sf001, naive_batches):
    order = sorted(naive_batches)
    wrong, n_test = {}, {}
    for b in order:
        test = naive_batches[b][1]
        n_test[b] = len(test)
        for m in order:
            if m <= b:
                wrong[(m, b)] = sum(naive_predict(naive_batches[m][2], e) != e["label"]
                                    for e in test)
    expected = sequential_champion(order, wrong, n_test)
    got = {r["batch_id"]: (r["error"], r["champion_error"], r["champion_batch_id"], r["promoted"])
           for r in BF.select_champion(spark, sf001).collect()}
    assert got == expected
    last = expected[order[-1]][2]
    rules = BF.final_champion_rules(spark, sf001).collect()
    assert {r["champion_batch_id"] for r in rules} == {last}
    assert len(rules) == len(naive_batches[last][2])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_root_split_per_batch_matches_reference_sql(spark, request, which):
    from conftest import duck_views
    from frames import assert_same

    root = request.getfixturevalue(which)
    assert_same(BF.root_split_per_batch(spark, root), duck_views(root),
                BF.ROOT_SPLIT_PER_BATCH_SQL)


def test_tree_depth_profile_and_tenure(spark, sf001, naive_batches):
    profile = BF.tree_depth_profile(spark, sf001).collect()
    per_batch = defaultdict(int)
    for r in profile:
        per_batch[r["batch_id"]] += r["n_leaves"]
    assert dict(per_batch) == {b: len(v[2]) for b, v in naive_batches.items()}
    tenure = BF.champion_tenure(spark, sf001).collect()
    assert sum(r["n_batches"] for r in tenure) == len(naive_batches)
    starts = sorted(r["champion_batch_id"] for r in tenure)
    for r in tenure:
        later = [s for s in starts if s > r["champion_batch_id"]]
        assert r["replaced_at"] == (later[0] if later else None)


def test_champion_in_short_stretches_equals_one_pass(spark, sf001, naive_batches):
    run = BF.batch_run(spark, sf001)
    cat = BF.catalog(spark, sf001)
    whole = {r["batch_id"]: tuple(r) for r in BF.champion_table(run, cat).collect()}
    short = {r["batch_id"]: tuple(r) for r in BF.champion_table(run, cat, stretch=37).collect()}
    assert short == whole
    assert len(whole) == len(naive_batches)


def test_fill_empty_batches(spark, sf001, naive_batches):
    rows = {r["batch_id"]: r for r in BF.fill_empty_batches(spark, sf001).collect()}
    ids = sorted(rows)
    assert ids == list(range(ids[0], ids[-1] + 1))
    for b, r in rows.items():
        if b in naive_batches:
            train, test, leaves = naive_batches[b]
            wrong = sum(naive_predict(leaves, e) != e["label"] for e in test)
            assert r["status"] == "ok" and r["error"] == pytest.approx(wrong / len(test))
        elif r["status"] == "empty":
            assert r["error"] == 1.0
        else:
            assert r["status"] == "no_valid_rows" and r["error"] is None


def test_champion_over_days(spark, sf001):
    batches = defaultdict(list)
    for r in A.batch_examples(spark, sf001, "daily_posts").collect():
        batches[r["batch_id"]].append(r.asDict())
    champion, expected = None, {}
    for b in sorted(batches):
        train, test = holdout(batches[b])
        tree = naive_tree(train)
        errors = [None if t is None else sum(naive_predict(t, e) != e["label"] for e in test) / len(test)
                  for t in (tree, champion and champion[1])]
        promoted = champion is None or errors[0] < errors[1]
        champion = (b, tree) if promoted else champion
        expected[b] = (*errors, champion[0], promoted)
    got = {r["batch_id"]: tuple(r)[1:] for r in BF.champion_over_days(spark, sf001).collect()}
    assert got == expected


def test_next_day_errors(spark, sf001):
    days = defaultdict(list)
    for r in A.day_examples(spark, sf001).collect():
        days[r["day"]].append(r.asDict())
    order, expected = sorted(days), set()
    for day, following in zip(order, order[1:]):
        tree, test = naive_tree(days[day]), days[following]
        wrong = sum(naive_predict(tree, e) != e["label"] for e in test)
        expected.add((day, following, len(days[day]), len(test), sum(e["label"] for e in test), wrong, wrong / len(test)))
    assert {tuple(r) for r in BF.next_day_errors(spark, sf001).collect()} == expected
