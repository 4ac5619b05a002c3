"""The tree learner against hand-worked cases and a brute-force recursive version."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rulegrove.operators.bins import BinCatalog, bin_features
from rulegrove.operators.cells import cell_class_counts
from rulegrove.operators.scoring import cell_code_counts, cell_map, wrong_counts
from rulegrove.operators.splits import bin_entropy, split_scores
from rulegrove.operators.tree import grow_trees

# The learner's bin catalog: (feature, feature_idx, bin_idx, bin_name, lo, hi).
CATALOG_ROWS = [
    ("number_words_title", 0, 0, "title_in_range", 4, 16),
    ("number_words_title", 0, 1, "title_outside_range", None, 3),
    ("number_words_title", 0, 1, "title_outside_range", 17, None),
    ("attention", 1, 0, "attention_first_range", None, 500),
    ("attention", 1, 1, "attention_second_range", 501, 999),
    ("attention", 1, 2, "attention_third_range", 1000, None),
    ("rating", 2, 0, "rating_negative", None, -1),
    ("rating", 2, 1, "rating_first_range", 0, 99),
    ("rating", 2, 2, "rating_second_range", 100, None),
    ("engagement", 3, 0, "engagement_zero", 0, 0),
    ("engagement", 3, 1, "engagement_first_range", 1, 50),
    ("engagement", 3, 2, "engagement_second_range", 51, 100),
    ("engagement", 3, 3, "engagement_third_range", 101, None),
]
CAT = BinCatalog.from_rows(CATALOG_ROWS)
EX_SCHEMA = ("g long, image_id long, number_words_title int, attention int, rating int, "
             "engagement int, label int")


def examples_df(spark, rows):
    return spark.createDataFrame(rows, EX_SCHEMA)


def grow(spark, rows, groups=None):
    binned = bin_features(examples_df(spark, rows), CAT)
    cells = cell_class_counts(binned, CAT, ["g"])
    groups_df = spark.createDataFrame([(g,) for g in (groups or sorted({r[0] for r in rows}))],
                                      "g long")
    return grow_trees(cells, groups_df, CAT, ["g"]), binned


def leaf_set(leaves_df, g):
    out = set()
    for r in leaves_df.where(F.col("g") == g).collect():
        path = tuple((s["feature"], s["bin_idx"]) for s in r["path"])
        out.add((path, r["n0"], r["n1"], r["label"]))
    return out


# -- brute force -------------------------------------------------------------

def bin_of(feature, value):
    for name, _, b, _, lo, hi in CATALOG_ROWS:
        if name == feature and (lo is None or value >= lo) and (hi is None or value <= hi):
            return b
    return None


def entropy(n0, n1):
    n = n0 + n1
    if n == 0:
        return 1.0
    return -sum((c / n) * math.log2(c / n) for c in (n0, n1) if c > 0)


def naive_tree(examples):
    """Recursive learner written straight from the rules."""
    feats = [(f.name, f.idx, f.bins) for f in CAT.features]
    rows = [({f: bin_of(f, ex[f]) for f, _, _ in feats}, ex["label"]) for ex in examples]
    leaves = set()

    def counts(rs):
        return sum(1 for _, y in rs if y == 0), sum(1 for _, y in rs if y == 1)

    def grow_node(path, rs, depth):
        used = {f for f, _ in path}
        free = [(f, i, bins) for f, i, bins in feats if f not in used]

        def score(item):
            f, i, bins = item
            return (round(sum(entropy(*counts([r for r in rs if r[0][f] == b])) for b in bins), 9), i)

        f, _, bins = min(free, key=score)
        for b in bins:
            child = [r for r in rs if r[0][f] == b]
            n0, n1 = counts(child)
            d = depth + 1
            p = path + ((f, b),)
            if d == len(feats):
                leaves.add((p, n0, n1, None if n0 == n1 else int(n1 > n0)))
            elif d >= 2 and n0 == n1:
                leaves.add((p, n0, n1, None))
            else:
                grow_node(p, child, d)

    grow_node((), rows, 0)
    return leaves


# -- hand-worked cases -----------------------------------------------------------

def test_split_rule_is_unweighted_entropy_sum(spark):
    rows = [(0, i, 5, 100, 10, 0, 0) for i in range(3)] + [(0, 3, 5, 100, 10, 5, 1)]
    binned = bin_features(examples_df(spark, rows), CAT)
    cells = cell_class_counts(binned, CAT, ["g"])
    groups = spark.createDataFrame([(0,)], "g long")
    scores = {r["feature"]: (r["entropy_sum"], r["rank"])
              for r in split_scores(bin_entropy(cells, groups, CAT, ["g"]), ["g"]).collect()}
    assert scores["number_words_title"][0] == pytest.approx(1.811278, abs=1e-6)
    assert scores["engagement"][0] == pytest.approx(2.0)
    assert scores["attention"][0] == pytest.approx(2.811278, abs=1e-6)
    assert scores["rating"][0] == pytest.approx(2.811278, abs=1e-6)
    assert scores["number_words_title"][1] == 1


def test_whole_tree_on_eight_examples(spark):
    feats = [(5, 100, 10, 5, 1), (5, 100, 10, 5, 1), (5, 100, 10, 5, 0), (5, 2000, 200, 200, 0),
             (2, 700, 10, 0, 1), (2, 700, 10, 0, 0), (2, 2000, 200, 70, 0), (2, 100, -5, 5, 1)]
    rows = [(0, i + 1, *f) for i, f in enumerate(feats)]
    tree, binned = grow(spark, rows)
    leaves = tree.leaves.collect()
    depths = sorted(r["depth"] for r in leaves)
    assert len(leaves) == 26
    assert depths.count(2) == 2 and depths.count(3) == 8 and depths.count(4) == 16
    assert {tuple(s["feature"] for s in r["path"]) for r in leaves if r["depth"] == 4} == \
        {("rating", "number_words_title", "attention", "engagement")}
    classed = {tuple((s["feature"][0], s["bin_idx"]) for s in r["path"]): r["label"]
               for r in leaves if r["label"] is not None}
    assert classed == {
        (("r", 0), ("n", 1), ("a", 0), ("e", 1)): 1,
        (("r", 1), ("n", 0), ("a", 0), ("e", 1)): 1,
        (("r", 2), ("n", 0), ("a", 2), ("e", 3)): 0,
        (("r", 2), ("n", 1), ("a", 2), ("e", 2)): 0,
    }
    cmap = cell_map(tree.leaves, CAT, ["g"])
    errs = wrong_counts(cell_code_counts(binned, CAT, ["g"]), cmap, CAT, ["g"], ["g"]).collect()[0]
    assert errs["n_wrong"] / errs["n_examples"] == pytest.approx(0.25)


def test_empty_training_set_still_gives_a_tree(spark):
    rows = [(1, 1, 5, 100, 10, 5, 1)]
    tree, _ = grow(spark, rows, groups=[0, 1])
    empty = leaf_set(tree.leaves, 0)
    assert len(empty) == 6
    assert all(label is None and n0 == n1 == 0 for _, n0, n1, label in empty)
    assert {p[:2] for p, *_ in empty} == {(("number_words_title", t), ("attention", a))
                                          for t in (0, 1) for a in (0, 1, 2)}


# -- brute force over many random groups at once ----------------------------------

def random_examples(rng, n):
    out = []
    for _ in range(n):
        out.append({
            "number_words_title": rng.choice([0, 2, 5, 16, 17, 30]),
            "attention": rng.choice([0, 500, 501, 999, 1000, 5000]),
            "rating": rng.choice([-3, -1, 0, 99, 100, 400]),
            # -1 falls in no engagement bin.
            "engagement": rng.choice([-1, 0, 1, 50, 51, 100, 101, 900]),
            "label": rng.choice([0, 1]),
        })
    return out


def test_matches_brute_force_on_random_groups(spark):
    rng = random.Random(7)
    groups = {g: random_examples(rng, rng.choice([0, 1, 2, 5, 12, 40])) for g in range(24)}
    rows = [(g, i, e["number_words_title"], e["attention"], e["rating"], e["engagement"],
             e["label"]) for g, exs in groups.items() for i, e in enumerate(exs)]
    tree, _ = grow(spark, rows, groups=sorted(groups))
    leaves = tree.leaves.cache()
    for g, exs in groups.items():
        assert leaf_set(leaves, g) == naive_tree(exs), f"group {g}"


def test_leaves_cover_every_cell_once(spark):
    rng = random.Random(11)
    exs = random_examples(rng, 60)
    rows = [(0, i, e["number_words_title"], e["attention"], e["rating"], e["engagement"],
             e["label"]) for i, e in enumerate(exs)]
    tree, _ = grow(spark, rows)
    cmap = cell_map(tree.leaves, CAT, ["g"]).where(
        (F.col("c_engagement") >= 0) & (F.col("c_rating") >= 0)
        & (F.col("c_attention") >= 0) & (F.col("c_number_words_title") >= 0))
    assert cmap.count() == 72
    assert cmap.where("is_fallback").count() == cmap.where("prediction = 0 AND is_fallback").count()
