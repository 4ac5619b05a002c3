"""The Spark ML estimator gives the same tree and predictions as the operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from rulegrove.operators.estimator import BinnedTreeClassifier

from test_tree import CAT, examples_df


def test_fit_and_transform(spark):
    feats = [(5, 100, 10, 5, 1), (5, 100, 10, 5, 1), (5, 100, 10, 5, 0), (5, 2000, 200, 200, 0),
             (2, 700, 10, 0, 1), (2, 700, 10, 0, 0), (2, 2000, 200, 70, 0), (2, 100, -5, 5, 1)]
    df = examples_df(spark, [(0, i + 1, *f) for i, f in enumerate(feats)]).drop("g")
    model = BinnedTreeClassifier(CAT).fit(df)
    assert model.rules.count() == 26
    scored = model.transform(df)
    wrong = scored.where(F.col("prediction") != F.col("label")).count()
    assert wrong == 2
    assert scored.where("is_fallback").select("image_id").orderBy("image_id").collect() == \
        [(5,), (6,)]


def test_one_tree_per_group(spark):
    rows = [(g, i, 5 + g, 100 * i, 10, i % 3, (i + g) % 2) for g in range(3) for i in range(6)]
    df = examples_df(spark, rows)
    model = BinnedTreeClassifier(CAT, groupCols=["g"]).fit(df)
    assert sorted(r["g"] for r in model.rules.select("g").distinct().collect()) == [0, 1, 2]
    assert model.transform(df).count() == len(rows)
