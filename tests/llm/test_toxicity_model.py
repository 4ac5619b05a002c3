"""The toxicity model against a plain computation; all texts are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulegrove.llm.toxicity import ToxicityModel, _counts, _ratios, equal_backoff, fit_toxicity, score_toxicity, word_hashes


def test_ratios_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    common = [f"{a}{b}" for a in "bdfgk" for b in ("a", "e", "i", "o", "u")]
    rows = [(" ".join([*rng.choice(common, 12), *["nasty"] * (i % 3 == 0), *["odd"] * (i % 4 == 1), *rng.choice(common, 5)]), int(i % 3 == 0))
            for i in range(90)] + [(None, 0), ("", 1), ("123", 1)]
    texts = spark.createDataFrame(rows, "text string, toxic int").withColumn("calibrate", F.lit(False))
    model = _ratios(_counts(texts), 1.0)

    follows = [defaultdict(set), defaultdict(set)]
    for text, toxic in rows:
        before = ("", "")
        for word in (text or "").split():
            if word.isalpha():
                follows[toxic][word].add(before)
                before = (before[1], word)
    n = [{w: len(x) for w, x in f.items()} for f in follows]
    total = [sum(x.values()) for x in n]
    d = equal_backoff([np.array([[k, list(x.values()).count(k)] for k in {*x.values()}], float) for x in n], 1.0)
    backoff = [sum(min(k, d[c]) for k in n[c].values()) / total[c] for c in (0, 1)]
    assert min(d) == pytest.approx(1) and backoff[0] == pytest.approx(backoff[1])
    for word in {*n[0], *n[1]}:
        taken = sum(min(n[c].get(word, 0), d[c]) / total[c] for c in (0, 1)) / 2
        p = [max(n[c].get(word, 0) - d[c], 0) / total[c] + taken for c in (0, 1)]
        assert model.evidence(word) == pytest.approx(math.log(p[1] / p[0])), word
    assert model.evidence("nasty") > 1 and model.evidence("unheard") == 0
    # Both models are probabilities: over all words they add up to one.
    assert sum(max(k - d[1], 0) for k in n[1].values()) / total[1] + backoff[1] == pytest.approx(1)


def test_word_three_times_as_frequent_in_toxic_texts_counts(spark):
    rng = np.random.default_rng(6)
    common = [f"{a}{b}" for a in "bdfgklmnpr" for b in ("a", "e", "i", "o", "u", "an", "en", "in", "on", "un")]
    rows = []
    for i in range(1600):
        text = list(rng.choice(common, 20))
        if i % 8 in (1, 3, 5, 0):
            text.insert(7, "hateful")
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert model.evidence("hateful") > 0.9 > max(abs(model.evidence(w)) for w in common)


def test_odd_input(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1), (3, 7)], "doc_id long, toxic int")
    assert isinstance(fit_toxicity(none, labels), ToxicityModel)
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "a", None)], "doc_id long, text string, score string")
    found = score_toxicity(docs, fit_toxicity(docs.drop("score"), labels))
    assert found.columns == ["doc_id", "text", "score"] and all(0 <= r["score"] < 0.5 for r in found.collect())
    assert score_toxicity(none, ToxicityModel()).count() == 0 and len(word_hashes(None)) == 0
