"""A toxic word in few texts, with classes of equal size; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from rulegrove.llm.toxicity import fit_toxicity, score_toxicity


def test_rare_toxic_words_count_when_classes_are_equal(spark):
    rng = np.random.default_rng(2)
    common = [f"{a}{b}" for a in "bdfgklmnpr" for b in ("a", "e", "i", "o", "u", "an", "en", "in", "on", "un")]
    rows = []
    for i in range(1200):
        text = list(rng.choice(common, 20))
        if i % 2:
            text[5:5] = ["rareinsult" if i % 60 == 1 else "vileword"]
        rows.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = [(i, " ".join([*rng.choice(common, 10), *["rareinsult"] * (i % 2), *rng.choice(common, 10)])) for i in range(100)]
    found = score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).toPandas()
    assert ((found["score"] >= 0.5) == (found["doc_id"] % 2 == 1)).mean() >= 0.9
