"""How texts reach the toxicity model; all texts are made up for the test."""

from __future__ import annotations

from rulegrove.llm import toxicity
from rulegrove.llm.toxicity import fit_toxicity


def test_texts_are_not_shuffled_to_their_labels(spark, monkeypatch, capsys):
    count, plans = toxicity._counts, []

    def explained(texts):
        texts.explain()
        plans.append(capsys.readouterr().out)
        return count(texts)

    monkeypatch.setattr(toxicity, "_counts", explained)
    docs = spark.createDataFrame([(i, f"some words {'vile' * (i % 2)}") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Inputs of this size would be broadcast anyway, large ones are not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fit_toxicity(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]
