"""How many texts reach a Python worker at once; the texts are made up for the test."""

from __future__ import annotations

from rulegrove.lineage import BATCH_CONF, rows_at_once
from rulegrove.llm.toxicity import ToxicityModel, score_toxicity


def test_whole_texts_are_scored_without_arrow_batches(spark, capsys):
    score_toxicity(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), ToxicityModel()).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_python_gets_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.iloc[:1].assign(id=len(batch))

    before = spark.conf.get(BATCH_CONF)
    with rows_at_once(spark, 7):
        found = {r["id"] for r in spark.range(0, 70, 1, 2).mapInPandas(sizes, "id long").collect()}
    assert found == {7} and spark.conf.get(BATCH_CONF) == before
