"""Repeated passages of few sentences; all texts are made up for the tests."""

from __future__ import annotations

from rulegrove.llm.sentence_dedup import drop_repeated_passages


def test_passages_of_one_or_two_long_sentences_go(spark):
    one = " ".join(f"single{i}" for i in range(55)) + "."
    two = " ".join(f"first{i}" for i in range(9)) + ". Short second one."
    inside = f"began before. {' '.join(f'middle{i}' for i in range(30))}. And ends"
    rows = [(1, f"Own start. {one} Own end."), (2, f"Another start. {one} Another end."),
            (3, f"Third start. {two} Third end."), (4, f"Fourth start. {two} Fourth end."),
            (5, f"This {inside} here."), (6, f"That {inside} elsewhere."), (7, "Short second one. New words.")]
    found = {r["doc_id"]: r for r in drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["text"] for i in (1, 3, 5, 7)] == [rows[i - 1][1] for i in (1, 3, 5, 7)]
    assert found[2]["text"] == "Another start. Another end." and found[2]["first_seen_in"] == [1]
    assert found[4]["text"] == "Fourth start. Fourth end." and found[4]["n_removed"] == 2
    assert found[6]["text"] == "That began before. And ends elsewhere."


def test_passages_of_many_short_sentences_go(spark):
    short = " ".join(f"No{i}." for i in range(60))
    rows = [(1, f"Own start. {short} Own end."), (2, f"Another start. {short} Another end.")]
    found = dict(drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
                 .select("doc_id", "text").collect())
    assert found == {1: rows[0][1], 2: "Another start. Another end."}
