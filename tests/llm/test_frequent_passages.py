"""Removal of repeated sentences against plain Python, with one that most documents hold."""

from __future__ import annotations

import random

from rulegrove.llm.sentence_dedup import drop_repeated_passages


def test_equals_brute_force(spark):
    """Made-up long sentences only, so that every one of them counts by itself."""
    draw = random.Random(3)
    known = [f"Sentence {i} tells at some length what the {i}th witness of the trial saw on the morning in question." for i in range(400)]
    docs = [(d, " ".join([*draw.sample(known, draw.randint(1, 4)), *([known[0]] if d % 3 else [])])) for d in range(500)]
    rows = [*docs, (900, None), (901, ""), (902, known[0])]
    seen, expected = set(), {900: (None, 0), 901: ("", 0)}
    for d, text in [*docs, (902, known[0])]:
        parts = [p + "question." for p in text.split("question.")[:-1]]
        keep = []
        for p in parts:
            if p.strip() not in seen:
                keep.append(p.strip())
            seen.add(p.strip())
        expected[d] = (" ".join(keep), len(parts) - len(keep))
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"] and r["text"].strip(), r["n_removed"]) for r in got} == expected
    assert len(got) == len(rows)


def test_no_documents(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string, n_removed int")).count() == 0
