"""How many ids a packing task holds at once; the texts are made up for the test."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pandas as pd

from rulegrove.llm import packing


def test_ids_leave_a_task_for_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(packing, "TEXTS_AT_ONCE", 10)
    cut = packing._cut_into_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4, 1, "text", ["doc_id"], True)
    batch = pd.DataFrame({"doc_id": range(35), "text": ["one two three four five"] * 35})
    found = list(cut(iter([batch])))
    assert [out["doc_id"].nunique() for out in found] == [10, 10, 10, 5]
    every = pd.concat(found)
    assert every["doc_id"].drop_duplicates().tolist() == list(range(35))
    assert all(sorted(x["nth"]) == list(range(len(x))) for _, x in every.groupby("length"))
