"""The sharding job moves whole documents, not figures drawn from them."""

from __future__ import annotations

from rulegrove.llm import jobs


def test_whole_documents_are_shuffled(spark, sf001, monkeypatch):
    shuffled, shuffle = [], jobs.shuffle_into_shards
    monkeypatch.setattr(jobs, "shuffle_into_shards", lambda df, *rest: shuffled.append(df) or shuffle(df, *rest))
    found = jobs.sharded_documents(spark, sf001)
    docs = jobs.read(spark, sf001, "documents")
    assert shuffled[0].columns == docs.columns and found.count() == docs.count()
