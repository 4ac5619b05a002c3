"""Budgets of a mixture at and beyond the limit of repetition."""

from __future__ import annotations

import pytest

from rulegrove.llm.mixing import mix_sources


def test_budget_within_and_beyond_the_limit(spark):
    docs = spark.createDataFrame([(i, "a few words", "one" if i % 4 else "two") for i in range(40)],
                                 "doc_id long, text string, source string")
    tokens = 40 * 4
    assert mix_sources(docs, max_repeats=2.0, budget_tokens=2 * tokens).count() == 80
    with pytest.raises(ValueError, match="passes"):
        mix_sources(docs, max_repeats=2.0, budget_tokens=3 * tokens)
