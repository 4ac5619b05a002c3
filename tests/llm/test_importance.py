"""Drawing by likeness against a plain computation; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rulegrove.llm.importance import importance, resample, runs, runs_over_lines, words_of

SCHEMA = "doc_id long, text string, rank string"
SHARED = "The same line, again and again"
TEXTS = [
    None, "", "\n\n", "one", "Été À 42 foo_bar", "a b\nc\n\nd e f\ng", f"{SHARED}\n{SHARED}\nown words here",
    *[f"{SHARED}\nnumber {i} of the other texts\n{'more and more ' * (i % 7)}" for i in range(60)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    rows += [rows[20], rows[20], (None, TEXTS[30], None), (None, TEXTS[30], None), (None, None, None), (7, "another text " * 9, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def features(text: str | None, longest: int) -> list[int]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [zlib.crc32(" ".join(words[i:i + k]).encode()) % 500
            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_equal_a_plain_computation(spark, docs, longest):
    target = [None, "", "number 3 of the\nother texts"]
    found = importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500,
                       percent=30, least_words=5)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    s = Counter(f for _, t in rows for f in features(t, longest))
    t = Counter(f for x in target for f in features(x, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    scored = []
    for i, text in rows:
        own = features(text, longest)
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(features(text, 1)), len(own), weight,
                       weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    assert Counter(tuple(r) for r in found.drop("text_key", "rank").collect()) == Counter(scored)
    order = sorted((-x[4], x[0] is None, x[0] or 0) for x in scored if x[1] >= 5)
    drawn = found.where("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in drawn] == list(range(1, 30 * len(order) // 100 + 1))
    assert [(-r["score"], r["doc_id"]) for r in drawn] == [(x[0], None if x[1] else x[2]) for x in order[:len(drawn)]]


def test_drawn_documents_keep_their_columns(spark, docs):
    target = spark.createDataFrame([("number 3",)], "text string")
    found = resample(docs.withColumnRenamed("rank", "source"), target, percent=50).collect()
    assert found and [*found[0].asDict()] == ["doc_id", "text", "source", "weight", "score", "rank"]
    assert sorted(r["rank"] for r in found) == list(range(1, len(found) + 1))
    assert resample(docs, target, percent=100, least_words=0).count() == docs.count()


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance(nothing, docs).count() == 0
    assert importance(docs, nothing).count() == docs.count()


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_runs_within_and_over_lines_are_all_runs(longest):
    for text in [b"a b\nc\n\nd e f\ng", b"a\nb\nc\nd", b"one two three four five\nsix seven eight nine ten\n", b"", b"\n"]:
        parts = [r for line in text.split(b"\n") for r in runs(words_of(line), longest)]
        assert Counter(parts + runs_over_lines(text, longest)) == Counter(runs(words_of(text), longest))
