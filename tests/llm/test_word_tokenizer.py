"""Ids of words that packing remembers; the texts are made up for the test."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from rulegrove.llm import packing
from rulegrove.llm.packing import WordTokenizer
from rulegrove.llm.remembered import Remembered


@pytest.fixture(scope="module")
def tokens() -> WordTokenizer:
    return WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_capitals_and_marks_need_no_new_ids(tokens):
    asked = []
    compute = tokens.known.compute
    tokens.known.compute = lambda words: asked.extend(words) or compute(words)
    list(tokens.ids(["Harbour harbour, HARBOUR! (harbour", "harbour?! harbour."]))
    assert sorted(asked) == sorted(["harbour", ",", "!", "(harbour", "?!", "."])


def test_ids_are_the_tokenizers_own(tokens):
    parts = ["Word", "don't", "'S", "É", "H̱", "Á", "́", "ΑΣ", "İ", "ß", "½", "12", "кот", "漢字", "🙂", "”", "…", ".", ",", "?!",
             "***", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", ">", " ", " ", " ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "​", "　", "\x00"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    whole = [array("I", tokens.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert list(tokens.ids([None, *texts])) == [b"", *whole]


def test_words_of_a_large_vocabulary_are_remembered(tokens, monkeypatch):
    asked = []
    monkeypatch.setattr(tokens, "known", Remembered(lambda words: asked.extend(words) or [b"1234"] * len(words), packing.REMEMBERED))
    texts = [" ".join(f"w{i}" for i in range(first, first + 175)) for first in range(0, 350_000, 175)]
    for _ in range(2):
        assert sum(map(len, tokens.ids(texts))) == 4 * 350_000
    assert len(asked) == 350_000
