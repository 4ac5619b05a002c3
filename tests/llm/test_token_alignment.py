"""Aligned tokens against both tokenizers over whole texts; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from rulegrove.llm.byte_letters import byte_letters
from rulegrove.llm.token_alignment import align_tokens, aligned_groups

PIECES = [" ", " ", "  ", "\n", "\t", "\r", "a", "b", "é", "ß", "<|endoftext|>", "<s>", "<0x41>", "\x00", "\x1c", "\x85",
          "\xa0", "漢字", "'s", "1", "23", ".", "...", "😀", "ﬁ", "=====", "word", "Another"]


@pytest.fixture(scope="module")
def by_hand():
    """Groups of a text as lists of ids, from both tokenizers' own results."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for b, c in enumerate(byte_letters())}

    def piece(i: int) -> bytes:
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    def groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        bytes_a, bytes_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            return []
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        out, low = [], 0
        for cut in sorted({*ends_a} & {*ends_b}):
            out.append(([i for i, e in zip(a, ends_a) if low < e <= cut], [i for i, e in zip(b, ends_b) if low < e <= cut]))
            low = cut
        return out

    return groups


def test_every_figure_equals_that_of_whole_texts(spark, by_hand):
    rng = random.Random(5)
    texts = [None, "", " ", "  ", "a ", "has ▁ inside", "word " * 900, "=" * 3000, "漢" * 400]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(400)]
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(8, texts[8], "mine"), (None, "a word", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    found = align_tokens(docs, with_groups=True).collect()
    aligned = [(i, by_hand(t)) for i, t, _ in rows]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for _, groups in aligned]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    expected = Counter()
    for (i, groups), own in zip(aligned, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), own.total(),
                  sum(n for p, n in own.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in own.items()),
                  hashlib.sha256(text.encode()).hexdigest() if text else "", text)] += 1
    assert Counter(tuple(r) for r in found) == expected
    assert sum(bool(g) for _, g in aligned) > 200


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_end_where_both_sequences_do():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 60)
        ends = [sorted({*rng.sample(range(1, n + 1), rng.randint(1, n)), n}) for _ in range(2)]
        groups = aligned_groups(*ends)
        assert [ends[0][a - 1] for _, a, _, _ in groups] == [ends[1][b - 1] for *_, b in groups] == sorted({*ends[0]} & {*ends[1]})
        assert groups[0][0] == groups[0][2] == 0 and all(x[1::2] == y[::2] for x, y in zip(groups, groups[1:]))
