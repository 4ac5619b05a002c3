"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes.  Where a token of each ends, the
text can be cut; tokens between two neighbouring cuts form a group, and all
tokens of a group are linked.  Cuts are found by dividing: a common end near
the middle is located by bisection, and both halves are divided in turn; an
interval without one is a group.

A space after another character is always a cut, so texts are taken apart
there first and each different stretch is aligned once per worker.  How many
documents link a pair of ids is counted by Spark over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.byte_letters import byte_letters
from rulegrove.llm.columns import Shielded
from rulegrove.llm.remembered import Remembered

# Both tokenizers part words here: a space after a character that is no white space.
CUT, LONG_SPACE = re.compile(r"(?<=\S)(?= )"), re.compile(r"\s ")
# How the byte-level tokenizer parts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Stretches that each Python worker remembers, and documents that it returns at a time.
REMEMBERED, TEXTS_AT_ONCE = 200_000, 500
# Pairs that make up at least this part of all links of documents are sent to every task:
# there are at most so many.  No other pair is frequent enough to fill a task.
FREQUENT = 200_000
FIGURES = ("n_a", "n_b", "n_groups", "n_links")
ADDED = (*FIGURES, "n_best", "count_sum", "groups_sha256", "groups")
# Links of a group that aren't worth counting up before they are kept.
FEW = 32
# A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32


def aligned_groups(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Groups of two token sequences that end together, as (from a, to a, from b, to b).

    ``ends_a`` and ``ends_b`` are the tokens' ends in bytes, ascending.
    """
    if len(ends_a) == len(ends_b) and ends_a == ends_b:
        return [(i, i + 1, i, i + 1) for i in range(len(ends_a))]
    groups, open_ = [], [(0, len(ends_a), 0, len(ends_b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        cut = _common_end(ends_a, ends_b, a0, a1, b0, b1) if a1 - a0 > 1 and b1 - b0 > 1 else None
        if cut is None:
            groups.append((a0, a1, b0, b1))
        else:
            a, b = cut
            open_ += [(a, a1, b, b1), (a0, a, b0, b)]
    return groups


def _common_end(ends_a, ends_b, a0: int, a1: int, b0: int, b1: int) -> tuple[int, int] | None:
    """How many tokens of each side come before the common end nearest the middle, if there is any inside."""
    middle = (a0 + a1) // 2
    for step in range(a1 - a0):
        a = middle + (step + 1) // 2 * (1 if step % 2 else -1)
        if a0 < a < a1:
            b = bisect_left(ends_b, ends_a[a - 1], b0, b1 - 1)
            if b < b1 - 1 and ends_b[b] == ends_a[a - 1]:
                return a, b + 1
    return None


class Aligner:
    """Aligns whole texts by a byte-level tokenizer (a) and a SentencePiece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        import tiktoken

        letters = {c: b for b, c in enumerate(byte_letters())}
        with open(path_a, encoding="utf-8") as file:
            found = json.load(file)
        special = {t["content"] for t in found["added_tokens"]}
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in found["model"]["vocab"].items()
                 if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.space_b = self.b.piece_to_id("▁")
        self.known = Remembered(self._align_all, REMEMBERED)

    def _align_all(self, parts: list[str]) -> Iterator[tuple]:
        """Each part of a text, without the space before it, aligned."""
        # The model puts a space before every text but an empty one.
        for part, b in zip(parts, self.b.encode(parts, num_threads=1)):
            yield self.align(f" {part}", self.a.encode_ordinary(f" {part}"), b or [self.space_b])

    def align(self, part: str, a: list[int], b: list[int]) -> tuple[bytes, bytes, bytes] | tuple[()]:
        """Figures, groups as text and links of tokens a and b; nothing if they don't spell the part."""
        pieces_a, pieces_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not part.encode("utf-8", "replace") == b"".join(pieces_a) == b"".join(pieces_b):
            return ()
        groups = aligned_groups(list(accumulate(map(len, pieces_a))), list(accumulate(map(len, pieces_b))))
        links, texts, n_links = [], [], 0
        for a0, a1, b0, b1 in groups:
            if a1 - a0 == b1 - b0 == 1:
                i, j = a[a0], b[b0]
                texts.append(f"{i}|{j}")
                links += (i * PAIR + j, 1)
                n_links += 1
                continue
            ids_a, ids_b = a[a0:a1], b[b0:b1]
            texts.append(",".join(map(str, ids_a)) + "|" + ",".join(map(str, ids_b)))
            n_links += len(ids_a) * len(ids_b)
            if len(ids_a) * len(ids_b) <= FEW:
                links += [x for i in ids_a for j in ids_b for x in (i * PAIR + j, 1)]
            else:
                different_b = Counter(ids_b).items()
                links += [x for i, n in Counter(ids_a).items() for j, m in different_b for x in (i * PAIR + j, n * m)]
        return (array("q", (len(a), len(b), len(groups), n_links)).tobytes(), ";".join(texts).encode(),
                array("q", links).tobytes())

    def texts(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, np.ndarray]]:
        """Of each text the figures, groups, linked pairs of ids and how often each is linked."""
        cut = [_parts(text) if text else [] for text in texts]
        known = self.known.of(set().union(*cut))
        for parts in cut:
            aligned = list(map(known.__getitem__, parts))
            if not aligned or not all(aligned):
                nothing = np.zeros(0, np.int64)
                yield np.zeros(len(FIGURES), np.int64), b"", nothing, nothing
                continue
            figures, groups, links = zip(*aligned)
            pairs, times = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2).T
            pairs, place = np.unique(pairs, return_inverse=True)
            yield (np.frombuffer(b"".join(figures), np.int64).reshape(-1, len(FIGURES)).sum(axis=0), b";".join(groups),
                   pairs, np.bincount(place, times).astype(np.int64))


def _parts(text: str) -> list[str]:
    """The text, with a space before it, taken apart at its cuts; each part without its first space."""
    # Without white space before a space, every space is a cut.
    if text[0] == " " or LONG_SPACE.search(text):
        return [part[1:] for part in CUT.split(f" {text}")]
    return text.split(" ")


@lru_cache(maxsize=1)
def aligner_of(path_a: str, path_b: str) -> Aligner:
    """The aligner that all tasks of one Python worker share."""
    return Aligner(path_a, path_b)


def align_tokens(docs: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None,
                 with_groups: bool = False, text: str = "text") -> DataFrame:
    """Align the tokens of every text by two tokenizers and weigh their links over the corpus.

    ``tokenizer_a`` is a byte-level BPE file of the ``tokenizers`` library,
    ``tokenizer_b`` a SentencePiece BPE model that puts a space before a text;
    by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.  Strings of special tokens are ordinary text.

    Returns the input's columns other than the text, with the numbers of
    tokens (``n_a``, ``n_b``), of groups (``n_groups``) and of links
    (``n_links``); ``count_sum``, over all links the number of documents that
    link the same two ids; ``n_best``, the links that no other partner of
    their first id exceeds in that number; and ``groups_sha256`` of the groups
    written as ``a1,a2|b1;a3|b2``, which ``with_groups`` adds as ``groups``.

    Null and empty texts, and those that a tokenizer doesn't spell byte by
    byte, have no tokens: zeros and empty strings.  Repeated rows are
    documents of their own; no rows give no rows.  Input columns named like an
    added one are replaced.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = (tokenizer_a or os.path.join(folder, "byte_bpe_50k.json"),
             tokenizer_b or os.path.join(folder, "piece_bpe_32k.model"))
    shielded = Shielded(docs)
    text_column = f"in_{shielded.names.index(text)}"
    others = [c for c in shielded.frame.columns if c != text_column]
    schema = ", ".join([*(f"{c} {shielded.frame.schema[c].dataType.simpleString()}" for c in others),
                        "row long", *(f"{c} long" for c in FIGURES), "groups_sha256 string", "groups string",
                        "pairs array<long>", "times array<long>"])
    first = F.shiftright("pair", 32)
    with temporary_cuts(docs.sparkSession):
        aligned = cut_lineage(shielded.frame.mapInPandas(
            _align(paths, text_column, others, with_groups), schema), keep=True)
        counts = cut_lineage(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
            F.count("*").alias("n_docs")))
        total = counts.agg(F.sum("n_docs")).first()[0] or 0
        best = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("most"))
        # Bounded: no more pairs than FREQUENT, no more ids than the vocabulary has.
        weighed = counts.withColumn("a", first).join(F.broadcast(best), "a").select(
            "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))
        frequent = F.col("n_docs") * FREQUENT >= total
        links = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
                 .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
                 .join(F.broadcast(weighed.where(frequent)), "pair", "left"))
        rare = links.where("n_docs is null").select("row", "pair", "times").join(weighed.where(~frequent), "pair")
        sums = cut_lineage(links.where("n_docs is not null").unionByName(rare).groupBy("row").agg(
            F.sum(F.col("n_docs") * F.col("times")).alias("count_sum"),
            F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best")), keep=True)
    own = [F.col(c).alias(n) for c, n in zip(shielded.frame.columns, shielded.names)
           if c != text_column and n not in ADDED]
    return aligned.join(sums, "row", "left").select(
        *own, *FIGURES, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256", *["groups"] * with_groups)


def _align(paths: tuple[str, str], text_column: str, others: list[str], with_groups: bool):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, row = aligner_of(*paths), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some, found = batch.iloc[start:start + TEXTS_AT_ONCE], []
                for figures, groups, pairs, times in aligner.texts(some[text_column].tolist()):
                    digest = hashlib.sha256(groups).hexdigest() if groups else ""
                    found.append((row, *figures, digest, groups.decode() if with_groups else None, pairs, times))
                    row += 1
                names = ["row", *FIGURES, "groups_sha256", "groups", "pairs", "times"]
                yield pd.concat([some[others].reset_index(drop=True), pd.DataFrame(found, columns=names)], axis=1)
    return align
