"""Packing documents into training sequences with as little room left as possible.

Sequences are filled by minimum bin slack: a subset-sum search over the lengths
still available finds the fullest combination with the longest of them, and
that combination is taken out as often as the lengths last.  The search needs
only the number of pieces of each length, which is small however large the
corpus; Spark tokenizes the texts and gives every piece its place.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, rows_at_once, temporary_cuts
from rulegrove.llm.byte_letters import byte_letters
from rulegrove.llm.columns import Shielded
from rulegrove.llm.remembered import Remembered

# Words, or parts of them, whose ids each Python worker remembers.
REMEMBERED = 400_000
# Words by which a tokenizer shows how it treats capitals, marks and letters beyond ASCII.
SAMPLES = ("word", "Another", "WORDS.", "Ärgerlich", "déjà.", "straße", "what?!", *(f"ends{mark}" for mark in punctuation))
BYTE_LETTERS = byte_letters()
# White space as tokenizers see it; the separators U+001C to U+001F have ids, though Arrow counts them as white space.
SEPARATORS = r"[\x1c-\x1f]"
SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
LATIN = r"[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]"
# Beyond Latin-1 an accent may stand alone, and some letters take it in only as capitals or only as small ones.
BEYOND_LATIN = r"[^\x00-\x{ff}]"
# Texts that a task holds at once; in more of them, each different word is looked up less often.
TEXTS_AT_ONCE = 2000
PIECE = "piece int, start long, length long, ids_crc32 long, part long, nth long"
ADDED = ("piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words across white space.

    Ids are packed as little-endian 32-bit numbers; white space itself has
    none.  Ids of words are remembered; where the tokenizer allows it, words
    that differ only in capitals or in the marks behind them share their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known = Remembered(self._tokenize, REMEMBERED)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Added tokens are found by their exact spelling, so their marks stay and no capitals turn into one.
        marks = "".join(mark for mark in punctuation if not any(mark in token for token in added))
        self.marks_behind = rf"({LATIN})([{re.escape(marks)}]+)(\s|$)"
        self.keeps_capitals = "|".join([BEYOND_LATIN, *(f"(?i:{re.escape(token)})" for token in added)])
        # Letters can go straight to the model, and marks by themselves, if that gives what the whole tokenizer gives.
        self.direct = bool(marks)
        whole = self.tokenizer.encode_batch(list(SAMPLES), add_special_tokens=False)
        parts = self._words(SAMPLES).to_pylist()
        self.direct &= all(b"".join(self._tokenize(some)) == self._packed(found.ids) for some, found in zip(parts, whole))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _letters(self, letters: str) -> bytes:
        """The ids of Latin letters."""
        letters = letters.lower()
        if not letters.isascii():
            letters = "".join(map(BYTE_LETTERS.__getitem__, letters.encode()))
        return self._packed([token.id for token in self.model.tokenize(letters)])

    def _tokenize(self, words: Sequence[str]) -> list[bytes]:
        found = [self._letters(word) if self.direct and word.isalpha() and (word.isascii() or max(word) <= "\xff") else None
                 for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, whole in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False)):
            found[i] = self._packed(whole.ids)
        return found

    def _words(self, texts: Sequence[str]) -> pa.Array:
        """The texts cut at the white space that has no id, and where that changes no id before the marks that end a word."""
        texts = pa.array(texts, pa.large_string())
        if self.direct:
            texts = pc.replace_substring_regex(texts, self.marks_behind, r"\1 \2\3")
            texts = pc.if_else(pc.match_substring_regex(texts, self.keeps_capitals), texts, pc.utf8_lower(texts))
        if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
            return pc.split_pattern_regex(texts, SPACE)
        return pc.utf8_split_whitespace(texts)

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; each different word of many texts is looked up once."""
        texts = iter(texts)
        while some := [t or "" for t in islice(texts, TEXTS_AT_ONCE)]:
            words = self._words(some)
            different = words.flatten().dictionary_encode()
            found = self.known.each(different.dictionary.to_numpy(zero_copy_only=False).tolist())
            ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
            starts, numbers = np.cumsum(sizes) - sizes, different.indices.to_numpy()
            for start, end in pairwise(words.offsets.to_numpy().tolist()):
                own = numbers[start:end]
                n = sizes[own]
                # From where a word's ids go in this text to where they are stored.
                moved = np.repeat(starts[own] - np.cumsum(n) + n, n)
                yield ids[moved + np.arange(len(moved))].tobytes()


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer that all tasks of one Python worker share."""
    # Spark gives every core a task already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None,
                   with_ids: bool = False, text: str = "text") -> DataFrame:
    """Cut ``docs`` into pieces of at most ``capacity`` tokens and place them in sequences.

    A document is its tokens and ``end_id``; only one longer than a sequence
    is cut, into full pieces and a last one.  ``tokenizer`` is a file for the
    ``tokenizers`` library whose words end at white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    Returns one row per piece: the input's columns other than the text, then
    ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place
    there; a sequence has no gaps), and with ``with_ids`` the tokens as
    ``ids``.  Null and empty texts are documents of one token; repeated rows
    are packed each; no rows give no rows.  Input columns named like an added
    one are replaced.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shielded = Shielded(docs)
    text_column = f"in_{shielded.names.index(text)}"
    others = [c for c in shielded.frame.columns if c != text_column]
    schema = ", ".join([*(f"{c} {shielded.frame.schema[c].dataType.simpleString()}" for c in others), PIECE,
                        *["ids array<int>"] * with_ids])
    with temporary_cuts(docs.sparkSession):
        with rows_at_once(docs.sparkSession, TEXTS_AT_ONCE):
            pieces = cut_lineage(shielded.frame.mapInPandas(
                _cut_into_pieces(path, capacity, end_id, text_column, others, with_ids), schema), keep=True)
        # Number the pieces of each length: within the task that cut them, then by tasks.
        per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
        earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        first = cut_lineage(per_part.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))), keep=True)
        counts = np.zeros(capacity + 1, np.int64)
        for length, n in first.groupBy("length").agg(F.sum("n")).collect():
            counts[length] = n
    sequence, offset = _placer(fullest_combinations(counts, capacity))
    numbered = pieces.join(first.drop("n"), ["length", "part"]).withColumn("nth", F.col("nth") + F.col("first"))
    own = [F.col(c).alias(n) for c, n in zip(shielded.frame.columns, shielded.names)
           if c != text_column and n not in ADDED]
    return numbered.select(*own, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                           sequence("length", "nth").alias("sequence_id"), offset("length", "nth").alias("offset"))


def _cut_into_pieces(path: str, capacity: int, end_id: int, text_column: str, others: list[str], with_ids: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, part = tokenizer_at(path), TaskContext.get().partitionId()
        seen, end = np.zeros(capacity + 1, np.int64), np.array([end_id], dtype="<u4").tobytes()
        # Few texts at a time, so that a task never holds the ids of a whole batch.
        for batch in (whole.iloc[i:i + TEXTS_AT_ONCE] for whole in batches for i in range(0, len(whole), TEXTS_AT_ONCE)):
            rows, found = [], []
            for row, packed in enumerate(tokens.ids(batch[text_column])):
                ids = np.frombuffer(packed + end, dtype="<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    found.append((piece, start, len(own), zlib.crc32(own.tobytes()), part, seen[len(own)],
                                  *[own.astype(np.int32)] * with_ids))
                    seen[len(own)] += 1
                    rows.append(row)
            out = batch[others].iloc[rows].reset_index(drop=True)
            names = ["piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * with_ids]
            yield pd.concat([out, pd.DataFrame(found, columns=names)], axis=1)
    return cut


def fullest_combinations(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up ``counts``, as (times, {length: how many}).

    Each holds the longest length left and fills the sequence as far as any
    choice of the others can.  Sums that can be reached are the set bits of a
    whole number, to which each length adds itself by a shift.
    """
    left = {int(n): int(counts[n]) for n in np.flatnonzero(counts)[::-1]}
    combinations = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        available = {n: min(c - (n == longest), room // n) for n, c in left.items() if n <= room}
        chosen = _fill(room, {n: c for n, c in available.items() if c > 0})
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // c for n, c in chosen.items())
        combinations.append((times, chosen))
        for n, c in chosen.items():
            left[n] -= times * c
            if not left[n]:
                del left[n]
    return combinations


def _fill(room: int, available: dict[int, int]) -> dict[int, int]:
    """The choice of the available lengths with the largest sum up to ``room``."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length, count in available.items():
        times = 1
        while count:
            times = min(times, count)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & mask
            count -= times
            times *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not (before >> total) & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def _placer(combinations: list[tuple[int, dict[int, int]]]):
    """Functions that turn a piece's length and number into its sequence and its place there."""
    uses: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence, used = 0, {}
    for times, chosen in combinations:
        offset = 0
        for length, count in chosen.items():
            # Pieces from this number on are used here, count to a sequence.
            uses.setdefault(length, []).append((used.get(length, 0), sequence, count, offset))
            used[length] = used.get(length, 0) + times * count
            offset += length * count
        sequence += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in uses.items()}

    def place(lengths: pd.Series, numbers: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length, n in numbers.groupby(lengths.to_numpy()):
            first, sequence, count, offset = tables[int(length)]
            at = np.searchsorted(first, n.to_numpy(), side="right") - 1
            nth = n.to_numpy() - first[at]
            sequences[n.index] = sequence[at] + nth // count[at]
            offsets[n.index] = offset[at] + nth % count[at] * int(length)
        return sequences, offsets

    @F.pandas_udf("long")
    def sequence_of(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series(place(lengths, numbers)[0])

    @F.pandas_udf("long")
    def offset_of(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series(place(lengths, numbers)[1])

    return sequence_of, offset_of
