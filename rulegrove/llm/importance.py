"""Drawing documents that resemble a target collection.

Texts are reduced to runs of words, hashed into buckets.  A bucket's gain is
the logarithm of how much more frequent it is in the target than in the
corpus.  A document's weight is the mean gain of its runs; random noise from
Gumbel's distribution turns the highest sums into a sample by weight.

Newlines cut texts into lines.  A line that many documents share is turned into
features once, and counted as often as it occurs; runs that reach over a
line's end are added for each document.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded

# Letters and digits stay, A-Z are lower-cased, other ASCII parts words; all bytes of other characters are letters.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
# Lines that are at least this part of all are sent to every task; there are at most so many.
FREQUENT = 4096
# Copies of a row are returned in two steps of at most so many each.
COPIES = 1 << 16
ADDED = ("n_words", "n_features", "weight", "score", "rank")


def words_of(line: bytes | None) -> list[bytes]:
    return (line or b"").translate(WORD_BYTES).split()


def runs(words: list[bytes], longest: int, breaks: frozenset[int] = frozenset()) -> list[int]:
    """Checksums of all runs of up to ``longest`` words; with ``breaks``, of those that reach over one."""
    if longest == 1:
        return [] if breaks else list(map(zlib.crc32, words))
    found = []
    for start, word in enumerate(words):
        checksum, over = zlib.crc32(word), not breaks
        if over:
            found.append(checksum)
        for at in range(start + 1, min(start + longest, len(words))):
            checksum, over = zlib.crc32(b" " + words[at], checksum), over or at in breaks
            if over:
                found.append(checksum)
    return found


def runs_over_lines(text: bytes | None, longest: int) -> list[int]:
    """Checksums of the runs of words that begin in one line and end in another."""
    found, stretch, breaks = [], [], set()
    for line in (text or b"").split(b"\n"):
        words = words_of(line)
        if stretch and words:
            breaks.add(len(stretch))
        if len(words) >= longest:
            # No run reaches over all of this line: what follows is a new stretch.
            found += runs(stretch + words[:longest - 1], longest, frozenset(breaks)) if breaks else []
            stretch, breaks = words[len(words) - longest + 1:], set()
        else:
            stretch += words
    return found + (runs(stretch, longest, frozenset(breaks)) if breaks else [])


def _features(longest: int, buckets: int, over_lines: bool = False):
    """A column function: buckets of a line's (or text's) features, and its number of words."""
    @F.pandas_udf("features array<int>, n_words long")
    def features(lines: pd.Series) -> pd.DataFrame:
        rows = []
        for line in lines:
            words = () if over_lines else words_of(line)
            found = runs_over_lines(line, longest) if over_lines else runs(words, longest)
            rows.append((np.array(found, np.int64) % buckets, len(words)))
        return pd.DataFrame(rows, columns=["features", "n_words"])
    return features


def importance(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
               least_words: int = 20, seed: str = "2024", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target``, and rank those drawn.

    Features are runs of one to ``longest`` words of letters and digits.  Of
    the documents with ``least_words`` or more, ``percent`` percent are drawn,
    rounded down.  Returns one row per row of ``docs``: its id, ``text_key``
    (a hash that tells texts with one id apart), ``n_words``, ``n_features``,
    ``weight`` (the mean gain, in thousandths, rounded down), ``score`` (with
    noise that depends on ``seed`` and the id), and ``rank``, from 1 for the
    highest score; null for documents that weren't drawn.  Ties go to the
    smaller id; documents without one come last.

    Null and empty texts have no features and the weight 0.  Repeated rows are
    documents of their own.  Without target texts all gains follow from the
    corpus alone; no documents give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    lines = texts.select("id", "text_key", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("at", "line"))
    # 96 bits: no two different lines of a corpus are likely to share them.
    line_key = (F.xxhash64("line").alias("h"), F.hash("line").alias("g"))
    with temporary_cuts(spark):
        known = cut_lineage(_distinct_lines(lines, longest, buckets).select(*line_key, "times", "f.*"))
        over = None
        if longest > 1:
            over = cut_lineage(texts.select("id", "text_key", _features(longest, buckets, True)("text").alias("f"))
                               .select("id", "text_key", "f.features"))
        gain = _summed_gain(_gains(_bucket_counts(known, over, buckets), _target_counts(target, text, longest, buckets)))
        weighed = cut_lineage(known.select("h", "g", "times", "n_words", F.size("features").cast("long").alias("n_features"),
                                           gain("features").alias("gain")))
        total = weighed.agg(F.sum("times")).first()[0] or 0
        frequent = F.col("times") * FREQUENT >= total
        figures = ("n_words", "n_features", "gain")
        # The first line stands for the row itself; other empty lines add nothing.
        own = (lines.where("at = 0 or line != ''").select("id", "text_key", "at", *line_key)
               .join(F.broadcast(weighed.where(frequent).drop("times")), ["h", "g"], "left"))
        columns = ("id", "text_key", "at", *figures)
        parts = own.where("gain is not null").select(*columns).unionByName(
            own.where("gain is null").select("id", "text_key", "at", "h", "g")
            .join(weighed.where(~frequent), ["h", "g"]).select(*columns))
        if over is not None:
            parts = parts.unionByName(over.select(
                "id", "text_key", F.lit(1).alias("at"), F.lit(0).cast("long").alias("n_words"),
                F.size("features").cast("long").alias("n_features"), gain("features").alias("gain")))
        sums = parts.groupBy("id", "text_key").agg(
            F.count_if(F.col("at") == 0).alias("copies"), *[F.sum(c).alias(c) for c in figures])
        scored = cut_lineage(_scored(sums, seed), keep=True)
        ranked = _ranked(scored, percent, least_words)
        result = cut_lineage(ranked, keep=True)
    each = (result.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"(copies - 1) div {COPIES}"))))
            .withColumn("copy", F.explode(F.expr(
                f"sequence(block * {COPIES}, least(copies, (block + 1) * {COPIES}) - 1)"))))
    rank = F.col("first_rank") + F.col("copy")
    return each.select(F.col("id").alias(id_column), "text_key", "n_words", "n_features", "weight", "score",
                       F.when(rank <= F.col("quota"), rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents drawn by ``importance``, with their own columns and ``weight``, ``score`` and ``rank``.

    Of rows equal in id and text as many are returned as were drawn, all with
    the other columns of one of them.
    """
    drawn = importance(docs, target, id_column=id_column, text=text, **options).where("rank is not null").select(
        F.col(id_column).alias("drawn_id"), F.col("text_key").alias("drawn_key"), *ADDED[2:])
    shielded = Shielded(docs)
    keyed = shielded.frame.withColumns({"id": shielded[id_column], "text_key": F.xxhash64(shielded[text])})
    same = F.col("id").eqNullSafe(F.col("drawn_id")) & (F.col("text_key") == F.col("drawn_key"))
    wanted = keyed.join(drawn.select("drawn_id", "drawn_key").distinct(), same, "left_semi").dropDuplicates(["id", "text_key"])
    return wanted.join(drawn, same).select(*shielded.own(ADDED[2:]), *ADDED[2:])


def _distinct_lines(lines: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Every different line once, with its occurrences and features."""
    return lines.groupBy("line").agg(F.count("*").alias("times")).withColumn(
        "f", _features(longest, buckets)(F.col("line").cast("binary")))


def _bucket_counts(known: DataFrame, over: DataFrame | None, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one number for each reaches the driver."""
    found = known.select(F.explode("features").alias("bucket"), "times")
    if over is not None:
        found = found.unionByName(over.select(F.explode("features").alias("bucket"), F.lit(1).cast("long").alias("times")))
    counts = np.zeros(buckets, dtype=object)
    for bucket, n in found.groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = n
    return counts


def _target_counts(target: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    lines = target.select(F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("line"))
    over = None
    if longest > 1:
        over = target.select(_features(longest, buckets, True)(F.col(text).cast("binary")).alias("f")).select("f.features")
    return _bucket_counts(_distinct_lines(lines, longest, buckets).select("times", "f.*"), over, buckets)


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, one added to every count."""
    size, all_, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_ + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(map(int, corpus), map(int, target))], np.int64)


def _summed_gain(gains: np.ndarray):
    @F.pandas_udf("long")
    def gain(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[f].sum()) if len(f) else 0 for f in features], dtype="int64")
    return gain


def _scored(sums: DataFrame, seed: str) -> DataFrame:
    """Figures of one copy, its weight and its score."""
    one = sums.select("id", "text_key", "copies", *[F.expr(f"{c} div copies").alias(c) for c in ("n_words", "n_features", "gain")])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    weight = F.expr("case when n_features > 0 then (gain - pmod(gain, n_features)) div n_features else 0L end")
    return one.withColumn("weight", weight).withColumn("score", F.col("weight") + noise).drop("gain")


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``first_rank`` of each group of copies, and the number of documents to draw.

    Scores are whole numbers in a narrow range, so that counting them puts
    groups of equal scores in order; only inside such a group rows are sorted.
    """
    eligible = scored.where(F.col("n_words") >= least_words)
    per_score = eligible.groupBy("score").agg(F.sum("copies").alias("n"))
    higher = per_score.select("score", F.coalesce(F.sum("n").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("higher"))
    quota = (eligible.agg(F.sum("copies")).first()[0] or 0) * percent // 100
    before = (Window.partitionBy("score").orderBy(F.asc_nulls_last("id"), "text_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (eligible.join(higher, "score").select("id", "text_key", "score", "copies", "n_words", "n_features", "weight", (
        F.col("higher") + F.coalesce(F.sum("copies").over(before), F.lit(0)) + 1).alias("first_rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("first_rank", F.lit(None).cast("long"))
    return ranks.unionByName(others).withColumn("quota", F.lit(quota).cast("long"))
