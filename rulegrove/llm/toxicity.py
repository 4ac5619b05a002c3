"""Toxicity scores from two Kneser-Ney language models.

One model is learned from texts marked toxic, one from ordinary ones, and a
text's score compares its log-likelihood under both, divided by its length.

As in the lower orders of Kneser-Ney smoothing, a word counts once for each
different pair of words that it follows, so repeats and copies add nothing.  Each
class takes a constant discount off every count.  What all discounts together
take off a word is its shared backoff count, and both classes spread the same
part of their probability by those counts.  A rare word is nearly all backoff,
which speaks for neither side; the more often a class uses a word beyond the
discount, the more it counts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded, unit_hash

WORD = re.compile(r"[^\W\d_]+")
CLASSES = ("ordinary", "toxic")
# Taken off every count of the smaller class.
DISCOUNT = 3.0
# Most of a class's counts that the discount may take; beyond that it is halved, as in small corpora.
MOST_BACKOFF = 0.9
# Share of the training texts that set the scale of the scores, by counts of the others.
CALIBRATION = 0.3
# The scale is fitted to how many texts have each evidence, in steps of this size.
EVIDENCE_STEP = 1e-3


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hashes of a text's words, in order."""
    found = WORD.findall((text or "").lower())
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.int64, len(found))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of the words that either class uses beyond its
    discount, by ascending hash, and the scale of the scores.  All other words have the ratio 0."""

    words: np.ndarray = field(default_factory=lambda: np.array([-1]))
    ratios: np.ndarray = field(default_factory=lambda: np.zeros(1))
    slope: float = 0.0
    offset: float = -1.0

    def evidence(self, text: str | None) -> float:
        """Mean log-likelihood ratio of a word; 0 for a text without words."""
        own = word_hashes(text)
        if not len(own):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
        return float(np.where(self.words[at] == own, self.ratios[at], 0.0).mean())

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.offset, -50, 50))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 50_000, discount: float = DISCOUNT,
                 seed: int = 7) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    At most about ``most_texts`` labelled texts of each class are learned from,
    chosen by a hash of their ids, which bounds the model's size; all their
    words count.  Rows without a label or id are left out.  Without texts of
    both classes the model finds every text ordinary to the same degree.
    """
    spark = docs.sparkSession
    marked = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    with temporary_cuts(spark):
        known = cut_lineage(docs.select("doc_id").join(marked, "doc_id").distinct())
        sizes = dict(known.groupBy("toxic").count().collect())
        if len(sizes) < 2:
            return ToxicityModel()
        part = {c: min(1.0, most_texts / n) for c, n in sizes.items()}
        chosen = known.where(unit_hash(seed, F.col("doc_id")) < F.when(F.col("toxic") == 1, part[1]).otherwise(part[0]))
        # The chosen ids are few, so they go to the texts: no text is shuffled.
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn(
            "calibrate", unit_hash(seed + 1, F.col("doc_id")) < CALIBRATION)
        counts = cut_lineage(_counts(texts))
        # The scale is set on texts that the counts don't hold; then all are counted.
        learned = counts.select("word", *[F.col(f"{c}_learned").alias(c) for c in CLASSES])
        scaled = _calibrated(_ratios(learned, discount), texts.where("calibrate"), part)
        return replace(_ratios(counts, discount), slope=scaled.slope, offset=scaled.offset)


def _uses(text: str | None) -> np.ndarray:
    """Every word's hash, below 32 bits that stand for the two words before it."""
    own = word_hashes(text).astype(np.uint64)
    one, two = (np.concatenate((np.zeros(k, np.uint64), own))[:len(own)] for k in (1, 2))
    before = (one * np.uint64(0x9E3779B1) + two * np.uint64(0x85EBCA77)) >> np.uint64(7)
    return (before << np.uint64(32) | own).view(np.int64)


def _counts(texts: DataFrame) -> DataFrame:
    """How many different pairs of words each word follows in each class, and in texts not kept to calibrate."""
    def uses_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (toxic, kept), rows in batch.groupby(["toxic", "calibrate"]):
                uses = np.unique(np.concatenate([_uses(text) for text in rows["text"]]))
                yield pd.DataFrame({"use": uses, "toxic": toxic, "learned": int(not kept)})

    different = (texts.select("text", "toxic", "calibrate").mapInPandas(uses_of, "use long, toxic int, learned int")
                 .groupBy("use", "toxic").agg(F.max("learned").alias("learned")))
    figures = [F.sum(x).alias(name) for c, name in enumerate(CLASSES) for x, name in (
        ((F.col("toxic") == c).cast("long"), name), (F.when(F.col("toxic") == c, F.col("learned")).otherwise(0), f"{name}_learned"))]
    return different.groupBy(F.col("use").bitwiseAND(0xFFFFFFFF).alias("word")).agg(*figures)


def _ratios(counts: DataFrame, discount: float) -> ToxicityModel:
    """Turn counts into log-likelihood ratios; only words that have one reach the driver."""
    spread = [counts.where(F.col(c) > 0).groupBy(F.col(c).alias("n")).count().toPandas().to_numpy(dtype=float) for c in CLASSES]
    if not all(map(len, spread)):
        return ToxicityModel()
    discounts = equal_backoff(spread, discount)
    total = [float((n * times).sum()) for n, times in (s.T for s in spread)]
    taken = sum((F.least(F.col(c), F.lit(d)) / t for c, d, t in zip(CLASSES, discounts, total)), F.lit(0.0))
    # Each class gives its backoff share to words in proportion to what was taken off them.
    p = [F.greatest(F.col(c) - d, F.lit(0.0)) / t + taken / 2 for c, d, t in zip(CLASSES, discounts, total)]
    found = (counts.where((F.col("ordinary") > discounts[0]) | (F.col("toxic") > discounts[1]))
             .select("word", F.log(p[1] / p[0]).alias("ratio")).toPandas().sort_values("word"))
    if not len(found):
        return ToxicityModel()
    return ToxicityModel(found["word"].to_numpy(), found["ratio"].to_numpy())


def equal_backoff(spread: list[np.ndarray], discount: float) -> list[float]:
    """A discount for each class, none below ``discount``, that leave both the same share of backoff.

    ``spread`` holds rows of (count, words with that count).  Where ``discount`` would
    take nearly all of a class, so that no word could speak for a side, a smaller one holds.
    """
    def share(rows: np.ndarray, d: float) -> float:
        return float((np.minimum(rows[:, 0], d) * rows[:, 1]).sum() / (rows[:, 0] * rows[:, 1]).sum())

    while (aim := max(share(rows, discount) for rows in spread)) > MOST_BACKOFF:
        discount /= 2
    found = []
    for rows in spread:
        low, high = discount, max(discount, float(rows[:, 0].max()))
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if share(rows, middle) < aim else (low, middle)
        found.append(high)
    return found


def _calibrated(model: ToxicityModel, texts: DataFrame, part: dict[int, float]) -> ToxicityModel:
    """Set slope and offset by logistic regression on texts that the counts don't hold.

    ``part`` is the share of each class's texts that were chosen.  Without texts of
    both classes the model stays as it is.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [shared.value.evidence(t) for t in batch["text"]], "toxic": batch["toxic"]})

    found = (texts.select("text", "toxic").mapInPandas(measure, "x double, toxic int")
             .groupBy((F.round(F.col("x") / EVIDENCE_STEP) * EVIDENCE_STEP).alias("x"), "toxic").count().toPandas())
    if found["toxic"].nunique() < 2:
        return model
    times = found["count"] / found["toxic"].map(part)
    slope, offset = fit_logistic(found["x"].to_numpy(float), found["toxic"].to_numpy(float), times.to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak prior on the slope."""
    mean = np.average(x, weights=times) if len(x) else 0.0
    scale = float(np.sqrt(np.average((x - mean) ** 2, weights=times))) if len(x) else 0.0
    scale = scale or 1.0
    rows = np.stack([x / scale, np.ones_like(x)], axis=1)
    prior, w = np.diag([1e-2, 1e-2]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        step = np.linalg.solve(rows.T @ (rows * (times * p * (1 - p))[:, None]) + prior,
                               rows.T @ (times * (y - p)) - prior @ w)
        w += np.clip(step, -2, 2)
    return max(float(w[0]), 0.0) / scale, float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, from its whole text.

    Null and empty texts, and texts without words, get the score of a text
    whose every word is neutral.  An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Row by row: Arrow would hold ten thousand whole texts at once, in the JVM and in Python.
    @F.udf("double", useArrow=False)
    def score(text: str | None) -> float:
        return shared.value.score(text)

    shielded = Shielded(docs)
    return shielded.frame.withColumn("score", score(shielded[text])).select(*shielded.own(("score",)), "score")
