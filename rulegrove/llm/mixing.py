"""Mixing sources to target weights by temperature.

Every source's share of the corpus' tokens is raised to an exponent between 0
(all sources alike) and 1 (as they come) and normalised.  The exponent is the
smallest that keeps within a limit of repetition, or the one that meets a
target entropy; it is found by bisection over per-source totals, which Spark
aggregates.  The weights are then realised by drawing each source's documents
in passes over permuted blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.llm.columns import Shielded, hash_bucket, unit_hash

# Documents in one permuted block, on average.
BLOCK_ROWS = 256
# Each step of the search halves the interval HALVINGS times at once.
HALVINGS, STEPS = 5, 6
ADDED = ("tokens", "weight", "pass", "place")


def token_count(text: Column) -> Column:
    """Words of a text plus one for its end; a null text counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None,
                budget_tokens: int | None = None, seed: int = 17) -> DataFrame:
    """Draw ``docs`` (with ``text`` and ``source``) in temperature-scaled proportions.

    The exponent is the smallest in [0, 1] with which no source is used more
    than ``max_repeats`` times; with ``target_entropy`` (in nats, over the
    sources' weights) it is the one in [0, 4] that meets it, or the nearest
    end.  ``budget_tokens`` is the size of the mixture; by default the
    smallest one that uses every document at least once.

    Returns one row per drawn copy: the input's columns, then ``tokens``,
    ``weight`` (target share of the row's source), ``pass`` (from 0, the
    repetition of the source the copy belongs to) and ``place`` in [0, 1),
    the copy's place in the training order.  Sorted by ``place``, every
    stretch of the mixture follows the weights.

    A null source is a source of its own; null and empty texts count one
    token; repeated rows are drawn like others; no rows give no rows.  Input
    columns named like an added one are replaced.  A budget that can't be met
    within ``max_repeats`` passes over all sources is an error.
    """
    shielded = Shielded(docs)
    sized = shielded.frame.withColumn("tokens", token_count(shielded["text"]))
    with temporary_cuts(docs.sparkSession):
        totals = cut_lineage(sized.groupBy(shielded["source"].alias("of_source")).agg(
            F.sum("tokens").alias("source_tokens"), F.count("*").alias("source_rows")))
        shares = source_shares(totals)
        exponent = find_exponent(shares, max_repeats, target_entropy, budget_tokens)
        weights = cut_lineage(source_passes(shares, exponent, budget_tokens), keep=True)

    block = hash_bucket(seed, F.ceil(F.col("source_rows") / BLOCK_ROWS),
                        *_identity(shielded)).alias("block")
    in_block = Window.partitionBy(shielded["source"], "block")
    permuted = in_block.orderBy(unit_hash(seed + 1, *_identity(shielded)), *_identity(shielded))
    drawn = (
        sized.join(weights, shielded["source"].eqNullSafe(F.col("of_source")))
        .withColumn("block", block)
        # The middle of the document in its block's permutation, as a share of the block's tokens.
        .withColumn("reached", (F.sum("tokens").over(permuted.rowsBetween(Window.unboundedPreceding, 0))
                                - F.col("tokens") / 2) / F.sum("tokens").over(in_block))
        .withColumn("full", F.floor("passes"))
        .withColumn("rest", F.col("passes") - F.col("full"))
        .withColumn("copies", F.col("full") + (F.col("reached") < F.col("rest")).cast("long"))
        .where("copies > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
    )
    length = F.when(F.col("pass") < F.col("full"), 1.0).otherwise(F.col("rest"))
    place = (F.col("pass") + unit_hash(seed + 2, F.col("pass"), *_identity(shielded)) * length) / F.col("passes")
    return drawn.select(*shielded.own(ADDED), "tokens", "weight", "pass", place.alias("place"))


def _identity(shielded: Shielded) -> list[Column]:
    """What tells documents apart: their id if they have one, and their size."""
    return [*([shielded["doc_id"]] if "doc_id" in shielded.names else [F.xxhash64(shielded["text"])]),
            F.col("tokens")]


def source_shares(totals: DataFrame) -> DataFrame:
    """Adds each source's share of all tokens to the per-source totals."""
    all_tokens = totals.agg(F.sum("source_tokens")).first()[0] or 1
    return totals.withColumn("all_tokens", F.lit(all_tokens)).withColumn(
        "share", F.col("source_tokens") / F.col("all_tokens"))


def find_exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None,
                  budget_tokens: int | None) -> float:
    """Bisect for the exponent; only a few aggregates of each step reach the driver."""
    low, high = 0.0, 1.0 if target_entropy is None else 4.0
    for _ in range(STEPS):
        width = (high - low) / (1 << HALVINGS)
        points = [low + width * i for i in range((1 << HALVINGS) + 1)]
        found = shares.agg(*[_figure(a, target_entropy, budget_tokens).alias(f"at_{i}")
                             for i, a in enumerate(points)]).first()
        if found[0] is None:
            return 1.0
        limit = max_repeats if target_entropy is None else target_entropy
        # The figure falls as the exponent grows: keep the part where it crosses the limit.
        first = next((i for i, x in enumerate(found) if x <= limit), None)
        if first is None:
            if target_entropy is None and found[-1] > max_repeats * (1 + 1e-9):
                raise ValueError(f"the budget needs {found[-1]:.3g} passes over the sources, more than {max_repeats}")
            return high
        if first == 0:
            return low
        low, high = points[first - 1], points[first]
    return high


def _figure(exponent: float, target_entropy: float | None, budget_tokens: int | None) -> Column:
    """Entropy of the weights, or how often the most repeated source is used."""
    share, scaled = F.col("share"), F.pow("share", F.lit(exponent))
    if target_entropy is not None:
        return F.log(F.sum(scaled)) - exponent * F.sum(scaled * F.log(share)) / F.sum(scaled)
    use = F.pow("share", F.lit(exponent - 1))
    if budget_tokens is None:
        return F.max(use) / F.min(use)
    return F.max(use) / F.sum(scaled) * F.lit(float(budget_tokens)) / F.max("all_tokens")


def source_passes(shares: DataFrame, exponent: float, budget_tokens: int | None) -> DataFrame:
    """Each source's normalised weight and the number of passes that realise it."""
    scaled = F.pow("share", F.lit(exponent))
    use = scaled / F.col("share")
    scaled_total, least_use = (x or 1.0 for x in shares.agg(F.sum(scaled), F.min(use)).first())
    passes = use / F.lit(least_use) if budget_tokens is None else (
        use / F.lit(scaled_total) * F.lit(float(budget_tokens)) / F.col("all_tokens"))
    return shares.select("of_source", "source_rows", (scaled / F.lit(scaled_total)).alias("weight"),
                         passes.alias("passes"))
