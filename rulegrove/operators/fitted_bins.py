"""Bins fitted to the data: cuts that give every bin about as many examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.bins import BinCatalog
from rulegrove.operators.running import running_totals

# Values that share all but their lowest 12 bits are summed together.
PART_BITS = 12


def fit_bins(examples: DataFrame, like: BinCatalog) -> list[tuple]:
    """Rows of a bin catalog with the features of ``like`` and at most as many bins each.

    Of a feature with m bins, cut j is the smallest value that at least j/m of
    the examples don't exceed; equal cuts count once, and none lies at the
    largest value.  A bin includes its upper cut; the outer ones are unbounded.
    Without examples every feature has one bin.  The cuts are exact: they come
    from counts of every value, and only the cuts reach the driver.
    """
    names = [f.name for f in like.features]
    values = examples.select(*[F.col(n).cast("long").alias(n) for n in names], F.lit(1).alias("n")) \
        .unpivot(["n"], names, "feature", "value")
    counts = running_totals(values, ["feature"], "value", ["n"], PART_BITS)
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"), F.max("value").alias("largest"))
    wanted = examples.sparkSession.createDataFrame(
        [(f.name, len(f.bins), j) for f in like.features for j in range(1, len(f.bins))] or [("", 1, 1)],
        "feature string, m long, j long")
    reached = (F.col("n_before") + F.col("n")) * F.col("m") >= F.col("j") * F.col("total")
    not_before = F.col("n_before") * F.col("m") < F.col("j") * F.col("total")
    cuts = (counts.join(F.broadcast(totals), "feature").join(F.broadcast(wanted), "feature")
            .where(reached & not_before & (F.col("value") < F.col("largest")))
            .select("feature", "value").distinct().collect())
    rows = []
    for f in like.features:
        ends = sorted(c["value"] for c in cuts if c["feature"] == f.name)
        starts = [None, *[e + 1 for e in ends]]
        rows += [(f.name, f.idx, i, f"{f.name}_{i}", lo, hi)
                 for i, (lo, hi) in enumerate(zip(starts, [*ends, None]))]
    return rows
