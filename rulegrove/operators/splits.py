"""Bin entropies and the learner's split ranking.

A feature's split score is ``entropy_before - sum of its bins' entropies``,
with every declared bin counted (an empty bin adds 1.0) and no weighting by
bin size.  The smallest sum wins; sums are compared rounded, ties going to
the lower feature index.  This is deliberately not information gain.

All functions read per-cell class counts, never example rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.defaults import SCORE_DECIMALS
from rulegrove.functions.entropy import entropy
from rulegrove.functions.literals import struct_array
from rulegrove.operators.bins import BinCatalog


def _bin_structs(catalog: BinCatalog):
    return struct_array(["feature", "feature_idx", "bin_idx", "bin_name"],
                        [(f.name, f.idx, b, n) for f in catalog.features
                         for b, n in zip(f.bins, f.names)])


def bin_entropy(cells: DataFrame, groups: DataFrame, catalog: BinCatalog,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """n0, n1 and entropy of every (group, feature, bin), empty bins included.

    ``groups`` lists the groups to report (one row each); without group
    columns pass any one-row DataFrame.  Examples with no bin for a feature
    count in no bin of it.
    """
    per_bin = cells.select(*group_cols, "n0", "n1", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("feature"), F.col(f.bin_column).alias("bin_idx"))
        for f in catalog.features
    ]))).where(F.col("bin_idx").isNotNull())
    sums = (per_bin.groupBy(*group_cols, "feature", "bin_idx")
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    grid = groups.select(*group_cols).distinct().select(*group_cols, F.inline(_bin_structs(catalog)))
    joined = grid.join(sums, on=[*group_cols, "feature", "bin_idx"], how="left")
    n0 = F.coalesce("n0", F.lit(0)).cast("bigint")
    n1 = F.coalesce("n1", F.lit(0)).cast("bigint")
    return joined.select(*group_cols, "feature", "feature_idx", "bin_idx", "bin_name",
                         n0.alias("n0"), n1.alias("n1"), entropy(n0, n1).alias("entropy"))


def split_scores(bin_ent: DataFrame, group_cols: Sequence[str] = (),
                 entropy_before: float = 1.0) -> DataFrame:
    """Per (group, feature): entropy_sum, score and rank (1 = chosen split)."""
    sums = (bin_ent.groupBy(*group_cols, "feature", "feature_idx")
            .agg(F.sum("entropy").alias("entropy_sum")))
    w = Window.partitionBy(*group_cols).orderBy(F.round("entropy_sum", SCORE_DECIMALS),
                                                F.col("feature_idx"))
    return sums.select(*group_cols, "feature", "feature_idx", "entropy_sum",
                       (F.lit(entropy_before) - F.col("entropy_sum")).alias("score"),
                       F.row_number().over(w).cast("int").alias("rank"))


def best_split(bin_ent: DataFrame, scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Bins of the rank-1 feature with their counts and entropies."""
    top = scores.where(F.col("rank") == 1).select(*group_cols, "feature")
    return bin_ent.join(top, on=[*group_cols, "feature"])
