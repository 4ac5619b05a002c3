"""Chances from trees, and how well they rank examples.

A leaf's chance is the share of class 1 among its training examples.  Like
predictions, chances depend only on the cell code, so examples are judged as
class counts per cell, a table whose size doesn't grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.operators.bins import BinCatalog
from rulegrove.operators.scoring import leaf_cells


def with_chances(cells: DataFrame, leaves: DataFrame, catalog: BinCatalog,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``prediction``, ``is_fallback`` and ``chance`` to rows with cell codes.

    ``leaves`` are those of grown trees, with their training counts n0 and n1.
    Leaves without a class predict 0 as a fallback but have a chance; an empty
    leaf, or none, has chance 0.
    """
    codes = [f"c_{f.name}" for f in catalog.features]
    n = F.col("n0") + F.col("n1")
    judged = leaf_cells(leaves, catalog, group_cols).select(
        *group_cols, *codes, "label", F.when(n > 0, F.col("n1") / n).alias("chance"))
    judged = judged.withColumnsRenamed({"label": "_label", "chance": "_chance"})
    return cells.join(judged, [*group_cols, *codes], "left").select(
        *cells.columns, F.coalesce("_label", F.lit(0)).alias("prediction"),
        F.col("_label").isNull().alias("is_fallback"), F.coalesce("_chance", F.lit(0.0)).alias("chance"))


def ranking_quality(judged: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Test figures per group from class counts with ``prediction`` and ``chance``.

    Returns n_test, n_label1, n_wrong, error and ``auc``: the share of pairs of
    a class 1 and a class 0 example in which the former has the higher chance,
    equal chances counting half; null where a class is missing.
    """
    wrong = F.when(F.col("prediction") == 1, F.col("n0")).otherwise(F.col("n1"))
    per_chance = judged.groupBy(*group_cols, "chance").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum(wrong).alias("wrong"))
    lower = Window.partitionBy(*group_cols).orderBy("chance").rowsBetween(Window.unboundedPreceding, -1)
    # Doubles: the number of pairs may pass the range of whole numbers.
    won = F.col("n1").cast("double") * (F.coalesce(F.sum("n0").over(lower), F.lit(0)) + F.col("n0") / 2)
    pairs = F.sum("n0").cast("double") * F.sum("n1")
    return per_chance.withColumn("won", won).groupBy(*group_cols).agg(
        F.sum(F.col("n0") + F.col("n1")).alias("n_test"), F.sum("n1").alias("n_label1"),
        F.sum("wrong").alias("n_wrong"),
        (F.sum("wrong") / F.sum(F.col("n0") + F.col("n1"))).alias("error"),
        F.when(pairs > 0, F.sum("won") / pairs).alias("auc"))
