"""Class counts per bin cell: the sufficient statistics of every tree.

One partially aggregated ``groupBy`` reduces any number of examples to at most
(cells + cells with a missing bin) rows per group; everything the learner does
afterwards reads only these counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.bins import BinCatalog


def cell_class_counts(binned: DataFrame, catalog: BinCatalog,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """n0, n1 per (group, cell) holding at least one example; bins may be NULL."""
    return (binned.groupBy(*group_cols, *catalog.bin_columns())
            .agg(F.count_if(F.col("label") == 0).alias("n0"),
                 F.count_if(F.col("label") == 1).alias("n1")))


def complete_cells(counts: DataFrame, catalog: BinCatalog, groups: DataFrame,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts for every cell of every group, zeros where empty.

    Cells with a missing bin keep their rows when they hold examples.  The
    grid of empty cells is generated per group row (no join with the data).
    """
    bins = catalog.bin_columns()
    grid = groups.select(*group_cols, F.inline(catalog.cell_structs()),
                         F.lit(0).cast("bigint").alias("n0"), F.lit(0).cast("bigint").alias("n1"))
    both = counts.select(*group_cols, *bins, "n0", "n1").unionByName(grid)
    return (both.groupBy(*group_cols, *bins)
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def majority_class(cells: DataFrame) -> DataFrame:
    """Most frequent class of a cell: 1 if n1 > n0; 0 if n0 >= n1 and the cell has rows; NULL if empty."""
    return cells.withColumn(
        "majority",
        F.when(F.col("n0") + F.col("n1") == 0, F.lit(None).cast("int"))
        .when(F.col("n1") > F.col("n0"), F.lit(1))
        .otherwise(F.lit(0)),
    )
