"""Running totals along an order, without pulling a large group into one task.

A window over a whole group sorts all of its rows in one task, however large
the group is.  Here the order is cut into parts: totals of the parts are summed
over a small table, and rows are summed only within their part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.lineage import cut_lineage


def running_totals(rows: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], part_bits: int) -> DataFrame:
    """Totals of ``value_cols`` per (group, ``order_col``), and of all smaller ones.

    Returns one row per distinct (group, ``order_col``): the sums of its rows
    under their own names, and ``<value>_before`` with the sums of the group's
    rows that come earlier.  ``order_col`` is a whole number; numbers that
    share all but their lowest ``part_bits`` bits form a part, so a task sees
    at most 2**part_bits rows of one part.
    """
    group_cols = list(group_cols)
    summed = cut_lineage(rows.groupBy(*group_cols, order_col)
                         .agg(*[F.sum(v).alias(v) for v in value_cols])
                         .withColumn("_part", F.shiftright(order_col, part_bits)))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (summed.groupBy(*group_cols, "_part").agg(*[F.sum(v).alias(v) for v in value_cols])
             .select(*group_cols, "_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}")
                                             for v in value_cols]))
    within = (Window.partitionBy(*group_cols, "_part").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (summed.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_in_{v}")
                                 for v in value_cols])
            .join(parts, [*group_cols, "_part"])
            .select(*group_cols, order_col, *value_cols,
                    *[(F.col(f"_{v}") + F.col(f"_in_{v}")).alias(f"{v}_before") for v in value_cols]))
