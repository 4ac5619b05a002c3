"""Exact, reproducible training/test split.

Examples are ordered by a hash of the image id (then the id); the first
floor(n * 80 / 100) of each group train and the rest are held out, so the
test set is never empty when the group has examples.

How it runs: a global ``row_number`` would pull every row into one task.
Instead the hash range is cut into buckets that follow the order; rows are
numbered within (group, bucket), bucket sizes are summed into offsets over a
small (groups x buckets) table, and the position is offset + number.  The
hash spreads images evenly, and an image has one example per group, so no
bucket is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.defaults import TRAIN_PERCENT
from rulegrove.functions.order import holdout_hash

# Buckets of the 31-bit hash range, 2^(31 - shift).  A whole-archive split
# uses 16384 buckets, so even 10^10 examples rank about 10^6 rows per window
# task; a split within arrival batches (each a small share of the archive)
# uses 1024 buckets per batch.
GLOBAL_BUCKET_SHIFT = 17
GROUPED_BUCKET_SHIFT = 21


def exact_positions(df: DataFrame, group_cols: Sequence[str], order_col: str,
                    tie_col: str, bucket_col: str) -> DataFrame:
    """Add ``pos`` (1-based place by order_col, tie_col within the group) and ``n_group``.

    ``bucket_col`` must never decrease along the order within a group.
    """
    group_cols = list(group_cols)
    sizes = df.groupBy(*group_cols, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = sizes.select(*group_cols, bucket_col,
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(whole).alias("n_group"))
    within = Window.partitionBy(*group_cols, bucket_col).orderBy(order_col, tie_col)
    numbered = df.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, on=[*group_cols, bucket_col])
            .withColumn("pos", (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_offset", "_rn"))


def holdout_split(examples: DataFrame, group_cols: Sequence[str] = (),
                  train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``pos``, ``n_group`` and ``is_train`` to examples (one row per image per group)."""
    shift = GROUPED_BUCKET_SHIFT if group_cols else GLOBAL_BUCKET_SHIFT
    with_hash = (examples.withColumn("_h", holdout_hash(F.col("image_id")))
                 .withColumn("_bucket", F.shiftright(F.col("_h"), shift)))
    ranked = exact_positions(with_hash, group_cols, "_h", "image_id", "_bucket")
    n_train = F.expr(f"(n_group * {int(train_percent)}) div 100")
    return (ranked.withColumn("is_train", F.col("pos") <= n_train)
            .drop("_h", "_bucket"))


def split_sizes(n: int, train_percent: int = TRAIN_PERCENT) -> tuple[int, int]:
    """(training rows, test rows) for n examples."""
    n_train = n * train_percent // 100
    return n_train, n - n_train
