"""Repost counts carried across batches.

The history is a log of (image_id, n_posts) rows, one per earlier batch in
which the image was seen; an image's carried count is the sum of its rows.
Every operator here first sums the history per image (a partially aggregated
``groupBy``), so an image with many rows never lands whole in one task, and
then meets the batch side with a 1:1 key join or a union + ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.defaults import REPOST_THRESHOLD
from rulegrove.operators.examples import label_column


def history_sums(history: DataFrame) -> DataFrame:
    """image_id, n_posts: the carried count of each image."""
    return history.groupBy("image_id").agg(F.sum("n_posts").cast("bigint").alias("n_posts"))


def compact_history(history: DataFrame) -> DataFrame:
    """One row per image: summed count, number of rows, latest recording time."""
    return history.groupBy("image_id").agg(
        F.sum("n_posts").cast("bigint").alias("n_posts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("recorded_at").alias("last_recorded_at"))


def merge_repost_counts(batch_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Batch counts plus history sums, keeping images of either side.

    Written as a union followed by one aggregation rather than a full outer
    join: one shuffle, combined on the map side, and associative in how the
    history rows are grouped.
    """
    both = batch_counts.select("image_id", "n_posts").unionByName(
        history.select("image_id", "n_posts"))
    return both.groupBy("image_id").agg(F.sum("n_posts").cast("bigint").alias("n_posts"))


def mix_reposts(examples: DataFrame, history: DataFrame, k: int = REPOST_THRESHOLD) -> DataFrame:
    """Examples with history counts added and labels recomputed; history-only images dropped."""
    sums = history_sums(history).withColumnRenamed("n_posts", "_h")
    mixed = examples.join(sums, "image_id", "left") \
        .withColumn("n_posts", F.col("n_posts") + F.coalesce("_h", F.lit(0)))
    return mixed.drop("_h").withColumn("label", label_column(F.col("n_posts"), k))


def with_running_total(batch_rows: DataFrame, history: DataFrame, count_col: str = "n_batch"
                       ) -> DataFrame:
    """Add ``n_total`` = history + ``count_col`` of this and all earlier batches, per image.

    ``batch_rows``: one row per (batch_id, image_id), other columns kept.
    The running sum is a window per image over its batches; an image has at
    most one row per batch, so even the busiest image's window is bounded by
    the number of batches.
    """
    w = Window.partitionBy("image_id").orderBy("batch_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    sums = history_sums(history).withColumnRenamed("n_posts", "_h")
    running = batch_rows.withColumn("_run", F.sum(count_col).over(w))
    return (running.join(sums, "image_id", "left")
            .withColumn("n_total", (F.col("_run") + F.coalesce("_h", F.lit(0))).cast("bigint"))
            .drop("_run", "_h"))


def mix_batches(batch_examples: DataFrame, history: DataFrame, k: int = REPOST_THRESHOLD
                ) -> DataFrame:
    """Per-batch examples relabelled with history plus this and earlier batches' posts."""
    mixed = with_running_total(batch_examples, history, count_col="n_posts")
    return (mixed.withColumn("n_posts", F.col("n_total")).drop("n_total")
            .withColumn("label", label_column(F.col("n_posts"), k)))


def bounded_stays(per_day: DataFrame, days_kept: int) -> DataFrame:
    """How each image fares in a history that forgets images not posted for ``days_kept`` days.

    ``per_day``: image_id, day, n_posts, one row per image and day with posts.
    Adds ``gap`` (days since the image's posts before; null for none),
    ``n_stay`` (its posts since it last entered the history) and ``leaves``
    (it isn't posted again before it is forgotten).
    """
    by_day = Window.partitionBy("image_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    followed = per_day.select(
        "*", F.date_diff("day", F.lag("day").over(by_day)).alias("gap"),
        F.coalesce(F.date_diff(F.lead("day").over(by_day), "day") > days_kept, F.lit(True)).alias("leaves"),
        F.sum("n_posts").over(so_far).alias("_run"))
    enters = F.col("gap").isNull() | (F.col("gap") > days_kept)
    before = F.last(F.when(enters, F.col("_run") - F.col("n_posts")), ignorenulls=True).over(so_far)
    return followed.withColumn("n_stay", F.col("_run") - before).drop("_run")


def bounded_history_by_day(stays: DataFrame, days_kept: int) -> DataFrame:
    """Daily figures of a bounded history from rows of :func:`bounded_stays`.

    One row per calendar day from the first to the last: images posted, split
    into new, known and missed ones (posted before, but forgotten by then),
    images forgotten on the day, and images and posts in the history after it.
    """
    figures = ("n_images", "n_new", "n_known", "n_missed", "n_forgotten", "posts", "posts_forgotten")
    posted = stays.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_images"), F.count_if(F.col("gap").isNull()).alias("n_new"),
        F.count_if(F.col("gap") <= days_kept).alias("n_known"),
        F.count_if(F.col("gap") > days_kept).alias("n_missed"), F.sum("n_posts").alias("posts"))
    forgotten = stays.where("leaves").groupBy(F.date_add("day", days_kept).alias("day")).agg(
        F.count(F.lit(1)).alias("n_forgotten"), F.sum("n_stay").alias("posts_forgotten"))
    days = (posted.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    daily = (days.join(posted, "day", "left").join(forgotten, "day", "left")
             .select("day", *[F.coalesce(f, F.lit(0)).cast("bigint").alias(f) for f in figures]))
    # One row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", *figures[:5],
        F.sum(F.col("n_new") + F.col("n_missed") - F.col("n_forgotten")).over(so_far).alias("n_kept"),
        F.sum(F.col("posts") - F.col("posts_forgotten")).over(so_far).alias("n_kept_posts"))
