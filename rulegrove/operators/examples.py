"""From posts to labelled examples: one row per image (per group).

An example holds the features and time of the image's oldest post, its number
of posts and the label ``n_posts >= k``.  All builders take optional grouping
columns, so the same plan serves the whole archive (no groups), each arrival
batch (``batch_id``) or any other partition of the data.

Scale: posts are first deduplicated on their sequence number (a shuffle on a
uniformly spread key), then reduced per image with a partially aggregated
``groupBy``, so an image holding a large share of all posts is pre-combined
on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.defaults import REPOST_THRESHOLD
from rulegrove.functions.text import word_count

FEATURE_COLUMNS = ("number_words_title", "attention", "rating", "engagement")
EXAMPLE_COLUMNS = ("image_id", *FEATURE_COLUMNS, "unixtime", "n_posts", "label")


def has_key(posts: DataFrame) -> DataFrame:
    """Posts with a usable key (not NULL, not the -1 sentinel)."""
    return posts.where(F.col("image_id").isNotNull() & (F.col("image_id") != -1))


def valid_posts(posts: DataFrame) -> DataFrame:
    """Posts with a usable key, exact repeated rows counted once.

    Repeated rows share their ``post_seq``; keeping one row per ``post_seq``
    removes them.
    """
    return has_key(posts).dropDuplicates(["post_seq"])


def distinct_posts(posts: DataFrame) -> DataFrame:
    """All posts, exact repeated rows counted once (keys not checked)."""
    return posts.dropDuplicates(["post_seq"])


def valid_post_features(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key, time and features of every valid post, one row per ``post_seq``.

    The projection comes before the de-duplication, so the de-duplicating
    aggregate carries only fixed-width columns and runs as a hash aggregate.
    """
    return post_features(has_key(posts), keep=keep).dropDuplicates(["post_seq"])


def post_features(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project posts to key, time and the four learning features.

    Missing numbers become 0; negative values stay.  ``keep`` names extra
    columns to carry (for example ``arrived_at``).
    """
    return posts.select(
        "post_seq", "image_id", *keep,
        F.coalesce("unixtime", F.lit(0).cast("bigint")).alias("unixtime"),
        word_count(F.col("title")).alias("number_words_title"),
        F.coalesce("total_votes", F.lit(0)).alias("attention"),
        F.coalesce("score", F.lit(0)).alias("rating"),
        F.coalesce("number_of_comments", F.lit(0)).alias("engagement"),
    )


def submission_features(submissions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project parsed feed rows to the same shape as :func:`post_features`.

    ``line_id`` plays the part of the sequence number that breaks time ties.
    """
    return submissions.select(
        F.col("line_id").alias("post_seq"), "image_id", *keep, "unixtime",
        "number_words_title",
        F.col("total_votes").alias("attention"),
        F.col("score").alias("rating"),
        F.col("number_of_comments").alias("engagement"),
    )


def _oldest_first(ties: Sequence[str]) -> Column:
    # Smallest time first; among equal times the largest of the tie columns.
    # bitwise_not reverses the order of whole numbers without risk of overflow.
    return F.struct("unixtime", *[F.bitwise_not(F.col(c)) for c in ties])


def label_column(n_posts: Column, k: int = REPOST_THRESHOLD) -> Column:
    """Class 1 when an image was posted at least ``k`` times."""
    return (n_posts >= F.lit(k)).cast("int")


def build_examples(features: DataFrame, group_cols: Sequence[str] = (),
                   k: int = REPOST_THRESHOLD, ties: Sequence[str] = ("post_seq",)) -> DataFrame:
    """One labelled example per (group, image) from rows of :func:`post_features`.

    Every input row counts as one post; deduplicate first where needed.  Of
    an image's oldest posts, the one with the largest ``ties`` gives the
    features.
    """
    oldest = F.min_by(F.struct(*[F.col(c) for c in FEATURE_COLUMNS], F.col("unixtime")),
                      _oldest_first(ties))
    agg = (features.groupBy(*group_cols, "image_id")
           .agg(F.count(F.lit(1)).alias("n_posts"), oldest.alias("first")))
    return agg.select(
        *group_cols, "image_id",
        *[F.col(f"first.{c}").alias(c) for c in FEATURE_COLUMNS],
        F.col("first.unixtime").alias("unixtime"),
        "n_posts",
        label_column(F.col("n_posts"), k).alias("label"),
    )


def first_post_per_key(features: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Time and features of each image's oldest post."""
    ex = build_examples(features, group_cols)
    return ex.select(*group_cols, "image_id", "unixtime", *FEATURE_COLUMNS)


def repost_counts(posts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Posts per image (per group), the original included."""
    return posts.groupBy(*group_cols, "image_id").agg(F.count(F.lit(1)).alias("n_posts"))


def label_reposts(counts: DataFrame, k: int = REPOST_THRESHOLD) -> DataFrame:
    """Add ``label = n_posts >= k`` to a table of post counts."""
    return counts.withColumn("label", label_column(F.col("n_posts"), k))


def max_reposts(counts: DataFrame) -> DataFrame:
    """The largest post count and how many images have it (NULL and 0 on no input).

    Counts are first reduced to images per distinct count, a table bounded by
    the largest count, then one global aggregate picks the top.
    """
    per_count = counts.groupBy("n_posts").agg(F.count(F.lit(1)).alias("n"))
    return per_count.agg(
        F.max("n_posts").alias("max_posts"),
        F.coalesce(F.max_by("n", "n_posts"), F.lit(0)).cast("bigint").alias("n_images"),
    )


def filter_by_time(examples: DataFrame, cutoff: int, less: bool = True) -> DataFrame:
    """Examples whose first post is before ``cutoff`` (or at/after it when ``less`` is false)."""
    cond = F.col("unixtime") < F.lit(cutoff) if less else F.col("unixtime") >= F.lit(cutoff)
    return examples.where(cond)


def filter_by_class(examples: DataFrame, label: int) -> DataFrame:
    """Examples of one class."""
    return examples.where(F.col("label") == F.lit(label))


def filter_feature_by_class(pairs: DataFrame, label: int) -> DataFrame:
    """Rows of :func:`feature_label_pairs` of one class."""
    return pairs.where(F.col("label") == F.lit(label))


def class_counts(examples: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Examples per class, both classes always present, with their share."""
    agg = examples.groupBy(*group_cols).agg(
        F.count_if(F.col("label") == 0).alias("n0"),
        F.count_if(F.col("label") == 1).alias("n1"),
    )
    total = F.col("n0") + F.col("n1")
    rows = agg.select(*group_cols, F.inline(F.array(
        F.struct(F.lit(0).alias("label"), F.col("n0").alias("n_examples")),
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("n_examples")),
    )), total.alias("_total"))
    return rows.select(
        *group_cols, "label", "n_examples",
        F.when(F.col("_total") > 0, F.col("n_examples") / F.col("_total")).alias("share"),
    )


def repost_count_distribution(counts: DataFrame) -> DataFrame:
    """Images per post count, and images with at least that many posts.

    The distinct post counts are few (bounded by the largest count), so the
    running sum runs over that small table.
    """
    from pyspark.sql import Window

    per_count = counts.groupBy("n_posts").agg(F.count(F.lit(1)).alias("n_images"))
    w = Window.orderBy(F.col("n_posts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_count.select("n_posts", "n_images",
                            F.sum("n_images").over(w).alias("n_images_at_least"))


def feature_label_pairs(examples: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Long form: one (image, feature, value, label) row per example and feature."""
    return examples.unpivot(["image_id", "label"], list(features), "feature", "value") \
        .select("image_id", "feature", "value", "label")
