"""Readers for the stored tables, each with a fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_seq", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("unixtime", T.LongType()),
    T.StructField("rawtime", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("total_votes", T.IntegerType()),
    T.StructField("reddit_id", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("downvotes", T.IntegerType()),
    T.StructField("localtime", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("number_of_comments", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

REPOST_HISTORY_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("n_posts", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

PATH_TYPE = T.ArrayType(T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin_idx", T.IntegerType()),
]))

TREE_RULES_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("leaf_no", T.IntegerType()),
    T.StructField("path", PATH_TYPE),
    T.StructField("label", T.IntegerType()),
    T.StructField("trained_at", T.TimestampType()),
])

BIN_RANGES_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("feature_idx", T.IntegerType()),
    T.StructField("bin_idx", T.IntegerType()),
    T.StructField("bin_name", T.StringType()),
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
])

SCHEMAS = {
    "feed_lines": FEED_LINES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "daily_posts": POSTS_SCHEMA,
    "repost_history": REPOST_HISTORY_SCHEMA,
    "tree_rules": TREE_RULES_SCHEMA,
    "bin_ranges": BIN_RANGES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of a stored table below a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_posts(spark: SparkSession, root: str, table: str = "posts") -> DataFrame:
    """Archived posts; ``daily_posts`` is an archive of the same form over many arrival days."""
    return read_table(spark, root, table)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def read_repost_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repost_history")


def read_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_rules")


def read_bin_ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bin_ranges")


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw submission lines from text files, one line per row.

    Files carry no line ids or arrival times, so ``line_id`` is a unique,
    increasing id and ``arrived_at`` is null.
    """
    from pyspark.sql import functions as F

    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.lit(None).cast("timestamp").alias("arrived_at"),
                    F.col("value").alias("line")))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Raw submission lines from a TCP text socket as a stream.

    Each line gets its arrival time; a socket cannot replay, so restarts are
    exact only for file sources.  Line ids are not known on a socket.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select(F.lit(None).cast("bigint").alias("line_id"),
                      F.col("timestamp").alias("arrived_at"), F.col("value").alias("line"))
