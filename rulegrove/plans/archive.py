"""Jobs over the typed post archive: from posts to labelled examples.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.functions.batches import arrival_day, batch_id
from rulegrove.functions.text import word_count
from rulegrove.operators import examples as ex
from rulegrove.operators.holdout import holdout_split as split_examples
from rulegrove.sources.tables import read_posts

# Cut-off of the time filter report: 2021-01-01 00:00:00 UTC.
TIME_CUTOFF = 1609459200

# Threshold of the label report that differs from the learner's default.
LABEL_REPORT_K = 3


def archive_features(spark: SparkSession, root: str, keep: tuple[str, ...] = (),
                     table: str = "posts") -> DataFrame:
    """Valid, deduplicated posts projected to key, time and features."""
    return ex.valid_post_features(read_posts(spark, root, table), keep=keep)


def archive_examples(spark: SparkSession, root: str) -> DataFrame:
    """One labelled example per image over the whole archive (k = 2)."""
    return ex.build_examples(archive_features(spark, root))


def batch_examples(spark: SparkSession, root: str, table: str = "posts") -> DataFrame:
    """One labelled example per (arrival batch, image): each batch on its own."""
    feats = archive_features(spark, root, keep=("arrived_at",), table=table) \
        .withColumn("batch_id", batch_id(F.col("arrived_at")))
    return ex.build_examples(feats, group_cols=["batch_id"])


def day_examples(spark: SparkSession, root: str) -> DataFrame:
    """One labelled example per (UTC arrival day, image): each day on its own."""
    feats = archive_features(spark, root, keep=("arrived_at",), table="daily_posts") \
        .withColumn("day", arrival_day(F.col("arrived_at")))
    return ex.build_examples(feats, group_cols=["day"])


def build_examples(spark: SparkSession, root: str) -> DataFrame:
    """Examples table: features of each image's oldest post, post count and label."""
    return archive_examples(spark, root).select(*ex.EXAMPLE_COLUMNS)


def first_post_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Time and features of each image's oldest post."""
    return ex.first_post_per_key(archive_features(spark, root))


def repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per image, the original included, repeated rows once."""
    return ex.repost_counts(ex.valid_posts(read_posts(spark, root)).select("image_id"))


def label_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Label each image by whether it was posted at least three times."""
    return ex.label_reposts(repost_counts(spark, root), k=LABEL_REPORT_K)


def max_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Largest post count of any image and the number of images with it."""
    return ex.max_reposts(repost_counts(spark, root))


def filter_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Examples whose oldest post predates 2021-01-01 UTC."""
    return ex.filter_by_time(build_examples(spark, root), TIME_CUTOFF, less=True)


def examples_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Examples built within each 240-second arrival batch."""
    return batch_examples(spark, root).select("batch_id", *ex.EXAMPLE_COLUMNS)


def repost_delays(spark: SparkSession, root: str) -> DataFrame:
    """Days between an image's first and second post, and the share of images within each delay.

    It tells how long to wait before an image without a second post may be
    labelled as posted once.
    """
    times = ex.valid_posts(read_posts(spark, root)).where(F.col("unixtime").isNotNull())
    # The rank limit also applies before the shuffle, so of the most posted
    # image every task sends two rows.
    by_time = Window.partitionBy("image_id").orderBy("unixtime")
    first_two = (times.select("image_id", "unixtime", F.row_number().over(by_time).alias("nth"))
                 .where(F.col("nth") <= 2))
    delay = F.when(F.count(F.lit(1)) == 2, F.expr("(max(unixtime) - min(unixtime)) div 86400"))
    per_delay = (first_two.groupBy("image_id").agg(delay.alias("delay_days"))
                 .groupBy("delay_days").agg(F.count(F.lit(1)).alias("n_images")))
    # One row per delay; images without a second post come last.
    so_far = Window.orderBy(F.col("delay_days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    within = F.sum("n_images").over(so_far)
    return (per_delay.select("delay_days", "n_images", within.alias("n_images_within"),
                             (within / F.sum("n_images").over(Window.partitionBy())).alias("share_within"))
            .where(F.col("delay_days").isNotNull()))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Examples per class with their share."""
    return ex.class_counts(archive_examples(spark, root))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 80/20 split of the examples in hash order."""
    return split_examples(archive_examples(spark, root)).select("image_id", "pos", "is_train")


def repost_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Images per post count and images with at least that count."""
    return ex.repost_count_distribution(repost_counts(spark, root))


def title_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count of every distinct post's title."""
    words = read_posts(spark, root).select("post_seq", "image_id",
                                           word_count(F.col("title")).alias("words"))
    return ex.distinct_posts(words)


def extract_features(spark: SparkSession, root: str) -> DataFrame:
    """Key, time and the four learning features of every valid post."""
    return archive_features(spark, root).select(
        "post_seq", "image_id", "unixtime", "number_words_title", "attention", "rating",
        "engagement")


def feature_label_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One (image, feature, value, label) row per example and feature."""
    return ex.feature_label_pairs(archive_examples(spark, root))


def filter_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Examples of images posted at least twice."""
    return ex.filter_by_class(build_examples(spark, root), 1)


def filter_feature_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Feature values, in long form, of images posted at least twice."""
    return ex.filter_feature_by_class(feature_label_pairs(spark, root), 1)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).  Each statement
# states what its job returns in plain SQL; tests compare the two.

# Words of a title the way the learner counts them (see functions.text).
TITLE_WORDS_SQL = """CAST(CASE WHEN coalesce({t}, '') = '' THEN 1
     WHEN rtrim({t}, ' ') = '' THEN 0
     ELSE len(string_split(rtrim({t}, ' '), ' ')) END AS INTEGER)"""

# Valid posts (usable key, one row per post_seq) projected to the features.
POST_FEATURES_CTE = f"""valid_posts AS (
  SELECT * EXCLUDE (_dup) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_seq) AS _dup
    FROM posts WHERE image_id IS NOT NULL AND image_id <> -1) WHERE _dup = 1
), features AS (
  SELECT post_seq, image_id, coalesce(unixtime, 0) AS unixtime,
         {TITLE_WORDS_SQL.format(t='title')} AS number_words_title,
         coalesce(total_votes, 0) AS attention, coalesce(score, 0) AS rating,
         coalesce(number_of_comments, 0) AS engagement,
         CAST(epoch_us(arrived_at) // 240000000 AS BIGINT) AS batch_id
  FROM valid_posts
)"""

# One labelled example per image: oldest post's features, post count, label.
EXAMPLES_CTE = POST_FEATURES_CTE + """, examples AS (
  SELECT image_id, number_words_title, attention, rating, engagement, unixtime, n_posts,
         CASE WHEN n_posts >= 2 THEN 1 ELSE 0 END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY unixtime, post_seq DESC) AS rn,
               count(*) OVER (PARTITION BY image_id) AS n_posts FROM features)
  WHERE rn = 1
)"""

# The same per (arrival batch, image).
BATCH_EXAMPLES_CTE = POST_FEATURES_CTE + """, batch_examples AS (
  SELECT batch_id, image_id, number_words_title, attention, rating, engagement, unixtime, n_posts,
         CASE WHEN n_posts >= 2 THEN 1 ELSE 0 END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, image_id
                                     ORDER BY unixtime, post_seq DESC) AS rn,
               count(*) OVER (PARTITION BY batch_id, image_id) AS n_posts FROM features)
  WHERE rn = 1
)"""

REPOST_DELAYS_SQL = "WITH " + POST_FEATURES_CTE + """, ranked AS (
  SELECT image_id, unixtime, row_number() OVER (PARTITION BY image_id ORDER BY unixtime) AS nth
  FROM valid_posts WHERE unixtime IS NOT NULL
), delays AS (
  SELECT image_id, CASE WHEN count(*) = 2 THEN (max(unixtime) - min(unixtime)) // 86400 END AS delay_days
  FROM ranked WHERE nth <= 2 GROUP BY image_id
)
SELECT d.delay_days, d.n_images, w.n_images_within,
       w.n_images_within / (SELECT count(*) FROM delays) AS share_within
FROM (SELECT delay_days, count(*) AS n_images FROM delays WHERE delay_days IS NOT NULL GROUP BY ALL) d,
     LATERAL (SELECT count(*) AS n_images_within FROM delays x WHERE x.delay_days <= d.delay_days) w"""

EXAMPLES_SQL = "WITH " + EXAMPLES_CTE + " SELECT * FROM examples"

FIRST_POST_SQL = ("WITH " + EXAMPLES_CTE + " SELECT image_id, unixtime, number_words_title,"
                  " attention, rating, engagement FROM examples")

REPOST_COUNTS_SQL = """SELECT image_id, count(DISTINCT post_seq) AS n_posts FROM posts
WHERE image_id IS NOT NULL AND image_id <> -1 GROUP BY image_id"""

LABEL_AT_THREE_SQL = f"""SELECT image_id, n_posts, CASE WHEN n_posts >= 3 THEN 1 ELSE 0 END AS label
FROM ({REPOST_COUNTS_SQL})"""

MAX_REPOSTS_SQL = f"""SELECT max(n_posts) AS max_posts,
  CAST(count(*) FILTER (WHERE n_posts = (SELECT max(n_posts) FROM ({REPOST_COUNTS_SQL}))) AS BIGINT)
    AS n_images
FROM ({REPOST_COUNTS_SQL})"""

EXAMPLES_BEFORE_2021_SQL = "WITH " + EXAMPLES_CTE + " SELECT * FROM examples WHERE unixtime < 1609459200"

EXAMPLES_PER_BATCH_SQL = "WITH " + BATCH_EXAMPLES_CTE + " SELECT * FROM batch_examples"

CLASS_COUNTS_SQL = "WITH " + EXAMPLES_CTE + """, c AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM examples)
SELECT 0 AS label, n0 AS n_examples, CASE WHEN n0 + n1 > 0 THEN n0 / (n0 + n1) END AS share FROM c
UNION ALL
SELECT 1, n1, CASE WHEN n0 + n1 > 0 THEN n1 / (n0 + n1) END FROM c"""

# Exact 80/20 split in the reproducible hash order.
HOLDOUT_SPLIT_SQL = "WITH " + EXAMPLES_CTE + """, h AS (
  SELECT image_id,
         (((image_id % 2147483647) + 2147483647) % 2147483647) * 1103515245 % 2147483647 AS h
  FROM examples)
SELECT image_id, row_number() OVER (ORDER BY h, image_id) AS pos,
       row_number() OVER (ORDER BY h, image_id) <= (count(*) OVER () * 80) // 100 AS is_train
FROM h"""

REPOST_COUNT_DISTRIBUTION_SQL = f"""SELECT n_posts, count(*) AS n_images,
  CAST(sum(count(*)) OVER (ORDER BY n_posts DESC) AS BIGINT) AS n_images_at_least
FROM ({REPOST_COUNTS_SQL}) GROUP BY n_posts"""

TITLE_WORD_COUNT_SQL = f"""SELECT post_seq, any_value(image_id) AS image_id,
  any_value({TITLE_WORDS_SQL.format(t='title')}) AS words
FROM posts GROUP BY post_seq"""

EXTRACT_FEATURES_SQL = ("WITH " + POST_FEATURES_CTE + " SELECT post_seq, image_id, unixtime,"
                        " number_words_title, attention, rating, engagement FROM features")

FEATURE_LABEL_PAIRS_SQL = "WITH " + EXAMPLES_CTE + """
SELECT image_id, 'number_words_title' AS feature, number_words_title AS value, label FROM examples
UNION ALL SELECT image_id, 'attention', attention, label FROM examples
UNION ALL SELECT image_id, 'rating', rating, label FROM examples
UNION ALL SELECT image_id, 'engagement', engagement, label FROM examples"""

REPOSTED_EXAMPLES_SQL = f"SELECT * FROM ({EXAMPLES_SQL}) WHERE label = 1"

REPOSTED_FEATURES_SQL = f"SELECT * FROM ({FEATURE_LABEL_PAIRS_SQL}) WHERE label = 1"
