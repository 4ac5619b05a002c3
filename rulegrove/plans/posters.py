"""What is known about the poster of an image at the moment of posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.lineage import cut_lineage
from rulegrove.operators.examples import has_key
from rulegrove.operators.running import running_totals
from rulegrove.sources.tables import read_posts

# Posts of 2**17 seconds (a day and a half) are summed together.
PART_BITS = 17


def author_record(spark: SparkSession, root: str) -> DataFrame:
    """For each image, what its first poster had posted before, and with what success.

    ``n_posts_before`` counts the poster's earlier posts, ``n_images_before``
    the images that they were first to post, and ``n_reposted_before`` those of
    them that had been posted again by then, by anyone.  Only what happened
    strictly before the image's first post counts, so the figures can serve as
    features of a prediction.  Posts without a time are left out; an unknown
    poster (no name or an empty one) has no record, only nulls.
    """
    posts = cut_lineage(has_key(read_posts(spark, root)).where(F.col("unixtime").isNotNull())
                        .select("post_seq", "image_id", "unixtime", "username").dropDuplicates(["post_seq"]))
    # The rank limit also applies before the shuffle: every task sends at most two rows of an image.
    in_order = Window.partitionBy("image_id").orderBy("unixtime", F.desc("post_seq"))
    first_two = posts.withColumn("nth", F.row_number().over(in_order)).where("nth <= 2")
    images = cut_lineage(first_two.groupBy("image_id").agg(
        F.max(F.when(F.col("nth") == 1, F.col("username"))).alias("username"),
        F.min("unixtime").alias("unixtime"),
        F.max(F.when(F.col("nth") == 2, F.col("unixtime"))).alias("again_at")))

    def events(rows: DataFrame, time: str, kind: str) -> DataFrame:
        kinds = ("n_posts", "n_images", "n_reposted")
        return rows.where(F.col(time).isNotNull() & (F.col("username") != "")).select(
            "username", F.col(time).alias("unixtime"), *[F.lit(int(k == kind)).alias(k) for k in kinds])

    happened = (events(posts, "unixtime", "n_posts").unionAll(events(images, "unixtime", "n_images"))
                .unionAll(events(images, "again_at", "n_reposted")))
    record = running_totals(happened, ["username"], "unixtime", ["n_posts", "n_images", "n_reposted"], PART_BITS)
    return images.join(record, ["username", "unixtime"], "left").select(
        "image_id", "username", "unixtime", "n_posts_before", "n_images_before", "n_reposted_before")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

AUTHOR_RECORD_SQL = """WITH p AS (
  SELECT DISTINCT post_seq, image_id, unixtime, username FROM posts
  WHERE image_id IS NOT NULL AND image_id <> -1 AND unixtime IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY unixtime, post_seq DESC) AS nth FROM p
), images AS (
  SELECT a.image_id, a.username, a.unixtime, b.unixtime AS again_at
  FROM (SELECT * FROM ranked WHERE nth = 1) a LEFT JOIN (SELECT * FROM ranked WHERE nth = 2) b USING (image_id)
), posted AS (
  SELECT i.image_id, count(p.post_seq) AS n
  FROM images i LEFT JOIN p ON p.username = i.username AND p.unixtime < i.unixtime GROUP BY ALL
), started AS (
  SELECT i.image_id, count(o.image_id) AS n, count(o.image_id) FILTER (WHERE o.again_at < i.unixtime) AS n_again
  FROM images i LEFT JOIN images o ON o.username = i.username AND o.unixtime < i.unixtime GROUP BY ALL
)
SELECT i.image_id, i.username, i.unixtime,
       CASE WHEN i.username <> '' THEN posted.n END AS n_posts_before,
       CASE WHEN i.username <> '' THEN started.n END AS n_images_before,
       CASE WHEN i.username <> '' THEN started.n_again END AS n_reposted_before
FROM images i JOIN posted USING (image_id) JOIN started USING (image_id)"""
