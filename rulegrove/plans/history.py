"""Jobs that carry repost counts across batches and from the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.batches import arrival_day
from rulegrove.lineage import cut_lineage
from rulegrove.operators import examples as ex
from rulegrove.operators import history as H
from rulegrove.plans.archive import (BATCH_EXAMPLES_CTE, EXAMPLES_CTE, REPOST_COUNTS_SQL,
                                     archive_examples, batch_examples, repost_counts)
from rulegrove.session import job_dir
from rulegrove.sources.tables import read_posts, read_repost_history

# Days without a post after which an image leaves the bounded history.
DAYS_KEPT = 7


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing an earlier run) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """The history log compacted to one row per image, stored as the new history table."""
    compacted = H.compact_history(read_repost_history(spark, root))
    return write_table(compacted, f"{job_dir(spark, 'compact_history', root)}/history")


def merge_repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """The archive's post counts added to the history, stored as the merged history."""
    merged = H.merge_repost_counts(repost_counts(spark, root), read_repost_history(spark, root))
    return write_table(merged, f"{job_dir(spark, 'merge_repost_counts', root)}/history")


def mix_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Examples relabelled with counts that include the history."""
    return H.mix_reposts(archive_examples(spark, root), read_repost_history(spark, root)) \
        .select(*ex.EXAMPLE_COLUMNS)


def running_repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each image's count carried from the history through every batch so far.

    The counts are stored per batch, and with them the history as it stands
    after the last batch, from which a later archive goes on.
    """
    base = job_dir(spark, "running_repost_counts", root)
    history = read_repost_history(spark, root)
    per_batch = batch_examples(spark, root).select(
        "batch_id", "image_id", F.col("n_posts").alias("n_batch"))
    running = write_table(H.with_running_total(per_batch, history)
                          .select("batch_id", "image_id", "n_batch", "n_total"), f"{base}/running")
    write_table(H.merge_repost_counts(
        running.select("image_id", F.col("n_batch").alias("n_posts")), history), f"{base}/history")
    return running


def mixed_batch_examples(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch examples labelled with carried counts (cross-batch mode)."""
    return H.mix_batches(batch_examples(spark, root), read_repost_history(spark, root))


def mixed_examples_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch examples labelled with counts carried across batches and history."""
    return mixed_batch_examples(spark, root).select("batch_id", *ex.EXAMPLE_COLUMNS)


def bounded_history(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, how large a history is that forgets images after a week, and what that costs.

    ``n_missed`` counts the images that were posted before but forgotten by
    then: reposts that the learner would take for new images.  The history as
    it stands after the last day is stored with the job.
    """
    per_day = (ex.valid_posts(read_posts(spark, root, "daily_posts"))
               .groupBy("image_id", arrival_day(F.col("arrived_at")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_posts")))
    stays = cut_lineage(H.bounded_stays(per_day, DAYS_KEPT))
    until = stays.agg(F.max("day").alias("until"))  # one row
    write_table(stays.join(F.broadcast(until), F.col("day") > F.date_sub("until", DAYS_KEPT)).where("leaves")
                .select("image_id", F.col("n_stay").alias("n_posts")),
                f"{job_dir(spark, 'bounded_history', root)}/history")
    return H.bounded_history_by_day(stays, DAYS_KEPT)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

COMPACT_HISTORY_SQL = """SELECT image_id, CAST(sum(n_posts) AS BIGINT) AS n_posts, count(*) AS n_rows,
  max(recorded_at) AS last_recorded_at FROM repost_history GROUP BY image_id"""

MERGED_HISTORY_SQL = f"""SELECT image_id, CAST(sum(n_posts) AS BIGINT) AS n_posts FROM (
  {REPOST_COUNTS_SQL}
  UNION ALL SELECT image_id, n_posts FROM repost_history) GROUP BY image_id"""

MIXED_EXAMPLES_SQL = "WITH " + EXAMPLES_CTE + """, h AS (
  SELECT image_id, sum(n_posts) AS hn FROM repost_history GROUP BY image_id)
SELECT e.image_id, e.number_words_title, e.attention, e.rating, e.engagement, e.unixtime,
       CAST(e.n_posts + coalesce(h.hn, 0) AS BIGINT) AS n_posts,
       CASE WHEN e.n_posts + coalesce(h.hn, 0) >= 2 THEN 1 ELSE 0 END AS label
FROM examples e LEFT JOIN h USING (image_id)"""

_RUNNING_CTE = BATCH_EXAMPLES_CTE + """, h AS (
  SELECT image_id, sum(n_posts) AS hn FROM repost_history GROUP BY image_id
), running AS (
  SELECT b.*, CAST(coalesce(h.hn, 0) + sum(b.n_posts) OVER (PARTITION BY b.image_id
           ORDER BY b.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_total
  FROM batch_examples b LEFT JOIN h USING (image_id)
)"""

RUNNING_COUNTS_SQL = "WITH " + _RUNNING_CTE + """ SELECT batch_id, image_id, n_posts AS n_batch,
  n_total FROM running"""

MIXED_BATCH_EXAMPLES_SQL = "WITH " + _RUNNING_CTE + """ SELECT batch_id, image_id,
  number_words_title, attention, rating, engagement, unixtime, n_total AS n_posts,
  CASE WHEN n_total >= 2 THEN 1 ELSE 0 END AS label FROM running"""

# Straight from the definition: for every day, look at each image's posts up to it.
BOUNDED_HISTORY_SQL = """WITH p AS (
  SELECT image_id, CAST(arrived_at AS DATE) AS day, count(DISTINCT post_seq) AS n FROM daily_posts
  WHERE image_id IS NOT NULL AND image_id <> -1 GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p
), entered AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM p o WHERE o.image_id = p.image_id AND o.day < p.day AND o.day >= p.day - 7)
            AS enters FROM p
), kept AS (
  SELECT d.day, e.image_id, sum(e.n) AS n FROM days d JOIN entered e ON e.day <= d.day
  WHERE e.day >= (SELECT max(s.day) FROM entered s WHERE s.image_id = e.image_id AND s.enters AND s.day <= d.day)
  GROUP BY ALL HAVING max(e.day) >= d.day - 6
), posted AS (
  SELECT p.day, count(*) AS n_images,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p o WHERE o.image_id = p.image_id AND o.day < p.day)) AS n_new,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM kept k WHERE k.image_id = p.image_id AND k.day = p.day - 1)) AS n_known
  FROM p GROUP BY ALL
), forgotten AS (
  SELECT k.day + 1 AS day, count(*) AS n FROM kept k
  WHERE NOT EXISTS (SELECT 1 FROM kept o WHERE o.image_id = k.image_id AND o.day = k.day + 1) GROUP BY ALL
), sizes AS (SELECT day, count(*) AS n, CAST(sum(n) AS BIGINT) AS n_posts FROM kept GROUP BY ALL)
SELECT d.day, coalesce(n_images, 0) AS n_images, coalesce(n_new, 0) AS n_new, coalesce(n_known, 0) AS n_known,
       coalesce(n_images - n_new - n_known, 0) AS n_missed, coalesce(f.n, 0) AS n_forgotten,
       coalesce(s.n, 0) AS n_kept, coalesce(s.n_posts, 0) AS n_kept_posts
FROM days d LEFT JOIN posted USING (day) LEFT JOIN forgotten f USING (day) LEFT JOIN sizes s USING (day)"""
