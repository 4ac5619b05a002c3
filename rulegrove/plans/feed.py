"""Jobs over raw feed lines: ingest, quarantine, data quality and batch figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.defaults import TRAIN_PERCENT
from rulegrove.functions.batches import batch_id, batch_start
from rulegrove.functions.numbers import strict_int
from rulegrove.lineage import cut_lineage
from rulegrove.operators import examples as ex
from rulegrove.plans.archive import TITLE_WORDS_SQL
from rulegrove.session import job_dir
from rulegrove.sources.feed import REASONS, SUBMISSION_COLUMNS, parse_lines, rejected_lines
from rulegrove.sources.tables import read_feed_lines

# Precision of the distinct-image sketch: 2^14 registers, about 0.8% relative
# standard error; small counts are kept exactly by the sketch's list mode.
SKETCH_LG_K = 14


def parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its parsed fields and rejection reason."""
    return parse_lines(read_feed_lines(spark, root))


def ingest(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantined rows in one pass; return both tables.

    Rows are written once, partitioned by ``outcome`` ('valid' or the
    rejection reason), so the submissions table and the quarantine are two
    partition sets of one write, and rerunning replaces both.
    """
    out = parsed.select(*SUBMISSION_COLUMNS, "line",
                        F.coalesce("reason", F.lit("valid")).alias("outcome"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    # With the schema given, a feed without rows reads as a table without rows.
    stored = parsed.sparkSession.read.schema(out.schema).parquet(path)
    valid = stored.where(F.col("outcome") == "valid").select(*SUBMISSION_COLUMNS)
    quarantine = stored.where(F.col("outcome") != "valid").select(
        "line_id", "arrived_at", F.col("outcome").alias("reason"), "line")
    return valid, quarantine


def parse_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Ingest job: typed submissions table, with malformed lines quarantined."""
    valid, _ = ingest(parsed_feed(spark, root), f"{job_dir(spark, 'ingest', root)}/submissions")
    return valid


def reject_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row that parsing drops or rejects, with the first failing check."""
    return rejected_lines(parsed_feed(spark, root)).select("line_id", "arrived_at", "reason", "line")


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows and distinct line ids per reason, all four reasons listed."""
    rejects = rejected_lines(parsed_feed(spark, root))
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_distinct("line_id").alias("n_line_ids"))
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_line_ids", F.lit(0)).cast("bigint").alias("n_line_ids")))


def line_examples(valid: DataFrame, group_cols=()) -> DataFrame:
    """One labelled example per image (per group) from parsed feed rows."""
    return ex.build_examples(ex.submission_features(valid, keep=tuple(group_cols)), group_cols)


def build_examples_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse the feed (writing submissions and quarantine) and build the examples table."""
    base = job_dir(spark, "build_examples_from_lines", root)
    valid, _ = ingest(parsed_feed(spark, root), f"{base}/submissions")
    examples = line_examples(valid).select(*ex.EXAMPLE_COLUMNS)
    examples.write.mode("overwrite").parquet(f"{base}/examples")
    return spark.read.parquet(f"{base}/examples")


def feed_replays(spark: SparkSession, root: str) -> DataFrame:
    """Line ids received more than once, with their arrival span."""
    lines = read_feed_lines(spark, root)
    return (lines.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_distinct("arrived_at").alias("n_arrivals"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
        .where(F.col("n_received") >= 2))


def sort_feed_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line once, in order of posting time, also written as text files to replay.

    Of a line that was sent again, the copy that arrived first counts.  Lines
    without a readable time come last.  The text files lie in the job's folder
    below ``lines``; read one after the other by name they give the order.
    """
    once = (read_feed_lines(spark, root).groupBy("line_id")
            .agg(F.min_by("line", "arrived_at").alias("line")))
    posted_at = strict_int(F.get(F.split("line", ",", -1), 1), "bigint")
    ordered = once.withColumn("unixtime", posted_at).orderBy(F.asc_nulls_last("unixtime"), "line_id")
    # The sort leaves sorted partitions that follow each other; the id holds
    # the partition above its 33rd bit, and the row's place in it below.
    placed = cut_lineage(ordered.withColumn("_id", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright("_id", 33)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    in_part = F.col("_id") - F.shiftleft("_part", 33)
    placed.orderBy("_id").select("line").write.mode("overwrite").text(
        f"{job_dir(spark, 'sort_feed_by_date', root)}/lines")
    return placed.join(F.broadcast(offsets), "_part").select(  # one row per partition
        (F.col("_offset") + in_part + 1).alias("pos"), "line_id", "unixtime", "line")


def micro_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every 240-second batch from the first to the last arrival, empty ones included."""
    lines = read_feed_lines(spark, root).withColumn("batch_id", batch_id(F.col("arrived_at")))
    per_batch = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.count_distinct("line_id").alias("n_line_ids"))
    spine = per_batch.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")) \
        .where(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("batch_id"))
    return (spine.join(per_batch, "batch_id", "left")
            .select("batch_id", batch_start(F.col("batch_id")).alias("batch_start"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_line_ids", F.lit(0)).cast("bigint").alias("n_line_ids")))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: lines, valid rows, examples, positives and the split sizes."""
    parsed = parsed_feed(spark, root).withColumn("batch_id", batch_id(F.col("arrived_at")))
    per_image = (parsed.where(F.col("reason").isNull())
                 .groupBy("batch_id", "image_id").agg(F.count(F.lit(1)).alias("n")))
    images = per_image.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("n_valid"),
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("n") >= 2).alias("n_label1"))
    lines = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
    out = lines.join(images, "batch_id", "left")
    n_examples = F.coalesce("n_examples", F.lit(0)).cast("bigint")
    n_train = F.expr(f"coalesce(n_examples, 0) * {int(TRAIN_PERCENT)} div 100").cast("bigint")
    return out.select("batch_id", "n_lines",
                      F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid"),
                      n_examples.alias("n_examples"),
                      F.coalesce("n_label1", F.lit(0)).cast("bigint").alias("n_label1"),
                      n_train.alias("n_train"), (n_examples - n_train).alias("n_test"))


def approx_distinct_images_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct images per batch from mergeable HLL sketches.

    Sketches are built per task and merged, so no image ids are shuffled;
    small batches stay exact because the sketch lists values until it fills.
    """
    parsed = parsed_feed(spark, root).where(F.col("reason").isNull()) \
        .withColumn("batch_id", batch_id(F.col("arrived_at")))
    return (parsed.groupBy("batch_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("image_id", SKETCH_LG_K))
                 .cast("double").alias("approx_images")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Lists are 1-based there: field i is f[i + 1].

def _strict_int_sql(x: str, type_name: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {type_name}) END)"


def _int_or_zero_sql(x: str, type_name: str) -> str:
    return f"(CASE WHEN {x} = '' THEN 0 ELSE {_strict_int_sql(x, type_name)} END)"


# Every feed row parsed, with its rejection reason (NULL when valid).
PARSED_FEED_CTE = """p0 AS (
  SELECT line_id, arrived_at, line, line || ' ' AS l FROM feed_lines
), p1 AS (
  SELECT *, length(l) - length(replace(l, '"', '')) AS nq, strpos(l, '"') AS q1,
         length(l) - strpos(reverse(l), '"') + 1 AS ql
  FROM p0
), p2 AS (
  SELECT *, string_split(CASE WHEN nq >= 2 THEN regexp_replace(l, '(?s)".*"', '') ELSE l END, ',')
              AS f,
         substring(l, q1 + 1) AS after_q
  FROM p1
), p3 AS (
  SELECT *,
    CASE WHEN nq >= 1 THEN (CASE WHEN strpos(after_q, '"') > 0
                                 THEN substring(after_q, 1, strpos(after_q, '"') - 1)
                                 ELSE after_q END)
         ELSE f[4] END AS word_text,
    """ + _strict_int_sql("f[1]", "BIGINT") + """ AS image_id,
    """ + _int_or_zero_sql("f[2]", "BIGINT") + """ AS unixtime,
    """ + _int_or_zero_sql("f[5]", "INTEGER") + """ AS total_votes,
    """ + _int_or_zero_sql("f[11]", "INTEGER") + """ AS score,
    """ + _int_or_zero_sql("f[12]", "INTEGER") + """ AS number_of_comments
  FROM p2
), parsed AS (
  SELECT line_id, arrived_at, line, image_id, unixtime, f[3] AS rawtime,
         CASE WHEN nq >= 2 THEN substring(l, q1 + 1, ql - q1 - 1) ELSE f[4] END AS title,
         """ + TITLE_WORDS_SQL.format(t="word_text") + """ AS number_words_title,
         total_votes, f[6] AS reddit_id, f[8] AS subreddit, score, number_of_comments,
         f[13] AS username,
         CASE WHEN len(f) <> 15 THEN 'field_count'
              WHEN image_id IS NULL THEN 'bad_key'
              WHEN unixtime IS NULL OR total_votes IS NULL OR score IS NULL
                   OR number_of_comments IS NULL THEN 'bad_number'
              WHEN image_id = -1 THEN 'sentinel_key' END AS reason,
         CAST(epoch_us(arrived_at) // 240000000 AS BIGINT) AS batch_id
  FROM p3
)"""

PARSE_SUBMISSIONS_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT line_id, arrived_at, image_id,
  unixtime, rawtime, title, number_words_title, total_votes, reddit_id, subreddit, score,
  number_of_comments, username FROM parsed WHERE reason IS NULL"""

REJECT_LINES_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT line_id, arrived_at, reason, line
FROM parsed WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = "WITH " + PARSED_FEED_CTE + """, reasons AS (
  SELECT * FROM (VALUES ('field_count'), ('bad_key'), ('bad_number'), ('sentinel_key')) v(reason))
SELECT r.reason, count(p.line_id) AS n_rows, count(DISTINCT p.line_id) AS n_line_ids
FROM reasons r LEFT JOIN parsed p ON p.reason = r.reason GROUP BY r.reason"""

# One example per image from the valid feed rows (all repeats count).
LINE_EXAMPLES_SQL = "WITH " + PARSED_FEED_CTE + """
SELECT image_id, number_words_title, total_votes AS attention, score AS rating,
       number_of_comments AS engagement, unixtime, n_posts,
       CASE WHEN n_posts >= 2 THEN 1 ELSE 0 END AS label
FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY unixtime, line_id DESC) AS rn,
             count(*) OVER (PARTITION BY image_id) AS n_posts
      FROM parsed WHERE reason IS NULL)
WHERE rn = 1"""

FEED_REPLAYS_SQL = """SELECT line_id, count(*) AS n_received, count(DISTINCT arrived_at) AS n_arrivals,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM feed_lines GROUP BY line_id HAVING count(*) >= 2"""

MICRO_BATCHES_SQL = """WITH b AS (
  SELECT CAST(epoch_us(arrived_at) // 240000000 AS BIGINT) AS batch_id, line_id FROM feed_lines
), per AS (
  SELECT batch_id, count(*) AS n_lines, count(DISTINCT line_id) AS n_line_ids FROM b GROUP BY batch_id
), spine AS (
  SELECT unnest(range(min(batch_id), max(batch_id) + 1)) AS batch_id FROM per
)
SELECT s.batch_id, to_timestamp(s.batch_id * 240) AS batch_start,
       coalesce(p.n_lines, 0) AS n_lines, coalesce(p.n_line_ids, 0) AS n_line_ids
FROM spine s LEFT JOIN per p USING (batch_id)"""

BATCH_COUNTS_SQL = "WITH " + PARSED_FEED_CTE + """, img AS (
  SELECT batch_id, image_id, count(*) AS n FROM parsed WHERE reason IS NULL GROUP BY ALL
), per AS (
  SELECT batch_id, count(*) AS n_lines FROM parsed GROUP BY batch_id
), ex AS (
  SELECT batch_id, CAST(sum(n) AS BIGINT) AS n_valid, count(*) AS n_examples,
         count(*) FILTER (WHERE n >= 2) AS n_label1 FROM img GROUP BY batch_id
)
SELECT p.batch_id, p.n_lines, coalesce(e.n_valid, 0) AS n_valid,
       coalesce(e.n_examples, 0) AS n_examples, coalesce(e.n_label1, 0) AS n_label1,
       (coalesce(e.n_examples, 0) * 80) // 100 AS n_train,
       coalesce(e.n_examples, 0) - (coalesce(e.n_examples, 0) * 80) // 100 AS n_test
FROM per p LEFT JOIN ex e USING (batch_id)"""

SORTED_FEED_SQL = """WITH once AS (
  SELECT line_id, arg_min(line, arrived_at) AS line FROM feed_lines GROUP BY line_id
), timed AS (
  SELECT line_id, line, CASE WHEN regexp_full_match(string_split(line, ',')[2], '[+-]?[0-9]+')
    THEN TRY_CAST(string_split(line, ',')[2] AS BIGINT) END AS unixtime FROM once
)
SELECT row_number() OVER (ORDER BY unixtime NULLS LAST, line_id) AS pos, line_id, unixtime, line FROM timed"""
