"""Streaming jobs over the feed, each run to the end of the available input.

Every job reads ``feed_lines`` as a stream with a fixed schema, checkpoints
its progress below the shared folder and writes through an exactly-once sink;
running a job again resumes from its checkpoint, so rows already processed
are neither lost nor counted twice.  Each function returns the job's output
table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegrove.functions.batches import batch_id, batch_start
from rulegrove.operators.bins import BinCatalog
from rulegrove.operators.examples import EXAMPLE_COLUMNS
from rulegrove.operators.history import history_sums
from rulegrove.operators.scoring import cell_map, rule_keys
from rulegrove.plans.feed import PARSED_FEED_CTE
from rulegrove.plans.learning import BIN_LOOKUP_SQL, FEATURE_NAMES
from rulegrove.session import job_dir
from rulegrove.sources.feed import parse_lines
from rulegrove.sources.tables import read_bin_ranges, read_repost_history, read_tree_rules
from rulegrove.streaming.epochs import MERGE, EpochTable, latest_per_key
from rulegrove.streaming.learner import LearnerHandler, LearnerTables, stage_lines, staging_table
from rulegrove.streaming.sinks import feed_stream, run_to_end

# Typed fields of a submission that the de-duplicating stream keeps.
_SUBMISSION_FIELDS = ("image_id", "unixtime", "number_words_title", "total_votes", "score", "number_of_comments")

# Stored model used by the scoring stream.
SCORING_MODEL_ID = 1


def _parsed_stream(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(feed_stream(spark, root)).withColumn("batch_id", batch_id(F.col("arrived_at")))


# -- ingest -----------------------------------------------------------------

def _staged(spark: SparkSession, root: str) -> DataFrame:
    base = job_dir(spark, "stream_ingest", root)
    staged = staging_table(f"{base}/staged")
    run_to_end(feed_stream(spark, root), f"{base}/checkpoint",
               lambda lines, epoch_id: stage_lines(lines, staged, epoch_id))
    return staged.read(spark)


def stream_ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest: parsed rows appended per micro-batch, rejects quarantined."""
    rows = _staged(spark, root).where(F.col("outcome") == "valid")
    return rows.select("batch_id", "line_id", "arrived_at", "image_id", "unixtime", "title",
                       "number_words_title", "total_votes", "score", "number_of_comments",
                       "username")


def stream_reject_lines(spark: SparkSession, root: str) -> DataFrame:
    """Streaming quarantine: every rejected feed row with its batch and reason.

    The rows come from the same staged ingest as the submissions table, so a
    line is either a submission or a quarantined row, never both or neither.
    """
    rows = _staged(spark, root).where(F.col("outcome") != "valid")
    return rows.select("batch_id", "line_id", "arrived_at", F.col("outcome").alias("reason"),
                       "line")


def stream_dedup_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line once, as first received, however often and late it is sent again.

    Streaming state holds the typed fields of each line's first arrival, so a
    replay after a reconnect adds nothing and files may land in any order.
    """
    base = job_dir(spark, "stream_dedup_submissions", root)
    parsed = _parsed_stream(spark, root)
    row = F.struct("reason", "batch_id", "arrived_at", *_SUBMISSION_FIELDS)
    # A row without an arrival time comes after all others.
    first = parsed.groupBy("line_id").agg(
        F.min_by(row, F.struct(F.col("arrived_at").isNull(), F.col("arrived_at"))).alias("first"))
    submissions = _kept_up_to_date(first.select("line_id", "first.*"), base, ["line_id"])
    return submissions.where(F.col("reason").isNull()).drop("reason")


# -- running counts ------------------------------------------------------------

def _kept_up_to_date(values: DataFrame, base: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregation to the end of its input; the current value of every key.

    Values are stored as they change and merged as they pile up, so neither
    the log nor the time to read it grows with the number of micro-batches.
    """
    table = EpochTable(f"{base}/values", values.schema, latest_per_key(keys))
    run_to_end(values, f"{base}/checkpoint", table.write, output_mode="update")
    return table.read(values.sparkSession).drop("epoch")


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per 240-second batch and reason, kept in streaming state.

    The state has at most one row per batch and reason and never expires, so
    rows count however late or out of order their files land.
    """
    base = job_dir(spark, "stream_reject_counts", root)
    rejects = (_parsed_stream(spark, root).where(F.col("reason").isNotNull())
               .groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
    return _kept_up_to_date(rejects, base, ["batch_id", "reason"])


def stream_repost_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per image and the last window it was seen in, kept in streaming state."""
    base = job_dir(spark, "stream_repost_counts", root)
    counts = (_parsed_stream(spark, root).where(F.col("reason").isNull())
              .groupBy("image_id")
              .agg(F.count(F.lit(1)).alias("n_posts"), F.max("batch_id").alias("last_batch_id")))
    return _kept_up_to_date(counts, base, ["image_id"])


def _added_up(changes: DataFrame) -> DataFrame:
    """Counts of several epochs as one row per image."""
    return changes.groupBy("image_id").agg(
        F.sum("n_posts").cast("bigint").alias("n_posts"), F.max("updated_batch_id").alias("updated_batch_id"),
        F.max("epoch").alias("epoch"))


class HistoryUpsert:
    """``foreachBatch`` merge of each micro-batch's counts into the history table.

    An epoch writes only its own counts, so its cost follows the micro-batch,
    not the history; they are added up as they pile up.
    """

    def __init__(self, path: str, initial: DataFrame, compact_every: int = MERGE):
        self.initial = initial
        self.added = EpochTable(path, T.StructType.fromDDL("image_id bigint, n_posts bigint, updated_batch_id bigint"),
                                _added_up, every=compact_every)

    def current(self, spark: SparkSession) -> DataFrame:
        """The initial history with all counts added."""
        return _added_up(self.initial.withColumn("epoch", F.lit(None).cast("bigint"))
                         .unionByName(self.added.read(spark))).drop("epoch")

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(lines).where(F.col("reason").isNull()) \
            .withColumn("batch_id", batch_id(F.col("arrived_at")))
        self.added.write(parsed.groupBy("image_id").agg(
            F.count(F.lit(1)).alias("n_posts"), F.max("batch_id").alias("updated_batch_id")), epoch_id)


def stream_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The repost history with each micro-batch's counts merged in by image."""
    base = job_dir(spark, "stream_history_upsert", root)
    initial = history_sums(read_repost_history(spark, root)) \
        .withColumn("updated_batch_id", F.lit(None).cast("bigint"))
    upsert = HistoryUpsert(f"{base}/history", initial)
    run_to_end(feed_stream(spark, root), f"{base}/checkpoint", upsert)
    return upsert.current(spark)


# -- the learner ------------------------------------------------------------------

def _learner(spark: SparkSession, root: str) -> LearnerTables:
    catalog = BinCatalog.from_table(read_bin_ranges(spark, root))
    tables = LearnerTables(job_dir(spark, "stream_learner", root), catalog)
    rules = rule_keys(read_tree_rules(spark, root).where(F.col("model_id") == SCORING_MODEL_ID),
                      catalog)
    scoring = cell_map(rules, catalog, ["model_id"], order_col="leaf_no").drop("model_id")
    run_to_end(feed_stream(spark, root), tables.checkpoint,
               LearnerHandler(tables, catalog, scoring))
    return tables


def metrics_series(spark: SparkSession, tables: LearnerTables) -> DataFrame:
    """Metrics and champion of every batch from the first to the last, empty batches filled in."""
    metrics = tables.metrics.read(spark).drop("epoch").join(
        tables.decisions.read(spark).drop("epoch"), "batch_id", "left")
    spine = (metrics.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("batch_id")))
    full = spine.join(metrics, "batch_id", "left")
    empty = F.col("status").isNull()
    order = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return full.select(
        "batch_id", batch_start(F.col("batch_id")).alias("batch_time"),
        F.coalesce("status", F.lit("empty")).alias("status"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
        F.when(empty, F.lit(1.0)).otherwise(F.col("error")).alias("error"),
        "champion_error",
        F.max("champion_id").over(order).alias("champion_id"))


def stream_batch_errors(spark: SparkSession, root: str) -> DataFrame:
    """The main job: per 240-second batch, the held-out error of the tree learned from it."""
    series = metrics_series(spark, _learner(spark, root))
    return series.select("batch_id", F.col("batch_time").alias("batch_start"), "status", "error")


def stream_champion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch metrics of the streaming learner, with the champion decision."""
    return metrics_series(spark, _learner(spark, root))


def stream_examples_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Examples of each batch, written by the streaming learner."""
    tables = _learner(spark, root)
    return tables.examples.read(spark).select("batch_id", *EXAMPLE_COLUMNS)


def stream_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class counts per bin cell and batch, written by the streaming learner."""
    tables = _learner(spark, root)
    return tables.cells.read(spark).select(
        "batch_id", "number_words_title_bin", "attention_bin", "rating_bin", "engagement_bin",
        "n0", "n1")


def stream_score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's examples classified by the stored model, written by the streaming learner."""
    tables = _learner(spark, root)
    return tables.scores.read(spark).select(
        "batch_id", "image_id", "prediction", "is_fallback", "label")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final tables of the streams: each equals the
# batch computation over the whole feed.

_LINE_BATCH_EXAMPLES_CTE = PARSED_FEED_CTE + """, line_examples AS (
  SELECT batch_id, image_id, number_words_title, total_votes AS attention, score AS rating,
         number_of_comments AS engagement, unixtime, n_posts,
         CASE WHEN n_posts >= 2 THEN 1 ELSE 0 END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, image_id
                                     ORDER BY unixtime, line_id DESC) AS rn,
               count(*) OVER (PARTITION BY batch_id, image_id) AS n_posts
        FROM parsed WHERE reason IS NULL)
  WHERE rn = 1
), binned AS (
  SELECT e.*, """ + ", ".join(BIN_LOOKUP_SQL.format(f=f) + f" AS {f}_bin"
                              for f in FEATURE_NAMES) + """
  FROM line_examples e
)"""

STREAM_INGEST_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT batch_id, line_id, arrived_at, image_id,
  unixtime, title, number_words_title, total_votes, score, number_of_comments, username
FROM parsed WHERE reason IS NULL"""

STREAM_REJECT_LINES_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT batch_id, line_id, arrived_at,
  reason, line FROM parsed WHERE reason IS NOT NULL"""

STREAM_DEDUP_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT line_id, batch_id, arrived_at, image_id,
  unixtime, number_words_title, total_votes, score, number_of_comments
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY arrived_at) AS nth FROM parsed)
WHERE nth = 1 AND reason IS NULL"""

STREAM_REJECT_COUNTS_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT batch_id, reason, count(*) AS n_rows
FROM parsed WHERE reason IS NOT NULL GROUP BY batch_id, reason"""

STREAM_REPOST_COUNTS_SQL = "WITH " + PARSED_FEED_CTE + """ SELECT image_id, count(*) AS n_posts,
  max(batch_id) AS last_batch_id FROM parsed WHERE reason IS NULL GROUP BY image_id"""

STREAM_HISTORY_SQL = "WITH " + PARSED_FEED_CTE + """, delta AS (
  SELECT image_id, count(*) AS n_posts, max(batch_id) AS updated_batch_id
  FROM parsed WHERE reason IS NULL GROUP BY image_id
), both_sides AS (
  SELECT image_id, n_posts, CAST(NULL AS BIGINT) AS updated_batch_id FROM repost_history
  UNION ALL SELECT * FROM delta
)
SELECT image_id, CAST(sum(n_posts) AS BIGINT) AS n_posts, max(updated_batch_id) AS updated_batch_id
FROM both_sides GROUP BY image_id"""

STREAM_EXAMPLES_SQL = "WITH " + _LINE_BATCH_EXAMPLES_CTE + " SELECT * EXCLUDE (" + ", ".join(
    f"{f}_bin" for f in FEATURE_NAMES) + ") FROM binned"

STREAM_CELL_COUNTS_SQL = "WITH " + _LINE_BATCH_EXAMPLES_CTE + """ SELECT batch_id,
  number_words_title_bin, attention_bin, rating_bin, engagement_bin,
  count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
FROM binned GROUP BY ALL"""

# Stored model 1 scoring each batch's examples: matching classed leaf, else 0.
STREAM_SCORES_SQL = "WITH " + _LINE_BATCH_EXAMPLES_CTE + """, long AS (""" + " UNION ALL ".join(
    f"SELECT batch_id, image_id, '{f}' AS feature, {f}_bin AS bin_idx FROM binned"
    for f in FEATURE_NAMES) + """
), leaves AS (
  SELECT leaf_no, label, len(path) AS depth FROM tree_rules WHERE model_id = 1
), steps AS (
  SELECT leaf_no, unnest(path) AS s FROM tree_rules WHERE model_id = 1
), hits AS (
  SELECT st.leaf_no, l.batch_id, l.image_id, count(*) AS n_ok
  FROM steps st JOIN long l ON l.feature = st.s.feature AND l.bin_idx = st.s.bin_idx
  GROUP BY ALL
), matched AS (
  SELECT h.batch_id, h.image_id, arg_min(lv.label, lv.leaf_no) AS leaf_label
  FROM hits h JOIN leaves lv USING (leaf_no) WHERE h.n_ok = lv.depth GROUP BY ALL
)
SELECT b.batch_id, b.image_id, coalesce(m.leaf_label, 0) AS prediction,
       m.leaf_label IS NULL AS is_fallback, b.label
FROM binned b LEFT JOIN matched m USING (batch_id, image_id)"""
