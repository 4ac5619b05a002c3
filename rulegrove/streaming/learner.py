"""The streaming learner: every 240-second batch, train a tree and report its error.

One ``foreachBatch`` handler does the work of each micro-batch:

1. Parse the new lines and stage them, valid and rejected alike.
2. Learn every 240-second batch that the micro-batch touched, from *all* its
   staged rows, so neither a batch split between micro-batches nor the order in
   which files land changes it: examples, cell counts, the stored model's
   scores, the batch's tree, its predictions and test counts, and its metrics.
3. Decide the champion anew from the first touched batch on.  Errors of any
   tree on any batch follow from the stored test counts and predictions, so no
   other batch is learned again, and the replay ends where the champion is the
   one that was stored before.

All tables are ``EpochTable``s: a micro-batch that runs again replaces its own
rows.  The driver only sees the ids of touched batches, the decisions of a
stretch of batches, and the metrics that it prints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rulegrove.functions.batches import batch_id, batch_start
from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.operators.batch_learning import learn_groups
from rulegrove.operators.bins import BinCatalog, bin_features
from rulegrove.operators.cells import cell_class_counts
from rulegrove.operators.examples import EXAMPLE_COLUMNS, build_examples, submission_features
from rulegrove.operators.scoring import predict
from rulegrove.plans.backfill import champion_decisions
from rulegrove.sources.feed import SUBMISSION_COLUMNS, parse_lines
from rulegrove.streaming.epochs import EpochTable, latest_batches
from rulegrove.streaming.sinks import run_live

# Batches whose champion is decided together, and looked at by the driver.
STRETCH = 512


STAGED_COLUMNS = (
    "line_id bigint, arrived_at timestamp, image_id bigint, unixtime bigint, rawtime string, title string, "
    "number_words_title int, total_votes int, reddit_id string, subreddit string, score int, "
    "number_of_comments int, username string, line string, batch_id bigint, outcome string")


def staging_table(path: str) -> EpochTable:
    """Every row of the feed with its outcome: ``valid``, or the reason of its rejection."""
    return EpochTable(path, T.StructType.fromDDL(STAGED_COLUMNS), sort_by=["batch_id"])


def stage_lines(lines: DataFrame, staged: EpochTable, epoch_id: int) -> DataFrame:
    """Parse a micro-batch and stage every row with its outcome."""
    parsed = parse_lines(lines).withColumn("batch_id", batch_id(F.col("arrived_at")))
    return staged.write(parsed.select(*SUBMISSION_COLUMNS, "line", "batch_id",
                                      F.coalesce("reason", F.lit("valid")).alias("outcome")), epoch_id)


class LearnerTables:
    """What the streaming learner stores below ``base``; all but ``staged`` hold each batch's newest rows."""

    def __init__(self, base: str, catalog: BinCatalog):
        codes = ", ".join(f"c_{f.name} int" for f in catalog.features)
        bins = ", ".join(f"{f.bin_column} int" for f in catalog.features)

        def per_batch(name: str, columns: str) -> EpochTable:
            return EpochTable(f"{base}/{name}", T.StructType.fromDDL(f"batch_id bigint, {columns}"), latest_batches)

        self.checkpoint = f"{base}/checkpoint"
        self.staged = staging_table(f"{base}/staged")
        self.examples = per_batch("examples", (
            "image_id bigint, number_words_title int, attention int, rating int, engagement int, "
            "unixtime bigint, n_posts bigint, label int"))
        self.cells = per_batch("cells", f"{bins}, n0 bigint, n1 bigint")
        self.scores = per_batch("scores", "image_id bigint, prediction int, is_fallback boolean, label int")
        self.rules = per_batch("rules", (
            "path array<struct<feature:string,bin_idx:int>>, depth int, n0 bigint, n1 bigint, entropy double, label int"))
        self.test_counts = per_batch("test_counts", f"{codes}, n0 bigint, n1 bigint")
        self.maps = per_batch("maps", f"{codes}, prediction int, is_fallback boolean")
        self.metrics = per_batch("metrics", (
            "batch_time timestamp, status string, n_lines bigint, n_train bigint, n_test bigint, n_rules bigint, "
            "error double"))
        self.decisions = per_batch("decisions", "champion_error double, champion_id bigint")


def batch_examples_from_rows(valid: DataFrame, ties: Sequence[str] = ("post_seq",)) -> DataFrame:
    """One labelled example per (batch, image) from valid staged rows."""
    return build_examples(submission_features(valid, keep=("batch_id",)), ["batch_id"], ties=ties)


def start_learner(lines: DataFrame, tables: LearnerTables, catalog: BinCatalog, every: str = "240 seconds",
                  **options) -> StreamingQuery:
    """Learn from any stream of feed lines until the returned query is stopped.

    ``lines`` has line_id, arrived_at and line (``sinks.arriving_now`` makes them of plain
    text).  Each batch's metrics, champion and rules can be read from
    ``tables`` as soon as it is learned; a query started again over the same
    tables goes on where the last one ended.
    """
    return run_live(lines, tables.checkpoint, LearnerHandler(tables, catalog, **options), every)


class LearnerHandler:
    """The ``foreachBatch`` function of the streaming learner.

    ``scoring_map`` holds the predictions of a stored model that scores every
    batch.  ``ties`` decides between an image's oldest lines of one time: the
    last line by default, the features where lines have no ids.
    """

    def __init__(self, tables: LearnerTables, catalog: BinCatalog, scoring_map: DataFrame | None = None,
                 ties: Sequence[str] = ("post_seq",)):
        self.tables, self.catalog, self.scoring_map, self.ties = tables, catalog, scoring_map, ties

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        spark = lines.sparkSession
        new = stage_lines(lines, self.tables.staged, epoch_id)
        # One number for each 240-second batch with new lines.
        touched = sorted(r[0] for r in new.select("batch_id").where("batch_id is not null").distinct().collect())
        if not touched:
            return
        batches = spark.createDataFrame([(b,) for b in touched], "batch_id bigint")
        rows = (self.tables.staged.read(spark, upto=epoch_id).drop("epoch")
                .where(F.col("batch_id").between(touched[0], touched[-1])).join(F.broadcast(batches), "batch_id"))
        with temporary_cuts(spark):
            self.learn(rows, epoch_id)
            self.decide(spark, touched, epoch_id)

    def learn(self, rows: DataFrame, epoch_id: int) -> None:
        """Write every output of the batches in ``rows``, which holds all their staged rows."""
        cat, tables = self.catalog, self.tables
        valid = rows.where(F.col("outcome") == "valid")
        examples = tables.examples.write(
            batch_examples_from_rows(valid, self.ties).select("batch_id", *EXAMPLE_COLUMNS), epoch_id)
        binned = bin_features(examples, cat)
        tables.cells.write(cell_class_counts(binned, cat, ["batch_id"]), epoch_id)
        if self.scoring_map is not None:
            tables.scores.write(predict(binned.select("batch_id", "image_id", "label", *cat.bin_columns()),
                                        self.scoring_map, cat, n_models=1), epoch_id)

        run = learn_groups(examples, cat, ["batch_id"])
        tables.rules.write(run.tree.leaves, epoch_id)
        tables.test_counts.write(run.counts.where(~F.col("is_train")), epoch_id)
        tables.maps.write(run.cmap, epoch_id)
        n_lines = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
        learned = F.col("n_examples").isNotNull()
        written = tables.metrics.write(
            n_lines.join(run.metrics, "batch_id", "left").select(
                "batch_id", batch_start(F.col("batch_id")).alias("batch_time"),
                F.when(learned, F.lit("ok")).otherwise(F.lit("no_valid_rows")).alias("status"), "n_lines",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_test", "n_rules")],
                F.when(learned, F.col("error")).alias("error")), epoch_id)
        for r in written.orderBy("batch_id").select("batch_id", "status", "error").collect():
            print(f"batch {r['batch_id']} {r['status']} error={r['error']}")

    def decide(self, spark: SparkSession, touched: list[int], epoch_id: int) -> None:
        """Write the champion decisions that the touched batches change, stretch by stretch."""
        tables = self.tables
        stored = tables.decisions.read(spark, upto=epoch_id - 1)
        sizes = tables.metrics.read(spark, upto=epoch_id).where("status = 'ok'").select("batch_id", "n_test")
        tests, maps = tables.test_counts.read(spark, upto=epoch_id), tables.maps.read(spark, upto=epoch_id)
        decided: list[tuple] = []
        at: int | None = touched[0]
        while at is not None:
            part = cut_lineage(sizes.where(F.col("batch_id") >= at).orderBy("batch_id").limit(STRETCH))
            ids = sorted(r[0] for r in part.select("batch_id").collect())
            if not ids:
                break
            # The newest decision before: one just made, or a stored one that still holds.
            known = stored.where(F.col("batch_id") < at).agg(F.max(F.struct("batch_id", "champion_id"))).first()[0]
            if decided and (known is None or decided[-1][0] >= known[0]):
                prior = decided[-1][2]
            else:
                prior = known[1] if known else None
            inside = F.col("batch_id").between(ids[0], ids[-1])
            trees = maps.where(inside | F.coalesce(F.col("batch_id") == F.lit(prior), F.lit(False)))
            found = champion_decisions(cut_lineage(tests.where(inside)), part, cut_lineage(trees), self.catalog, prior=prior)
            before = dict(stored.where(inside).select("batch_id", "champion_id").collect())
            new = {r["batch_id"]: (r["batch_id"], r["champion_error"], r["champion_batch_id"]) for r in found.collect()}
            for b in ids:
                decided.append(new[b])
                champion = new[b][2]
                if before.get(b) == champion and champion not in touched:
                    # From here to the next touched batch, all decisions stay as they are.
                    at = next((t for t in touched if t > b), None)
                    break
            else:
                at = ids[-1] + 1 if len(ids) == STRETCH else None
        tables.decisions.write(spark.createDataFrame(
            decided, "batch_id bigint, champion_error double, champion_id bigint"), epoch_id)
