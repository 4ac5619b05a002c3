"""Backfill of the streaming learner over the archive, batch by 240-second batch.

Each arrival batch is learned on its own: its examples are split 80/20, a
tree is grown on the training share and scored on the rest, and the best
tree so far is kept as champion.  All batches are learned in one plan (the
batch id is a grouping key), so the work does not grow with the number of
batches beyond the per-cell tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.functions.batches import batch_id as batch_of, batch_start
from rulegrove.operators.batch_learning import GroupRun, codes_as_bins, learn_groups, split_counts
from rulegrove.operators.bins import bin_features
from rulegrove.operators.champion import pair_wrong_counts, select_champion as choose
from rulegrove.operators.scoring import cell_code_counts, cell_map, wrong_counts
from rulegrove.operators.splits import bin_entropy, split_scores
from rulegrove.operators.tree import grow_trees
from rulegrove.plans.archive import BATCH_EXAMPLES_CTE, batch_examples, day_examples
from rulegrove.plans.history import mixed_batch_examples, write_table
from rulegrove.lineage import cut_lineage
from rulegrove.plans.learning import BIN_LOOKUP_SQL, ENTROPY_SQL_EXPR, FEATURE_NAMES, catalog
from rulegrove.session import job_dir
from rulegrove.sources.tables import read_posts

RULE_COLUMNS = ("path", "depth", "n0", "n1", "entropy", "label")


def write_rules_table(leaves: DataFrame, path: str) -> DataFrame:
    """Store per-batch rules as one table sorted by batch and read it back.

    A batch has at most one leaf per bin cell, so a folder per batch would
    only add small files; sorted rows let readers skip by row-group statistics.
    """
    rules = leaves.select("batch_id", *RULE_COLUMNS)
    rules.repartitionByRange("batch_id").sortWithinPartitions("batch_id") \
        .write.mode("overwrite").parquet(path)
    return leaves.sparkSession.read.parquet(path)


def batch_run(spark: SparkSession, root: str, cat=None, table: str = "posts") -> GroupRun:
    """Trees, predictions and metrics of every archive batch."""
    return learn_groups(batch_examples(spark, root, table), cat or catalog(spark, root), ["batch_id"])


def fit_tree_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """One tree per batch, trained on the batch's training share; rules stored by batch."""
    run = batch_run(spark, root)
    path = f"{job_dir(spark, 'fit_tree_per_batch', root)}/rules"
    return write_rules_table(run.tree.leaves, path)


def retrain_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: sizes, rule count, wrong test predictions and error; metrics stored."""
    run = batch_run(spark, root)
    metrics = run.metrics.select("batch_id", "n_examples", "n_train", "n_test", "n_rules",
                                 "n_wrong", "error")
    base = job_dir(spark, "retrain_per_batch", root)
    write_rules_table(run.tree.leaves, f"{base}/rules")
    metrics.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


def root_split_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Root feature of each batch's tree, ranked on the batch's training rows."""
    cat = catalog(spark, root)
    counts = split_counts(batch_examples(spark, root), cat, ["batch_id"])
    train = counts.where("is_train").select("batch_id", *codes_as_bins(counts, cat), "n0", "n1")
    groups = counts.select("batch_id").distinct()
    ranked = split_scores(bin_entropy(train, groups, cat, ["batch_id"]), ["batch_id"])
    n_train = counts.groupBy("batch_id").agg(
        F.sum(F.when(F.col("is_train"), F.col("n0") + F.col("n1")).otherwise(0))
        .cast("bigint").alias("n_train"))
    top = ranked.where(F.col("rank") == 1).select(
        "batch_id", F.col("feature").alias("root_feature"), "entropy_sum")
    return n_train.join(top, "batch_id").select("batch_id", "n_train", "root_feature",
                                                "entropy_sum")


# Batches per stretch of the champion search.  The tree-by-batch table of a
# stretch has at most STRETCH^2 / 2 x cell-code rows; stretches run in batch
# order and carry the champion forward.
CHAMPION_STRETCH = 512


def champion_table(run: GroupRun, cat, stretch: int = CHAMPION_STRETCH) -> DataFrame:
    """select_champion over the batches of a run, in stretches of ``stretch`` batches."""
    return champion_decisions(run.counts.where(~F.col("is_train")), run.metrics, run.cmap, cat, stretch)


def champion_decisions(test_counts: DataFrame, sizes: DataFrame, maps: DataFrame, cat,
                       stretch: int = CHAMPION_STRETCH, prior: int | None = None) -> DataFrame:
    """Champion decision of every batch of ``sizes`` (batch_id, n_test).

    ``test_counts`` holds the batches' test rows per cell code, ``maps`` the
    trees' predictions.  ``prior`` is the champion before the first batch;
    its predictions must be among ``maps``.
    """
    codes = [f"c_{f.name}" for f in cat.features]
    test = test_counts.select("batch_id", *codes, "n0", "n1")
    n_test = sizes.select(F.col("batch_id").alias("b"), "n_test")
    cmap = maps.select("batch_id", *codes, "prediction", "is_fallback")
    order = Window.orderBy("b")
    ranked = cut_lineage(n_test.withColumn(
        "_stretch", F.floor((F.row_number().over(order) - 1) / F.lit(stretch)).cast("int")))
    last = ranked.agg(F.max("_stretch")).collect()[0][0]
    decisions = []
    for k in range((last or 0) + 1):
        part = ranked.where(F.col("_stretch") == k).select("b", "n_test")
        ids = part.select(F.col("b").alias("batch_id"))
        trees = cmap.join(ids, "batch_id", "left_semi")
        if prior is not None:
            trees = trees.unionByName(cmap.where(F.col("batch_id") == F.lit(prior)))
        pairs = pair_wrong_counts(test.join(ids, "batch_id", "left_semi"), trees, cat)
        chosen = cut_lineage(choose(pairs, part, initial=prior))
        prior = chosen.agg(F.max_by("champion_batch_id", "batch_id")).collect()[0][0]
        decisions.append(chosen)
    return reduce(lambda a, b: a.unionByName(b), decisions)


def select_champion(spark: SparkSession, root: str) -> DataFrame:
    """Champion decision per batch; the champion's rules are stored."""
    return _replay(spark, root, "select_champion", "posts")


def champion_over_days(spark: SparkSession, root: str) -> DataFrame:
    """Champion decision per batch over many arrival days; the champion outlasts nights and gaps."""
    return _replay(spark, root, "champion_over_days", "daily_posts")


def _replay(spark: SparkSession, root: str, job: str, table: str) -> DataFrame:
    cat = catalog(spark, root)
    run = batch_run(spark, root, cat, table)
    champ = champion_table(run, cat)
    base = job_dir(spark, job, root)
    champ.write.mode("overwrite").parquet(f"{base}/decisions")
    decisions = spark.read.parquet(f"{base}/decisions")
    last = decisions.agg(F.max_by("champion_batch_id", "batch_id").alias("batch_id"))
    (run.tree.leaves.join(last, "batch_id").select("batch_id", *RULE_COLUMNS)
     .write.mode("overwrite").parquet(f"{base}/champion_rules"))
    return decisions


def next_day_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error of each arrival day's tree on the images of the next day with examples."""
    cat = catalog(spark, root)
    counts = cut_lineage(cell_code_counts(bin_features(day_examples(spark, root), cat), cat, ["day"]))
    days = counts.groupBy("day").agg(F.sum(F.col("n0") + F.col("n1")).cast("bigint").alias("n"),
                                     F.sum("n1").cast("bigint").alias("n_label1"))
    tree = grow_trees(counts.select("day", *codes_as_bins(counts, cat), "n0", "n1"), days.select("day"), cat, ["day"])
    rules = write_table(tree.leaves, f"{job_dir(spark, 'next_day_errors', root)}/rules")
    # One row per day.
    order = Window.orderBy("day")
    pairs = cut_lineage(days.select(
        F.col("day").alias("train_day"), F.lead("day").over(order).alias("test_day"), F.col("n").alias("n_train"),
        F.lead("n").over(order).alias("n_test"), F.lead("n_label1").over(order).alias("n_label1"))
        .where(F.col("test_day").isNotNull()))
    test = (counts.withColumnRenamed("day", "test_day").join(pairs.select("train_day", "test_day"), "test_day")
            .withColumnRenamed("train_day", "day"))
    wrong = wrong_counts(test, cell_map(rules, cat, ["day"]), cat, ["day"], ["day"])
    return (pairs.join(wrong.select(F.col("day").alias("train_day"), "n_wrong"), "train_day")
            .select("train_day", "test_day", "n_train", "n_test", "n_label1", "n_wrong",
                    (F.col("n_wrong") / F.col("n_test")).alias("error")))


def final_champion_rules(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of the champion tree after replaying the whole archive."""
    cat = catalog(spark, root)
    run = batch_run(spark, root, cat)
    champ = champion_table(run, cat)
    last = champ.agg(F.max_by("champion_batch_id", "batch_id").alias("batch_id"))
    return (run.tree.leaves.join(last, "batch_id")
            .select(F.col("batch_id").alias("champion_batch_id"), *RULE_COLUMNS))


def tree_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every batch's tree: leaves, classed leaves and mean entropy per depth.

    Shows how deep the learner goes as batches get denser, and how much of
    each tree is made of empty or balanced leaves that fall back to class 0.
    """
    leaves = batch_run(spark, root).tree.leaves
    return leaves.groupBy("batch_id", "depth").agg(
        F.count(F.lit(1)).alias("n_leaves"),
        F.count("label").alias("n_classed"),
        F.count_if((F.col("n0") + F.col("n1")) == 0).alias("n_empty"),
        F.avg("entropy").alias("mean_entropy"))


def champion_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Each champion tree: the batches it held the title and its error over them.

    ``n_batches`` counts the batches from its promotion to its replacement
    (both included on its side: its own batch and every later batch it kept);
    ``mean_error`` averages its error on those batches (its own error on the
    batch it came from, the champion error afterwards).
    """
    cat = catalog(spark, root)
    decisions = champion_table(batch_run(spark, root, cat), cat)
    held = decisions.select(
        "champion_batch_id", "batch_id",
        F.when(F.col("promoted"), F.col("error")).otherwise(F.col("champion_error"))
        .alias("held_error"))
    nxt = decisions.where("promoted").select(
        F.col("champion_batch_id"),
        F.lead("batch_id").over(Window.orderBy("batch_id")).alias("replaced_at"))
    return (held.groupBy("champion_batch_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.max("batch_id").alias("last_batch_id"),
        F.avg("held_error").alias("mean_error"))
        .join(nxt, "champion_batch_id", "left"))


def fill_empty_batches(spark: SparkSession, root: str) -> DataFrame:
    """Error series with every batch interval: 1.0 when nothing arrived."""
    posts = read_posts(spark, root).select(
        batch_of(F.col("arrived_at")).alias("batch_id"),
        (F.col("image_id").isNotNull() & (F.col("image_id") != -1)).alias("valid"))
    seen = posts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count_if("valid").alias("n_valid"))
    spine = seen.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")) \
        .where(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("batch_id"))
    errors = batch_run(spark, root).metrics.select("batch_id", "error")
    out = spine.join(seen, "batch_id", "left").join(errors, "batch_id", "left")
    status = (F.when(F.col("n_rows").isNull(), F.lit("empty"))
              .when(F.col("n_valid") == 0, F.lit("no_valid_rows"))
              .otherwise(F.lit("ok")))
    error = (F.when(F.col("n_rows").isNull(), F.lit(1.0))
             .when(F.col("n_valid") == 0, F.lit(None).cast("double"))
             .otherwise(F.col("error")))
    return out.select("batch_id", batch_start(F.col("batch_id")).alias("batch_start"),
                      status.alias("status"), error.alias("error"))


def retrain_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Backfill with cross-batch counting: labels from history and earlier batches."""
    base = job_dir(spark, "retrain_with_history", root)
    # n_posts is the carried history after each batch: history plus this and earlier batches.
    mixed = write_table(mixed_batch_examples(spark, root), f"{base}/history")
    run = learn_groups(mixed, catalog(spark, root), ["batch_id"])
    metrics = run.metrics.select("batch_id", "n_examples", "n_train", "n_test", "n_rules",
                                 "n_label1", "n_wrong", "error")
    metrics.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the root split of each batch's training rows.

ROOT_SPLIT_PER_BATCH_SQL = "WITH " + BATCH_EXAMPLES_CTE + """, split AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY h, image_id) AS pos,
         count(*) OVER (PARTITION BY batch_id) AS n
  FROM (SELECT *, (((image_id % 2147483647) + 2147483647) % 2147483647) * 1103515245
                  % 2147483647 AS h FROM batch_examples)
), train AS (
  SELECT e.batch_id, e.image_id, e.label, """ + ", ".join(
    BIN_LOOKUP_SQL.format(f=f) + f" AS {f}_bin" for f in FEATURE_NAMES) + """
  FROM split e WHERE pos <= (n * 80) // 100
), long AS (""" + " UNION ALL ".join(
    f"SELECT batch_id, image_id, label, '{f}' AS feature, {f}_bin AS bin_idx FROM train"
    for f in FEATURE_NAMES) + """
), bins AS (
  SELECT b.feature, f.feature_idx, b.bin_idx
  FROM (SELECT DISTINCT feature, bin_idx FROM bin_ranges) b
  JOIN (SELECT feature, min(feature_idx) AS feature_idx FROM bin_ranges GROUP BY feature) f
    USING (feature)
), counts AS (
  SELECT bt.batch_id, b.feature, b.feature_idx, b.bin_idx,
         count(l.image_id) FILTER (WHERE l.label = 0) AS n0,
         count(l.image_id) FILTER (WHERE l.label = 1) AS n1
  FROM (SELECT DISTINCT batch_id FROM batch_examples) bt CROSS JOIN bins b
  LEFT JOIN long l ON l.batch_id = bt.batch_id AND l.feature = b.feature
                  AND l.bin_idx = b.bin_idx
  GROUP BY ALL
), sums AS (
  SELECT batch_id, feature, feature_idx,
         sum(""" + ENTROPY_SQL_EXPR.format(n0="n0", n1="n1") + """) AS entropy_sum
  FROM counts GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id
                               ORDER BY round(entropy_sum, 9), feature_idx) AS rk
  FROM sums
), n_train AS (
  SELECT batch_id, count(*) FILTER (WHERE pos <= (n * 80) // 100) AS n_train
  FROM split GROUP BY batch_id
)
SELECT r.batch_id, t.n_train, r.feature AS root_feature, r.entropy_sum
FROM ranked r JOIN n_train t USING (batch_id) WHERE r.rk = 1"""
