"""Jobs that ask how well the learner foresees reposts, and what it expects of new images."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.lineage import cut_lineage
from rulegrove.operators.batch_learning import code_columns, codes_as_bins
from rulegrove.operators.bins import BinCatalog, bin_features
from rulegrove.operators.chances import ranking_quality, with_chances
from rulegrove.operators.examples import FEATURE_COLUMNS, has_key, post_features
from rulegrove.operators.fitted_bins import fit_bins
from rulegrove.operators.holdout import holdout_split
from rulegrove.operators.scoring import cell_code_counts, cell_codes
from rulegrove.operators.tree import grow_trees
from rulegrove.plans.archive import archive_examples
from rulegrove.plans.feed import build_examples_from_lines
from rulegrove.plans.learning import catalog, train_tree
from rulegrove.session import job_dir
from rulegrove.sources.tables import BIN_RANGES_SCHEMA, read_posts, read_repost_history

# A period of the backtest, and how long an image has to be posted again: four weeks.
PERIOD_SECONDS = 2419200


def period_examples(posts: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One example per image: ``period`` and features of its first post, and
    whether it was posted again less than ``seconds`` later.

    Posts without a time are left out.
    """
    features = post_features(has_key(posts).where(F.col("unixtime").isNotNull())).dropDuplicates(["post_seq"])
    # The rank limit also applies before the shuffle: every task sends at most two rows of an image.
    in_order = Window.partitionBy("image_id").orderBy("unixtime", F.desc("post_seq"))
    first_two = features.withColumn("nth", F.row_number().over(in_order)).where("nth <= 2")
    images = first_two.groupBy("image_id").agg(
        F.min_by(F.struct(*FEATURE_COLUMNS), "nth").alias("first"), F.min("unixtime").alias("unixtime"),
        F.max(F.when(F.col("nth") == 2, F.col("unixtime"))).alias("again_at"))
    # A difference beyond the range of whole numbers is null, and certainly too long.
    again = F.coalesce(F.try_subtract("again_at", "unixtime") < seconds, F.lit(False))
    return images.select("image_id", "first.*", again.cast("int").alias("label"),
                         F.expr(f"(unixtime - pmod(unixtime, {seconds})) div {seconds}").alias("period"))


def backtest_by_period(spark: SparkSession, root: str) -> DataFrame:
    """For every four weeks, predict their new images with a tree that knows only what was known before.

    An image's label is settled four weeks after its first post, so the tree of
    a period learns from all images first posted until two periods earlier.
    All trees grow at once from running totals of class counts per cell.
    """
    cat = catalog(spark, root)
    codes = code_columns(cat)
    counts = cut_lineage(cell_code_counts(bin_features(period_examples(read_posts(spark, root)), cat), cat, ["period"]))
    # Every period with every cell code: a few hundred rows per period, whatever the number of posts.
    grid = (counts.select("period").distinct().select("period", F.inline(cat.cell_structs(include_no_bin=True)))
            .withColumnsRenamed(dict(zip(cat.bin_columns(), codes))))
    known = Window.partitionBy(*codes).orderBy("period").rangeBetween(Window.unboundedPreceding, -2)
    learned = (grid.join(counts, ["period", *codes], "left")
               .select("period", *codes, F.sum("n0").over(known).alias("n0"), F.sum("n1").over(known).alias("n1"))
               .where(F.col("n0") + F.col("n1") > 0))
    train = cut_lineage(learned.select("period", *codes_as_bins(learned, cat), "n0", "n1"))
    sizes = train.groupBy("period").agg(F.sum(F.col("n0") + F.col("n1")).alias("n_train"))
    leaves = grow_trees(train, sizes, cat, ["period"]).leaves
    tested = ranking_quality(with_chances(counts, leaves, cat, ["period"]), ["period"])
    return sizes.join(tested, "period").select("period", "n_train", "n_test", "n_label1", "n_wrong", "error", "auc")


def rank_new_images(spark: SparkSession, root: str) -> DataFrame:
    """Images that are new in the feed, by their chance of being posted again.

    An image is new if neither the archive nor the repost history knows it.
    """
    cat = catalog(spark, root)
    codes = code_columns(cat)
    known = (has_key(read_posts(spark, root)).select("image_id")
             .unionAll(read_repost_history(spark, root).select("image_id")).distinct())
    binned = bin_features(build_examples_from_lines(spark, root).join(known, "image_id", "left_anti"), cat)
    new = cut_lineage(binned.select("image_id", "unixtime", *cell_codes(binned, cat)))
    cells = new.groupBy(*codes).agg(F.count(F.lit(1)).alias("n"))
    by_chance = Window.orderBy(F.desc("chance")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("chance")
    # One row per cell that holds a new image, at most a few hundred.
    ranked = (with_chances(cells, train_tree(spark, root, cat).leaves, cat)
              .withColumn("rank", F.sum("n").over(by_chance) - F.sum("n").over(same) + 1).drop("n"))
    return new.join(F.broadcast(ranked), codes).select(
        "image_id", "unixtime", "prediction", "is_fallback", "chance", "rank")


def learn_with_fitted_bins(spark: SparkSession, root: str) -> DataFrame:
    """Test error and ranking of a tree with the given bins and of one with bins fitted to the data.

    The fitted bins come from the training examples alone and are stored with
    the job, in the form of the given ones.
    """
    given = catalog(spark, root)
    examples = cut_lineage(holdout_split(archive_examples(spark, root).select("image_id", *FEATURE_COLUMNS, "label")))
    rows = fit_bins(examples.where("is_train"), given)
    spark.createDataFrame(rows, BIN_RANGES_SCHEMA).write.mode("overwrite").parquet(
        f"{job_dir(spark, 'learn_with_fitted_bins', root)}/bin_ranges")
    return reduce(DataFrame.unionAll, [_tested(examples, name, cat) for name, cat in
                                       (("given", given), ("fitted", BinCatalog.from_rows(rows)))])


def _tested(examples: DataFrame, name: str, cat: BinCatalog) -> DataFrame:
    """One row of test figures of a tree that uses the bins of ``cat``."""
    one = examples.sparkSession.range(1).select(F.lit(0).alias("_g"))
    counts = cut_lineage(cell_code_counts(bin_features(examples, cat), cat, ["is_train"]))
    train = counts.where("is_train").select(*codes_as_bins(counts, cat), "n0", "n1")
    leaves = grow_trees(train, one, cat).leaves
    tested = ranking_quality(with_chances(counts.where("NOT is_train"), leaves, cat).withColumn("_g", F.lit(0)), ["_g"])
    n_rules = leaves.agg(F.count(F.lit(1)).alias("n_rules")).withColumn("_g", F.lit(0))
    return n_rules.join(tested, "_g", "left").select(
        F.lit(name).alias("catalog"), F.lit(sum(len(f.bins) for f in cat.features)).cast("long").alias("n_bins"),
        "n_rules", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_test", "n_wrong")], "error", "auc")
