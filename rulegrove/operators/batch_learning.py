"""Train and evaluate one tree per group (for example per arrival batch) in one plan.

The examples are written once as a narrow table (image, bins, label), which
both passes of the exact split read, and reduced to class counts per (group,
train/test, cell code) -- at most a few hundred rows per group.  Every tree,
every prediction and every error is computed from those counts, so the input
is scanned once however many batches there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.lineage import cut_lineage, temporary_cuts
from rulegrove.operators.bins import NO_BIN, BinCatalog, bin_features
from rulegrove.operators.holdout import holdout_split
from rulegrove.operators.scoring import cell_code_counts, cell_map, wrong_counts
from rulegrove.operators.tree import Tree, grow_trees


class GroupRun(NamedTuple):
    """Everything learned per group.

    ``counts``: group, is_train, cell codes, n0, n1.  ``tree``: the trees.
    ``cmap``: prediction per (group, cell code).  ``metrics``: per group
    n_examples, n_train, n_test, n_rules, n_label1, n_wrong, error.
    """
    counts: DataFrame
    tree: Tree
    cmap: DataFrame
    metrics: DataFrame


def code_columns(catalog: BinCatalog) -> list[str]:
    return [f"c_{f.name}" for f in catalog.features]


def split_counts(examples: DataFrame, catalog: BinCatalog, group_cols: Sequence[str] = ()) -> DataFrame:
    """Class counts per (group, is_train, cell code) after the exact holdout split."""
    with temporary_cuts(examples.sparkSession):
        binned = cut_lineage(bin_features(examples, catalog).select(
            *group_cols, "image_id", *catalog.bin_columns(), "label"))
        split = holdout_split(binned, group_cols)
        return cut_lineage(cell_code_counts(split, catalog, [*group_cols, "is_train"]), keep=True)


def codes_as_bins(counts: DataFrame, catalog: BinCatalog) -> list:
    """Bin columns back from cell codes (NULL where the code means "no bin")."""
    return [F.when(F.col(f"c_{f.name}") != F.lit(NO_BIN), F.col(f"c_{f.name}"))
            .alias(f.bin_column) for f in catalog.features]


def learn_groups(examples: DataFrame, catalog: BinCatalog,
                 group_cols: Sequence[str] = ("batch_id",)) -> GroupRun:
    """Split each group's examples, grow its tree on the training share, score its test share."""
    group_cols = list(group_cols)
    counts = split_counts(examples, catalog, group_cols)
    return learn_from_counts(counts, catalog, group_cols)


def learn_from_counts(counts: DataFrame, catalog: BinCatalog, group_cols: Sequence[str]) -> GroupRun:
    group_cols = list(group_cols)
    codes = code_columns(catalog)
    train = counts.where("is_train").select(*group_cols, *codes_as_bins(counts, catalog), "n0", "n1")
    groups = counts.select(*group_cols).distinct()
    tree = grow_trees(train, groups, catalog, group_cols)
    cmap = cut_lineage(cell_map(tree.leaves, catalog, group_cols))
    test = counts.where(~F.col("is_train"))
    errs = wrong_counts(test.select(*group_cols, *codes, "n0", "n1"), cmap, catalog,
                        group_cols, group_cols)
    sizes = counts.groupBy(*group_cols).agg(
        F.sum(F.col("n0") + F.col("n1")).cast("bigint").alias("n_examples"),
        F.sum(F.when(F.col("is_train"), F.col("n0") + F.col("n1")).otherwise(0))
        .cast("bigint").alias("n_train"),
        F.sum("n1").cast("bigint").alias("n_label1"))
    rules = tree.leaves.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_rules"))
    n_test = F.col("n_examples") - F.col("n_train")
    metrics = (sizes.join(rules, group_cols, "left").join(
        errs.select(*group_cols, "n_wrong"), group_cols, "left")
        .select(*group_cols, "n_examples", "n_train", n_test.alias("n_test"),
                F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules"),
                "n_label1",
                F.coalesce("n_wrong", F.lit(0)).cast("bigint").alias("n_wrong"),
                (F.coalesce("n_wrong", F.lit(0)) / n_test).alias("error")))
    return GroupRun(counts, tree, cmap, cut_lineage(metrics))
