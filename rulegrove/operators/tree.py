"""Multiway decision trees grown from cell counts, any number at once.

The learner's rules:

* A node is a set of (feature, bin) conditions; its counts are the class
  counts of the examples meeting all of them.  Entropy of an empty node is 1.0.
* A node splits on the feature, among those not yet on its path, with the
  smallest *unweighted* sum of its bins' entropies (every bin of the feature
  counts, empty bins adding 1.0); sums are compared rounded, ties go to the
  lower feature index.  Each bin of that feature becomes a child.
* The root and every depth-1 child always split.  A deeper child with
  n0 = n1 (empty included) is a leaf without a class; a child at full depth
  is a leaf labelled 1 when n1 > n0, else 0; any other child splits again,
  even when pure.

How it runs: node counts depend only on the *set* of conditions, so one
generator expands each cell row into its 2^F generalisations and one
aggregation gives the counts of every possible node ("conjunction counts").
Every non-empty conjunction is a child of the nodes obtained by freeing one of
its features, so a second generate and aggregation give each node's entropy
sum per free feature, hence its split.  The trees are then found by walking
from the root along those choices: a fixed number of key lookups, done for
all candidate nodes of all trees at once.  The group columns (for example
``batch_id``) are part of every key, so any number of trees grow in the same
three Spark jobs, and nothing after the cell counts depends on the number of
rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.defaults import SCORE_DECIMALS
from rulegrove.functions.entropy import entropy
from rulegrove.functions.literals import struct_array
from rulegrove.lineage import cut_lineage
from rulegrove.operators.bins import FREE, NO_BIN, BinCatalog

def key_columns(catalog: BinCatalog) -> list[str]:
    return [f.key_column() for f in catalog.features]


def conjunction_counts(cells: DataFrame, catalog: BinCatalog,
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Class counts of every conjunction of conditions, per group.

    Key column ``k_<feature>`` holds the required bin, or -1 when the
    feature is free.  A cell whose bin is missing for a feature counts only
    where that feature is free.
    """
    feats = catalog.features
    masks = F.expr("array(" + ", ".join(
        "named_struct(" + ", ".join(
            f"'{f.key_column()}', " + (f"coalesce(`{f.bin_column}`, {NO_BIN})" if (m >> i) & 1
                                       else str(FREE))
            for i, f in enumerate(feats)) + ")"
        for m in range(2 ** len(feats))) + ")")
    keys = key_columns(catalog)
    expanded = cells.select(*group_cols, "n0", "n1", F.inline(masks))
    usable = reduce(lambda a, b: a & b, [F.col(k) != NO_BIN for k in keys])
    return (expanded.where(usable).groupBy(*group_cols, *keys)
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def sparse_split_choice(conj: DataFrame, catalog: BinCatalog, group_cols: Sequence[str]
                        ) -> DataFrame:
    """Best split of every non-empty node, read from its non-empty children only.

    For a free feature f of node P, the entropy sum over f's bins is the sum
    of the entropies of P's non-empty children on f plus 1.0 for each empty
    bin: ``sum_h + (bins_f - n_children)``.  Each non-empty conjunction is a
    child of the nodes obtained by freeing one of its fixed features, so one
    generate over the conjunction counts yields every term.  Empty nodes are
    not listed; their choice is :func:`empty_node_choice`.
    """
    feats = catalog.features
    keys = key_columns(catalog)
    h = entropy(F.col("n0"), F.col("n1"))

    def parent_of(f) -> str:
        return "named_struct(" + ", ".join(
            [f"'feature', '{f.name}'", f"'feature_idx', {f.idx}", f"'n_bins', {len(f.bins)}",
             f"'fixed', `{f.key_column()}` <> {FREE}"]
            + [f"'p_{g.key_column()}', " + (str(FREE) if g.name == f.name else f"`{g.key_column()}`")
               for g in feats]) + ")"

    as_child = conj.select(*group_cols, h.alias("_h"),
                           F.inline(F.expr("array(" + ", ".join(parent_of(f) for f in feats) + ")")))
    sums = (as_child.where("fixed")
            .groupBy(*group_cols, *[f"p_{k}" for k in keys], "feature")
            .agg(F.sum("_h").alias("_sum_h"), F.count(F.lit(1)).alias("_n_children")))

    def free_of(f) -> str:
        return (f"named_struct('feature', '{f.name}', 'feature_idx', {f.idx}, "
                f"'n_bins', {len(f.bins)}, 'free', `{f.key_column()}` = {FREE})")

    candidates = (conj.select(*group_cols, *keys, F.inline(F.expr(
        "array(" + ", ".join(free_of(f) for f in feats) + ")"))).where("free")
        .select(*group_cols, *[F.col(k).alias(f"p_{k}") for k in keys], "feature",
                "feature_idx", "n_bins"))
    scored = candidates.join(sums, on=[*group_cols, *[f"p_{k}" for k in keys], "feature"],
                             how="left").select(
        *group_cols, *[F.col(f"p_{k}").alias(k) for k in keys], "feature", "feature_idx",
        (F.coalesce("_sum_h", F.lit(0.0)) + F.col("n_bins")
         - F.coalesce("_n_children", F.lit(0))).alias("entropy_sum"))
    order = F.struct(F.round("entropy_sum", SCORE_DECIMALS), F.col("feature_idx"))
    return scored.groupBy(*group_cols, *keys).agg(
        F.min_by("feature", order).alias("best_feature"),
        F.min_by("entropy_sum", order).alias("best_entropy_sum"))


def empty_node_choice(catalog: BinCatalog, prefix: str = "") -> tuple[Column, Column]:
    """Split of an empty node: every bin is empty, so the free feature with the
    fewest bins wins (ties: lower index).  Returns (feature, entropy sum)."""
    ranked = sorted(catalog.features, key=lambda f: (len(f.bins), f.idx))
    feature, total = None, None
    for f in ranked:
        free = F.col(f"{prefix}{f.key_column()}") == F.lit(FREE)
        feature = (F.when(free, F.lit(f.name)) if feature is None
                   else feature.when(free, F.lit(f.name)))
        total = (F.when(free, F.lit(float(len(f.bins)))) if total is None
                 else total.when(free, F.lit(float(len(f.bins)))))
    return feature, total


class Tree(NamedTuple):
    """Result of :func:`grow_trees`.

    ``leaves``: group columns, ``k_<feature>`` keys, path, depth, n0, n1,
    entropy, label.  ``splits``: every internal node of the trees with its
    counts and chosen split (``best_feature``, ``best_entropy_sum``).
    """
    leaves: DataFrame
    splits: DataFrame


def grow_trees(cells: DataFrame, groups: DataFrame, catalog: BinCatalog,
               group_cols: Sequence[str] = ()) -> Tree:
    """One tree per row of ``groups``, trained on ``cells``.

    ``cells``: group columns, ``<feature>_bin`` columns and class counts n0,
    n1.  ``groups``: one row per tree to grow (a group without cells still
    gets a tree, made of empty nodes).

    The split of every non-empty node is chosen in one aggregation over the
    conjunction counts and stored; empty nodes split on the free feature
    with the fewest bins.  A node is then in the tree exactly when
    walking from the root along the chosen splits only meets features the
    node fixes, and no node passed at depth 2 or more is balanced; that test
    is a fixed number of key lookups, done for every possible node at once.
    """
    user_groups = list(group_cols)
    if not user_groups:
        # One tree: give every row the same constant group.
        cells = cells.withColumn("_tree", F.lit(0))
        groups = groups.sparkSession.range(1).select(F.lit(0).alias("_tree"))
    group_cols = user_groups or ["_tree"]
    feats = catalog.features
    keys = key_columns(catalog)
    node_cols = [*group_cols, *keys]
    n_feats = len(feats)
    tree_ids = groups.select(*group_cols).distinct()

    conj = cut_lineage(conjunction_counts(cells, catalog, group_cols))
    best = cut_lineage(sparse_split_choice(conj, catalog, group_cols))
    empty_feature, empty_sum = empty_node_choice(catalog, prefix="p_")

    # Every node with at least one fixed feature, walked from the root.
    fixed = list(itertools.product(*[[FREE, *f.bins] for f in feats]))
    fixed = [combo for combo in fixed if any(v != FREE for v in combo)]
    depth = reduce(lambda a, b: a + b,
                   [(F.col(k) != F.lit(FREE)).cast("int") for k in keys])
    walk = tree_ids.select(*group_cols, F.inline(struct_array(keys, fixed))).select(
        *node_cols, depth.alias("depth"),
        *[F.lit(FREE).alias(f"p_{k}") for k in keys],
        F.expr("CAST(array() AS ARRAY<STRUCT<feature: STRING, bin_idx: INT>>)").alias("path"),
        F.lit(True).alias("alive"))
    best_at = best.select(*group_cols, *[F.col(k).alias(f"p_{k}") for k in keys],
                          F.col("best_feature").alias("_bf"))
    counts_at = conj.select(*group_cols, *[F.col(k).alias(f"p_{k}") for k in keys],
                            F.col("n0").alias("_pn0"), F.col("n1").alias("_pn1"))
    p_keys = [*group_cols, *[f"p_{k}" for k in keys]]
    for step in range(1, n_feats + 1):
        walking = F.col("depth") >= F.lit(step)
        walk = walk.join(best_at, on=p_keys, how="left") \
            .withColumn("_bf", F.coalesce(F.col("_bf"), empty_feature))
        value = reduce(lambda acc, f: acc.when(F.col("_bf") == F.lit(f.name), F.col(f.key_column())),
                       feats[1:], F.when(F.col("_bf") == F.lit(feats[0].name),
                                         F.col(feats[0].key_column())))
        walk = walk.select(
            *node_cols, "depth",
            *[F.when(walking & (F.col("_bf") == F.lit(f.name)), F.col(f.key_column()))
              .otherwise(F.col(f"p_{f.key_column()}")).alias(f"p_{f.key_column()}")
              for f in feats],
            F.when(walking, F.concat("path", F.array(F.struct(
                F.col("_bf").alias("feature"), value.cast("int").alias("bin_idx")))))
            .otherwise(F.col("path")).alias("path"),
            (F.col("alive") & (~walking | (value != F.lit(FREE)))).alias("alive"))
        if 2 <= step < n_feats:
            # A balanced node passed on the way down is a leaf: nothing below it exists.
            walk = walk.join(counts_at, on=p_keys, how="left")
            balanced = F.coalesce("_pn0", F.lit(0)) == F.coalesce("_pn1", F.lit(0))
            walk = walk.withColumn(
                "alive", F.col("alive") & ((F.col("depth") <= F.lit(step)) | ~balanced)
            ).drop("_pn0", "_pn1")
    in_tree = walk.where("alive").select(*node_cols, "depth", "path")
    own = conj.select(*node_cols, "n0", "n1")
    placed = in_tree.join(own, on=node_cols, how="left").select(
        *node_cols, "depth", "path",
        F.coalesce("n0", F.lit(0)).cast("bigint").alias("n0"),
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("n1"))
    balanced = F.col("n0") == F.col("n1")
    is_leaf = (F.col("depth") == F.lit(n_feats)) | ((F.col("depth") >= 2) & balanced)
    label = F.when(F.col("depth") < F.lit(n_feats), F.lit(None)).when(balanced, F.lit(None)) \
        .when(F.col("n1") > F.col("n0"), F.lit(1)).otherwise(F.lit(0))
    placed = cut_lineage(placed.withColumn("is_leaf", is_leaf)
                         .withColumn("label", label.cast("int"))
                         .withColumn("entropy", entropy(F.col("n0"), F.col("n1"))))
    all_leaves = placed.where("is_leaf").select(*node_cols, "path", "depth", "n0", "n1",
                                                "entropy", "label")
    root = tree_ids.join(conj.where(reduce(lambda a, b: a & b,
                                           [F.col(k) == F.lit(FREE) for k in keys])),
                         on=group_cols, how="left").select(
        *group_cols, *[F.lit(FREE).alias(k) for k in keys],
        F.expr("CAST(array() AS ARRAY<STRUCT<feature: STRING, bin_idx: INT>>)").alias("path"),
        F.lit(0).alias("depth"),
        F.coalesce("n0", F.lit(0)).cast("bigint").alias("n0"),
        F.coalesce("n1", F.lit(0)).cast("bigint").alias("n1"))
    internal = root.unionByName(placed.where(~F.col("is_leaf")).select(
        *node_cols, "path", "depth", "n0", "n1"))
    own_feature, own_sum = empty_node_choice(catalog)
    all_splits = internal.join(best, on=node_cols, how="left").select(
        *node_cols, "path", "depth", "n0", "n1",
        F.coalesce("best_feature", own_feature).alias("best_feature"),
        F.coalesce("best_entropy_sum", own_sum).alias("best_entropy_sum"))
    if not user_groups:
        all_leaves, all_splits = all_leaves.drop("_tree"), all_splits.drop("_tree")
    return Tree(all_leaves, all_splits)


def leaf_rules_text(leaves: DataFrame, catalog: BinCatalog) -> Column:
    """Readable rule: 'feature = bin_name AND ...' in path order."""
    names = F.create_map(*[x for f in catalog.features for b, n in zip(f.bins, f.names)
                           for x in (F.lit(f"{f.name}\0{b}"), F.lit(n))])
    return F.array_join(F.transform(
        "path",
        lambda s: F.concat(s["feature"], F.lit(" = "),
                           names[F.concat(s["feature"], F.lit("\0"), s["bin_idx"].cast("string"))]),
    ), " AND ")
