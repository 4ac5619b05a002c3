"""Scoring examples with rule sets.

A model is a set of leaves, each a path of (feature, bin) conditions with a
class or none.  Prediction is the class of the matching leaf, or 0 when no
leaf matches or the matching leaf has no class (``is_fallback``).

How it runs: a model never has more distinct inputs than cell codes (one bin
or "no bin" per feature, 240 with the default catalog), so each model is first
turned into a *cell map*: cell code -> prediction, built by generating the
cells each leaf covers.  Row-level scoring is then one equi-join of the
examples with the map on the cell code; error rates join the map with
per-cell class counts instead of rows, so they never touch individual
examples twice.  The map's size is (models x cell codes), independent of the
data; adaptive execution broadcasts it when it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.literals import struct_array
from rulegrove.operators.bins import FREE, NO_BIN, BinCatalog

# Key of a feature constrained to conflicting bins: the leaf matches nothing.
CONFLICT = -3


def cell_codes(binned: DataFrame, catalog: BinCatalog) -> list[Column]:
    """Cell code columns: the bin, or -2 where the value is in no bin."""
    return [F.coalesce(F.col(f.bin_column), F.lit(NO_BIN)).alias(f"c_{f.name}")
            for f in catalog.features]


def _feature_is(name: str):
    return lambda s: s["feature"] == F.lit(name)


def rule_keys(rules: DataFrame, catalog: BinCatalog) -> DataFrame:
    """Add ``k_<feature>`` (required bin, -1 free, -3 conflicting) and ``matchable``.

    A leaf whose path names a feature outside the catalog or a NULL bin can
    match nothing.
    """
    known = F.array(*[F.lit(f.name) for f in catalog.features])
    cols = []
    for f in catalog.features:
        bins = F.array_distinct(F.transform(
            F.filter("path", _feature_is(f.name)), lambda s: s["bin_idx"]))
        cols.append(F.when(F.size(bins) == 0, F.lit(FREE))
                    .when(F.size(bins) == 1, F.get(bins, 0))
                    .otherwise(F.lit(CONFLICT)).alias(f.key_column()))
    unknown = F.exists("path", lambda s: ~F.array_contains(known, s["feature"])
                       | s["bin_idx"].isNull() | s["feature"].isNull())
    out = rules.select("*", *cols)
    conflict = reduce(lambda a, b: a | b, [F.col(f.key_column()) == F.lit(CONFLICT)
                                           for f in catalog.features])
    return out.withColumn("matchable", ~(unknown | conflict))


def leaf_cells(leaves: DataFrame, catalog: BinCatalog, model_cols: Sequence[str],
               include_no_bin: bool = True) -> DataFrame:
    """Every cell code each leaf covers: model columns, leaf columns, ``c_<feature>``.

    ``leaves`` needs ``k_<feature>`` keys.  A free feature ranges over its
    bins (and "no bin" when ``include_no_bin``); a constrained one is its bin.
    """
    df = leaves
    for f in catalog.features:
        values = [*f.bins, *([NO_BIN] if include_no_bin else [])]
        choices = F.expr("array(" + ", ".join(str(v) for v in values) + ")")
        k = F.col(f.key_column())
        df = df.withColumn(f"c_{f.name}",
                           F.explode(F.when(k == F.lit(FREE), choices).otherwise(F.array(k))))
    return df


def cell_map(leaves: DataFrame, catalog: BinCatalog, model_cols: Sequence[str],
             order_col: str | None = None) -> DataFrame:
    """Prediction per (model, cell code) for every cell code, matched or not.

    Returns model columns, ``c_<feature>``, ``prediction`` and ``is_fallback``.
    Where leaves of an invalid model overlap, the one with the smallest
    ``order_col`` wins.
    """
    codes = [f"c_{f.name}" for f in catalog.features]
    if "matchable" in leaves.columns:
        leaves = leaves.where("matchable")
    covered = leaf_cells(leaves, catalog, model_cols)
    if order_col:
        covered = (covered.groupBy(*model_cols, *codes)
                   .agg(F.min_by("label", F.col(order_col)).alias("label")))
    else:
        covered = covered.select(*model_cols, *codes, "label")
    models = leaves.select(*model_cols).distinct()
    grid = models.select(*model_cols, F.inline(struct_array(codes, _all_codes(catalog))))
    joined = grid.join(covered, on=[*model_cols, *codes], how="left")
    return joined.select(
        *model_cols, *codes,
        F.coalesce("label", F.lit(0)).alias("prediction"),
        F.col("label").isNull().alias("is_fallback"),
    )


def _all_codes(catalog: BinCatalog) -> list[tuple[int, ...]]:
    import itertools
    return list(itertools.product(*[[*f.bins, NO_BIN] for f in catalog.features]))


# Largest cell map broadcast to every task when scoring rows, and the parts of
# a cell's examples when a larger one is joined.
MAX_BROADCAST_MAP_ROWS = 2_000_000
SALTS = 64


def n_codes(catalog: BinCatalog) -> int:
    """Cell codes per model: one bin or "no bin" per feature."""
    n = 1
    for f in catalog.features:
        n *= len(f.bins) + 1
    return n


def predict(binned: DataFrame, cmap: DataFrame, catalog: BinCatalog, join_cols: Sequence[str] = (),
            n_models: int | None = None) -> DataFrame:
    """Score binned examples with every model of ``cmap`` (or the model of their group).

    ``join_cols`` are shared keys such as ``batch_id`` when each group is
    scored by its own tree; without them every example meets every model.

    ``n_models`` bounds the map's size, models x cell codes.  A map within
    ``MAX_BROADCAST_MAP_ROWS`` is sent to every task.  For a larger one, or
    without a bound, the examples of each cell are spread over ``SALTS`` parts,
    each of which meets a copy of the cell's predictions: there are only a few
    hundred cells, and one of them may hold a third of all examples.
    """
    codes = [f"c_{f.name}" for f in catalog.features]
    ex = binned.select("*", *cell_codes(binned, catalog))
    if n_models is not None and n_models * n_codes(catalog) <= MAX_BROADCAST_MAP_ROWS:
        return ex.join(F.broadcast(cmap), on=[*join_cols, *codes]).drop(*codes)
    salted = ex.withColumn("_salt", F.pmod(F.xxhash64(*ex.columns), F.lit(SALTS)).cast("int"))
    copies = cmap.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies.hint("shuffle_hash"), on=[*join_cols, *codes, "_salt"]).drop(*codes, "_salt")


def cell_code_counts(binned: DataFrame, catalog: BinCatalog,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """n0, n1 per (group, cell code): the input of every error computation."""
    return (binned.groupBy(*group_cols, *cell_codes(binned, catalog))
            .agg(F.count_if(F.col("label") == 0).alias("n0"),
                 F.count_if(F.col("label") == 1).alias("n1")))


def wrong_counts(code_counts: DataFrame, cmap: DataFrame, catalog: BinCatalog,
                 join_cols: Sequence[str], out_cols: Sequence[str]) -> DataFrame:
    """n_examples, n_wrong and n_fallback per ``out_cols`` from per-cell counts."""
    codes = [f"c_{f.name}" for f in catalog.features]
    j = code_counts.join(cmap, on=[*join_cols, *codes], how="inner")
    wrong = F.when(F.col("prediction") == 1, F.col("n0")).otherwise(F.col("n1"))
    return j.groupBy(*out_cols).agg(
        F.sum(F.col("n0") + F.col("n1")).cast("bigint").alias("n_examples"),
        F.sum(wrong).cast("bigint").alias("n_wrong"),
        F.sum(F.when(F.col("is_fallback"), F.col("n0") + F.col("n1")).otherwise(0))
        .cast("bigint").alias("n_fallback"),
    )
