"""The bin catalog and feature discretisation.

The catalog is a small configuration table (``feature, feature_idx, bin_idx,
bin_name, lo, hi``): one row per inclusive integer range, NULL meaning
unbounded; a bin may be a union of several ranges.  It is read once on the
driver and turned into CASE expressions, so binning
runs inside whole-stage codegen with no join against the data.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Code of a value that falls in no bin (cell keys) and of a feature that a
# rule leaves free (rule keys).
NO_BIN = -2
FREE = -1


@dataclass(frozen=True)
class Feature:
    name: str
    idx: int
    bins: tuple[int, ...]
    names: tuple[str, ...]
    ranges: tuple[tuple[int, int | None, int | None], ...]  # (bin_idx, lo, hi)

    @property
    def bin_column(self) -> str:
        return f"{self.name}_bin"

    def key_column(self) -> str:
        return f"k_{self.name}"


class BinCatalog:
    """Features in tie-breaking order, each with its bins and ranges."""

    def __init__(self, features: Sequence[Feature]):
        self.features = tuple(sorted(features, key=lambda f: (f.idx, f.name)))
        if len(self.features) < 1:
            raise ValueError("the bin catalog names no feature")
        for f in self.features:
            if not f.bins:
                raise ValueError(f"feature {f.name} has no bins")

    @classmethod
    def from_rows(cls, rows: Sequence[tuple]) -> BinCatalog:
        """Build from ``(feature, feature_idx, bin_idx, bin_name, lo, hi)`` tuples.

        A feature listed with several indexes takes the smallest; a bin listed
        with several names takes the smallest name.
        """
        by_feature: dict[str, list[tuple]] = {}
        for r in rows:
            by_feature.setdefault(r[0], []).append(r)
        features = []
        for name, rs in by_feature.items():
            idx = min(r[1] for r in rs)
            bins = sorted({r[2] for r in rs})
            names = tuple(min(r[3] for r in rs if r[2] == b) for b in bins)
            ranges = tuple(sorted(((r[2], r[4], r[5]) for r in rs),
                                  key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or 0)))
            features.append(Feature(name, idx, tuple(bins), names, ranges))
        return cls(features)

    @classmethod
    def from_table(cls, bin_ranges: DataFrame) -> BinCatalog:
        rows = bin_ranges.select("feature", "feature_idx", "bin_idx", "bin_name", "lo", "hi").collect()
        return cls.from_rows([tuple(r) for r in rows])

    # -- lookups ---------------------------------------------------------
    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.features)

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)

    def bin_columns(self) -> list[str]:
        return [f.bin_column for f in self.features]

    def n_cells(self) -> int:
        n = 1
        for f in self.features:
            n *= len(f.bins)
        return n

    def cells(self) -> list[tuple[int, ...]]:
        """Every combination of one bin per feature, in feature order."""
        return list(itertools.product(*[f.bins for f in self.features]))

    # -- expressions -----------------------------------------------------
    def bin_of(self, feature: str, value: Column) -> Column:
        """bin_idx of the first range (in bin order) holding ``value``; NULL if none."""
        expr = None
        for bin_idx, lo, hi in self.feature(feature).ranges:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (value >= F.lit(lo))
            if hi is not None:
                cond = cond & (value <= F.lit(hi))
            expr = F.when(cond, F.lit(bin_idx)) if expr is None else expr.when(cond, F.lit(bin_idx))
        return expr.cast("int")

    def in_bin(self, feature: str, bin_name: str, value: Column) -> Column:
        """True where ``value`` lies in a range of the named bin of ``feature``."""
        f = self.feature(feature)
        wanted = {b for b, n in zip(f.bins, f.names) if n == bin_name}
        cond = F.lit(False)
        for bin_idx, lo, hi in f.ranges:
            if bin_idx not in wanted:
                continue
            c = F.lit(True)
            if lo is not None:
                c = c & (value >= F.lit(lo))
            if hi is not None:
                c = c & (value <= F.lit(hi))
            cond = cond | c
        return cond

    def bin_table(self, spark: SparkSession) -> DataFrame:
        """One row per distinct (feature, bin): feature, feature_idx, bin_idx, bin_name."""
        rows = [(f.name, f.idx, b, n) for f in self.features for b, n in zip(f.bins, f.names)]
        schema = T.StructType([
            T.StructField("feature", T.StringType()),
            T.StructField("feature_idx", T.IntegerType()),
            T.StructField("bin_idx", T.IntegerType()),
            T.StructField("bin_name", T.StringType()),
        ])
        return spark.createDataFrame(rows, schema)

    def cell_structs(self, include_no_bin: bool = False) -> Column:
        """Array literal of every cell as a struct of bin columns."""
        from rulegrove.functions.literals import struct_array

        choices = [list(f.bins) + ([NO_BIN] if include_no_bin else []) for f in self.features]
        return struct_array([f.bin_column for f in self.features],
                            list(itertools.product(*choices)))


def bin_features(examples: DataFrame, catalog: BinCatalog) -> DataFrame:
    """Add one ``<feature>_bin`` column per catalog feature (NULL when no bin holds the value)."""
    return examples.select(
        "*", *[catalog.bin_of(f.name, F.col(f.name)).alias(f.bin_column) for f in catalog.features],
    )


def filter_by_bin(examples: DataFrame, catalog: BinCatalog, feature: str, bin_name: str) -> DataFrame:
    """Examples whose ``feature`` value lies in the named bin."""
    return examples.where(catalog.in_bin(feature, bin_name, F.col(feature)))


def filter_by_path(binned: DataFrame, path: Sequence[tuple[str, int]], catalog: BinCatalog) -> DataFrame:
    """Binned examples meeting every (feature, bin_idx) condition; an empty path keeps all."""
    cond = F.lit(True)
    for feature, bin_idx in path:
        cond = cond & (F.col(catalog.feature(feature).bin_column) == F.lit(bin_idx))
    return binned.where(cond)
