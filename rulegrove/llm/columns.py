"""Keeping an input's own columns apart from those an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


class Shielded:
    """An input whose columns carry positional names while an operator works on it.

    ``frame`` has the columns ``in_0``, ``in_1``, ... so that no column of the
    caller can clash with a working column, and unused ones are still pruned
    from the scan.  ``own`` gives them their names back, leaving out those
    that the operator replaces.
    """

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.frame = df.toDF(*[f"in_{i}" for i in range(len(self.names))])

    def __getitem__(self, name: str) -> Column:
        return F.col(f"in_{self.names.index(name)}")

    def own(self, replaced: tuple[str, ...] = ()) -> list[Column]:
        return [F.col(f"in_{i}").alias(n) for i, n in enumerate(self.names) if n not in replaced]


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def hash_bucket(seed: int, n_buckets: Column | int, *columns: Column) -> Column:
    """A bucket from 0 to ``n_buckets`` - 1 that depends only on the seed and the values."""
    n = n_buckets if isinstance(n_buckets, Column) else F.lit(n_buckets)
    return F.pmod(F.xxhash64(F.lit(seed), *columns), n.cast("long"))
