"""Class entropy over two class counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _term(n: Column, total: Column) -> Column:
    p = n.cast("double") / total.cast("double")
    return F.when(n > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def entropy(n0: Column, n1: Column) -> Column:
    """Entropy in bits of a node with ``n0`` and ``n1`` examples per class.

    Classes with no examples add nothing; a node with no examples at all has
    entropy 1.0, the learner's convention for an empty bin.
    """
    total = n0 + n1
    return F.when(total == 0, F.lit(1.0)).otherwise(_term(n0, total) + _term(n1, total))
