"""Reproducible example order for the holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegrove.defaults import HOLDOUT_HASH_MODULUS, HOLDOUT_HASH_MULTIPLIER


def holdout_hash(image_id: Column) -> Column:
    """h = ((image_id mod M) * A) mod M with non-negative mods in 64 bits.

    The order is neither by time (the newest images have had the least
    chance to be reposted) nor by partition layout, and other engines can
    reproduce it exactly.
    """
    m = F.lit(HOLDOUT_HASH_MODULUS).cast("bigint")
    return F.pmod(F.pmod(image_id, m) * F.lit(HOLDOUT_HASH_MULTIPLIER).cast("bigint"), m)
