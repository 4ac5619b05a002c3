"""Strict integer parsing for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then digits, nothing else (no spaces,
# decimals or exponents).  \z anchors at the very end, so a trailing line
# terminator does not pass.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """``text`` as an integer of ``type_name``, or NULL if it is not one.

    Spark's cast alone trims white space and accepts ``' 5'``; the pattern
    check comes first so only plain integers that fit the type get through.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def int_or_zero(text: Column, type_name: str = "int") -> Column:
    """Empty text is 0; otherwise as :func:`strict_int`."""
    return F.when(text == "", F.lit(0).cast(type_name)).otherwise(strict_int(text, type_name))
