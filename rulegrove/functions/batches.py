"""Arrival micro-batch ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulegrove.defaults import BATCH_SECONDS


def batch_id(arrived_at: Column, seconds: int = BATCH_SECONDS) -> Column:
    """floor(epoch seconds of ``arrived_at`` / ``seconds``), in integer arithmetic."""
    width = seconds * 1_000_000
    micros = F.unix_micros(arrived_at)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


def batch_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of a batch as a timestamp (UTC epoch + batch * seconds)."""
    return F.timestamp_micros(batch * F.lit(seconds * 1_000_000))


def arrival_day(arrived_at: Column) -> Column:
    """UTC date of an arrival time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(arrived_at) / 86400).cast("int"))
