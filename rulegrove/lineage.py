"""Cutting long plans at written tables in the shared checkpoint folder."""

from __future__ import annotations

import atexit
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from rulegrove.session import checkpoint_root

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Innermost open ``temporary_cuts`` of each thread: the paths cut inside it.
_scopes = threading.local()


def cut_lineage(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later plans start from the file instead of repeating the work (and stay
    small however many steps came before), the result survives the loss of
    the executors that computed it, and the file's size statistics let
    adaptive execution choose broadcast joins.  One job, no recomputation,
    and nothing held in executor or driver memory afterwards.

    The table is deleted when the enclosing ``temporary_cuts`` block ends.
    With ``keep=True`` (a table that a returned DataFrame still reads) it
    passes to the next outer block; outside all blocks it lasts as long as
    the Python process.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/rulegrove/cuts/{uuid.uuid4().hex}"
    scopes = getattr(_scopes, "open", [])
    outer = scopes[:-1] if keep else scopes
    if outer:
        outer[-1].append(path)
    else:
        atexit.register(_delete_at_exit, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_cuts(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` writes inside this block when it ends."""
    if not hasattr(_scopes, "open"):
        _scopes.open = []
    paths: list[str] = []
    _scopes.open.append(paths)
    try:
        yield
    finally:
        _scopes.open.pop()
        for path in paths:
            delete_folder(spark, path)


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Hand Python workers at most ``most`` rows at a time in the jobs that run inside this block.

    Rows with long texts otherwise fill much memory, on both sides.
    """
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(min(most, int(before)) if int(before) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written, in whatever store it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    try:
        delete_folder(spark, path)
    except (Py4JError, OSError, AttributeError):
        pass  # the session has ended before the process; its folder goes with the cluster's scratch space
