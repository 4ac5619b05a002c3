"""Tables that grow by one folder per micro-batch and are merged as they grow.

``foreachBatch`` may run a micro-batch again after a failure, so each one has
a folder of its own that a rerun replaces.  Every ``MERGE`` folders are merged
into one, every ``MERGE`` merged ones into a larger one, and so on: a table of
n micro-batches is read from about MERGE x log(n) folders, and each row is
rewritten log(n) times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegrove.lineage import delete_folder

MERGE = 16


class EpochTable:
    """One table of a stream; ``schema`` without the column ``epoch`` that every row gets.

    ``merge`` reduces the rows of several epochs to those that count, and is
    also applied when the table is read; without it all rows count.  It must
    give the same result whether or not some of its input is merged already.
    """

    def __init__(self, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame] | None = None, every: int = MERGE,
                 sort_by: Sequence[str] = ()):
        self.path, self.every, self.sort_by = path, every, list(sort_by)
        self.schema = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        self.merge = merge or (lambda rows: rows)
        self.written: set[tuple[int, int]] = set()

    def write(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Store a micro-batch's rows, replacing an earlier attempt, and return them as stored."""
        spark = rows.sparkSession
        self._delete_merged(spark, epoch)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields[:-1]]
        self._store(rows.select(*columns, F.lit(epoch).cast("bigint").alias("epoch")), epoch, epoch)
        stored = spark.read.schema(self.schema).parquet(self._folder(epoch, epoch))
        span = self.every
        while (epoch + 1) % span == 0:
            self._merge(spark, epoch + 1 - span, epoch)
            span *= self.every
        return stored.drop("epoch")

    def read(self, spark: SparkSession, from_: int = 0, upto: int | None = None) -> DataFrame:
        """The rows that count, with their epoch; no rows before the first write."""
        return self._merged(spark, self.live(spark, from_, upto))

    def live(self, spark: SparkSession, from_: int = 0, upto: int | None = None) -> list[tuple[int, int]]:
        """The complete folders, as (first epoch, last epoch), that hold every epoch once."""
        return _covering([f for f in self._complete(spark) if f[0] >= from_ and (upto is None or f[1] <= upto)])

    def _merged(self, spark: SparkSession, folders: list[tuple[int, int]]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self.merge(spark.read.schema(self.schema).parquet(*[self._folder(*f) for f in folders]))

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/epochs-{first}-{last}"

    def _store(self, rows: DataFrame, first: int, last: int) -> None:
        if self.sort_by:
            # Later reads of a few values skip the other row groups by their statistics.
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.mode("overwrite").parquet(self._folder(first, last))
        self.written.add((first, last))

    def _merge(self, spark: SparkSession, first: int, last: int) -> None:
        complete = self._complete(spark)
        if not any(a <= last < b for a, b in complete):
            # An earlier attempt may have merged the same epochs: merge their parts again.
            parts = _covering([f for f in complete if first <= f[0] and f[1] <= last and f != (first, last)])
            self._store(self._merged(spark, parts), first, last)

    def _complete(self, spark: SparkSession) -> list[tuple[int, int]]:
        root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/epochs-*/_SUCCESS"))
        return [tuple(map(int, s.getPath().getParent().getName().split("-")[1:])) for s in done or []]

    def _delete_merged(self, spark: SparkSession, epoch: int) -> None:
        """Delete this run's folders that were merged so long ago that nobody reads them any more."""
        old = [(a, b) for a, b in self.written if b <= epoch - self.every]
        if old:
            kept = set(self.live(spark))
            for folder in set(old) - kept:
                delete_folder(spark, self._folder(*folder))
                self.written.discard(folder)


def _covering(folders: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The widest folders that don't overlap, in order."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(folders, key=lambda f: (f[0], -f[1])):
        if not found or first > found[-1][1]:
            found.append((first, last))
    return found


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keep the newest row of each key.

    Update-mode aggregations emit the full current value of every key they
    change, so the row of the largest epoch is the key's current value.
    """
    def merge(changes: DataFrame) -> DataFrame:
        values = [c for c in changes.columns if c not in keys]
        newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return newest.select(*[F.col(c) if c in keys else F.col(f"v.{c}").alias(c) for c in changes.columns])
    return merge


def latest_batches(versions: DataFrame) -> DataFrame:
    """Keep each batch's rows from the newest epoch that wrote the batch.

    Outputs are written whole for every batch that a micro-batch touched; a
    later epoch that touches the batch again supersedes the earlier rows.
    """
    newest = versions.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return versions.join(newest, ["batch_id", "epoch"]).select(*versions.columns)
