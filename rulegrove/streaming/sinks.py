"""Streaming sources, and running a stream to the end of its input or until it is stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulegrove.sources.tables import FEED_LINES_SCHEMA, table_path

# Optional session setting: most files that one micro-batch reads.  Without it,
# a micro-batch takes all files that have landed.
FILES_CONF = "spark.rulegrove.maxFilesPerTrigger"


def as_stream_path(path: str) -> str:
    """A glob naming exactly ``path``: the file source then accepts a single
    file as well as a folder of landed files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The feed's lines as a stream with a fixed schema."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if most := spark.conf.get(FILES_CONF, None):
        reader = reader.option("maxFilesPerTrigger", most)
    return reader.parquet(as_stream_path(table_path(root, "feed_lines")))


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable | None = None,
               output_mode: str = "append") -> None:
    """Process everything available now, resuming from ``checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_live(stream: DataFrame, checkpoint: str, handler: Callable, every: str = "240 seconds") -> StreamingQuery:
    """Start a query that hands over what has arrived ``every`` interval, until it is stopped."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).foreachBatch(handler).start())


def arriving_now(text: DataFrame) -> DataFrame:
    """Feed lines of any stream of text lines (column ``value``), arriving when their micro-batch starts.

    A micro-batch that runs again keeps its time, so its lines stay in their batch.
    """
    return text.select(F.lit(None).cast("bigint").alias("line_id"), F.current_timestamp().alias("arrived_at"),
                       F.col("value").alias("line"))
