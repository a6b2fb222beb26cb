"""Streaming sinks that keep a stored table up to date.

The checkpoint is stored next to the table, so a query restarted on the same folder resumes where it
stopped. Spark may replay the last micro-batch, so every sink here is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorloom.runtime import session_defaults
from factorloom.sources import files
from factorloom.sources.keyed_table import KeyedTable

Transform = Callable[[DataFrame], DataFrame]

# Arbitrarily late rows are accepted, so state is never evicted and must be kept off the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """An unstarted streaming query, with a ``read`` function for the table it maintains."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new input at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint_path = files.join_child_path(self.folder, "progress")
        # A query copies the session config at startup.
        with session_defaults(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return (
                self.writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )


def build_append_table(stream_df: DataFrame, folder: str, name: str) -> LiveTable:
    """Build a sink that appends every row exactly once to the Parquet folder ``name``."""
    spark = stream_df.sparkSession
    path = files.join_child_path(folder, name)
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return LiveTable(
        spark, folder, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def build_upsert_table(
    stream_df: DataFrame,
    folder: str,
    table: KeyedTable,
    deduplicate: Transform | None = None,
) -> LiveTable:
    """Build a sink that upserts each micro-batch, or the updated rows of a streaming aggregation, into ``table``.

    Pass ``deduplicate`` to reduce a batch to one row per key if its keys are not already unique.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(deduplicate(batch_df) if deduplicate else batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(stream_df.sparkSession, folder, writer, table.read)


def build_summary_table(
    stream_df: DataFrame,
    folder: str,
    facts: KeyedTable,
    deduplicate: Transform,
    summary: KeyedTable,
    aggregate: Transform,
) -> LiveTable:
    """Build a summary sink for rows that may be superseded later, which a running total cannot retract.

    Each micro-batch is deduplicated by key and upserted into ``facts``. ``aggregate`` receives those rows
    and must return the new summary of every affected group, even one with no valid facts left, so that
    the group's previous row is overwritten.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        summary.upsert(aggregate(facts.upsert(deduplicate(batch_df))))

    return LiveTable(
        stream_df.sparkSession,
        folder,
        stream_df.writeStream.foreachBatch(upsert_batch),
        summary.read,
    )
