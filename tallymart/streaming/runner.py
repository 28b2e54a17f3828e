"""Streaming query setup: checkpointing, triggers, state store configuration and failure handling."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tallymart.runtime import session_settings
from tallymart.sources.tables import Table
from tallymart.sources.upserts import UpsertTable

log = logging.getLogger(__name__)

# These jobs never drop late data, so state is unbounded. RocksDB keeps it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCHES_PER_TIDYING = 100

_BATCH_TIME = "batch_time"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming query.

    ``checkpoint`` is a dedicated directory on shared storage and must stay paired with the job's tables.
    With ``drain``, the job processes all available data and stops instead of triggering every ``interval``.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str = "10 seconds"
    drain: bool = False
    state_partitions: int | None = None


@dataclass(frozen=True)
class Batch:
    """A micro-batch. When replayed after a failure, it has the same rows, number and ``load_id``."""

    rows: DataFrame
    number: int
    load_id: str
    may_be_replay: bool

    def unwritten(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` not already written to ``table`` by a previous attempt at this batch."""
        return table.not_yet_written(rows, self.load_id) if self.may_be_replay else rows

    def append_once(
        self, table: Table, rows: DataFrame, n_rows: int | None = None
    ) -> None:
        table.append(self.unwritten(table, rows), self.load_id, n_rows)

    def upsert(self, table: UpsertTable, rows: DataFrame) -> None:
        """Upsert ``rows`` using the batch number as the version, periodically compacting a fragmented table."""
        if self.may_be_replay and table.last_version() > self.number:
            raise RuntimeError(
                f"{table.log.name} was written under another checkpoint; restore it or use a new table"
            )
        table.upsert(rows, self.number)
        if (self.number + 1) % BATCHES_PER_TIDYING == 0 and table.is_fragmented():
            table.compact()


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[Batch], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` with ``write_batch`` as its sink. A failed batch logs an alert and stops the job.

    Only the first batch after startup can be a replay, so later batches skip the cost of checking for
    previously written rows.
    """
    spark = stream.sparkSession
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            # Spark disables AQE for stateful streams. Re-enable it for the writes, which are batch queries.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(
                    Batch(
                        batch_df,
                        batch_id,
                        f"{query_id}-{batch_id}",
                        may_be_replay=is_first_batch,
                    )
                )
        except Exception as error:
            log.error(
                "ALERT: batch %d of the stream at %s failed: %s",
                batch_id,
                settings.checkpoint,
                error,
            )
            raise
        is_first_batch = False

    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.interval}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    with session_settings(spark, STATE_SETTINGS | partition_conf):
        return writer.option("checkpointLocation", str(settings.checkpoint)).start()


def upsert_stream(
    aggregated_df: DataFrame, table: UpsertTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming aggregation that upserts each batch's updated groups into ``table``."""
    return run_stream(
        aggregated_df, lambda batch: batch.upsert(table, batch.rows), settings, "update"
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch start timestamp, which is stable across replays. Required by ``is_new_key``."""
    return stream.withColumn(_BATCH_TIME, current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate that is true for keys first seen in the current batch. Requires update mode."""
    return F.min(_BATCH_TIME) == F.max(_BATCH_TIME)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, partial aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause task skew.
    """
    grouped_df = (
        with_batch_time(stream)
        .groupBy(*stream.columns)
        .agg(is_new_key().alias("is_new"))
    )
    return grouped_df.filter("is_new").drop("is_new")
