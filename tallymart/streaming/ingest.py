"""Streaming ingestion jobs: topic to raw, topic to staging, and CSV folder to staging."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tallymart.operators import messages
from tallymart.operators.csv_records import validate_lines, get_rejected_lines
from tallymart.operators.raw_records import assign_raw_id
from tallymart.operators.records import select_valid_records, clear_valid_source_text
from tallymart.runtime import cached, run_concurrently
from tallymart.schemas import RECORD_KINDS, TIME, TRANSACTIONS
from tallymart.sources import csv_files
from tallymart.sources.tables import Table
from tallymart.sources.topic import MessageSource
from tallymart.sources.warehouse import DEAD_LETTERS, REJECTED_LINES, Layers, Warehouse
from tallymart.streaming.runner import (
    Batch,
    StreamSettings,
    deduplicate_stream,
    run_stream,
)

log = logging.getLogger(__name__)


class RawAppender:
    """Appends micro-batches to a raw table, assigning ids greater than any already in the table."""

    def __init__(self, table: Table):
        self._table = table
        self._next_id = 1
        if not table.is_empty():
            self._next_id += table.read().agg(greatest(F.max("id"), lit(0))).first()[0]

    def append(self, batch: Batch, df: DataFrame, n_rows: int) -> None:
        n_tasks = df.sparkSession.sparkContext.defaultParallelism
        df_with_ids = assign_raw_id(
            batch.unwritten(self._table, df), self._next_id, n_tasks
        )
        self._table.append_unshuffled(df_with_ids, batch.load_id)
        self._next_id += n_rows * n_tasks


def stream_to_raw(
    warehouse: Layers, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Append transaction and rate messages verbatim to their raw tables, dropping other message types.

    Payloads are not validated here, so a record rejected in staging can still be repaired and replayed.
    """
    appenders = {kind: RawAppender(warehouse.raw(kind)) for kind in RECORD_KINDS}

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            counts = dict(batch_df.groupBy("object_type").count().collect())
            log.info("Batch %d: messages per type: %s", batch.number, counts)
            append_tasks = [
                partial(
                    appender.append,
                    batch,
                    messages.filter_by_type(batch_df, kind),
                    counts[kind.object_type],
                )
                for kind, appender in appenders.items()
                if kind.object_type in counts
            ]
            run_concurrently(batch_df.sparkSession, *append_tasks)

    stream = messages.to_raw_records(
        source.read_messages(warehouse.spark), current_timestamp().cast(TIME)
    )
    return run_stream(stream, write_batch, settings)


def stream_to_staging(
    warehouse: Layers, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Parse topic messages into typed staging records, routing rejected messages to ``dead_letters``."""
    staging_tables = {kind: warehouse.staging(kind) for kind in RECORD_KINDS}
    dead_letter_table = warehouse.table(DEAD_LETTERS)

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            counts = messages.batch_counts(batch_df).first()
            log.info("Batch %d: %s", batch.number, counts.asDict())
            valid_dfs = {
                kind: select_valid_records(
                    messages.filter_by_type(batch_df, kind), kind
                )
                for kind in RECORD_KINDS
            }
            outputs = [
                (staging_tables[kind], df, counts[kind.name])
                for kind, df in valid_dfs.items()
            ]
            outputs.append(
                (dead_letter_table, messages.dead_letters(batch_df), counts["refused"])
            )
            append_tasks = [
                partial(batch.append_once, table, df, n_rows)
                for table, df, n_rows in outputs
                if n_rows
            ]
            run_concurrently(batch_df.sparkSession, *append_tasks)

    validated_stream = messages.validate_messages(source.read_messages(warehouse.spark))
    return run_stream(
        clear_valid_source_text(validated_stream, "message"), write_batch, settings
    )


def stream_dead_letters(
    warehouse: Warehouse, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Populate only ``dead_letters``. Run this alongside a job that skips invalid messages."""
    table = warehouse.table(DEAD_LETTERS)
    rejected_df = messages.dead_letters(
        messages.validate_messages(source.read_messages(warehouse.spark))
    )
    return run_stream(
        rejected_df, lambda batch: batch.append_once(table, batch.rows), settings
    )


def stream_distinct_transactions(
    warehouse: Warehouse, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Append deduplicated transactions to staging, with no limit on how late a duplicate can arrive.

    Two messages are duplicates if all their typed fields are equal.
    """
    table = warehouse.staging(TRANSACTIONS)
    transactions_df = messages.parse_valid_messages(
        source.read_messages(warehouse.spark), TRANSACTIONS
    )

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            n_rows = batch_df.count()
            log.info("Batch %d: %d new transactions", batch.number, n_rows)
            batch.append_once(table, batch_df, n_rows)

    return run_stream(
        deduplicate_stream(transactions_df), write_batch, settings, "update"
    )


def stream_csv_arrivals(
    warehouse: Warehouse,
    folder: str,
    settings: StreamSettings,
    max_batch_files: int = 1000,
) -> StreamingQuery:
    """Append each new transaction file in ``folder`` to staging once, recording its ``file_no``.

    Files must appear atomically, by rename or upload. Invalid lines are written to ``rejected_lines``.
    """
    staging_table = warehouse.staging(TRANSACTIONS)
    rejected_table = warehouse.table(REJECTED_LINES)

    def write_batch(batch: Batch) -> None:
        lines_df = csv_files.with_line_order(batch.rows)
        with cached(
            clear_valid_source_text(
                validate_lines(lines_df, TRANSACTIONS, "file_name"), "line_text"
            )
        ) as validated_df:
            batch.append_once(
                staging_table,
                select_valid_records(validated_df, TRANSACTIONS, "file_no"),
            )
            batch.append_once(rejected_table, get_rejected_lines(validated_df))

    lines_stream = csv_files.watch_transactions_csv(
        warehouse.spark, folder, max_batch_files
    )
    return run_stream(lines_stream, write_batch, settings)
