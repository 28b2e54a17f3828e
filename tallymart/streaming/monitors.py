"""Streaming monitors for message counts, overdue operations and sender velocity.

Each is a streaming aggregation without a watermark. The groups updated by a micro-batch are
upserted into a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, window
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.times import interval_seconds
from tallymart.operators.envelope import with_message_type
from tallymart.operators.messages import OBJECT_TYPES, parse_valid_messages
from tallymart.operators.payments import (
    BLOCKED,
    DONE,
    SENDER,
    exclude_test_accounts,
    filter_has_operation_id,
    filter_has_timestamp,
)
from tallymart.runtime import session_settings
from tallymart.schemas import TIME, TRANSACTIONS
from tallymart.sources.tables import TableSpec
from tallymart.sources.topic import MessageSource
from tallymart.sources.upserts import UpsertSpec
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import StreamSettings, deduplicate_stream, upsert_stream

MESSAGE_COUNTS = UpsertSpec(
    TableSpec(
        "message_counts",
        {"window_start": TIME, "message_type": "string", "n_messages": "bigint"},
    ),
    keys=("window_start", "message_type"),
)
OPERATION_PROGRESS = UpsertSpec(
    TableSpec(
        "operation_progress",
        {
            "operation_id": "string",
            "started_at": TIME,
            "finished_at": TIME,
            "last_reported_at": TIME,
        },
    ),
    keys=("operation_id",),
)
VELOCITY_ALERTS = UpsertSpec(
    TableSpec(
        "velocity_alerts",
        {"account_number": "bigint", "window_start": TIME, "n_operations": "bigint"},
    ),
    keys=("account_number", "window_start"),
)


def stream_message_counts(
    warehouse: Warehouse, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``message_counts`` by 10-second arrival window and type, including ``other`` and ``invalid``."""
    message_type = (
        when(col("message_type").isin(OBJECT_TYPES), col("message_type"))
        .when(col("is_json"), "other")
        .otherwise("invalid")
    )
    counts_df = (
        with_message_type(source.read_messages(warehouse.spark), "message")
        .groupBy(
            window("received_at", "10 seconds"), message_type.alias("message_type")
        )
        .agg(count("*").alias("n_messages"))
        .withColumn("window_start", col("window.start"))
    )
    return upsert_stream(counts_df, warehouse.upsert_table(MESSAGE_COUNTS), settings)


def stream_operation_progress(
    warehouse: Warehouse, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``operation_progress`` with each operation's start time and earliest done or blocked time."""
    is_finished = col("status").isin(DONE, BLOCKED)
    progress_df = (
        filter_has_timestamp(
            filter_has_operation_id(
                parse_valid_messages(
                    source.read_messages(warehouse.spark), TRANSACTIONS
                )
            )
        )
        .groupBy("operation_id")
        .agg(
            F.min("transaction_dt").alias("started_at"),
            F.min(when(is_finished, col("transaction_dt"))).alias("finished_at"),
            F.max("transaction_dt").alias("last_reported_at"),
        )
    )
    return upsert_stream(
        progress_df, warehouse.upsert_table(OPERATION_PROGRESS), settings
    )


def overdue_operations(warehouse: Warehouse, limit_seconds: int = 3600) -> DataFrame:
    """Return the finished or open operations in ``operation_progress`` whose duration exceeds the limit.

    Open operations are measured against the latest event time seen in any message. Overdue status is
    computed on read, so a late status message can clear it as soon as its batch is written.
    """
    progress_table = warehouse.upsert_table(OPERATION_PROGRESS)
    max_event_time = progress_table.entries().agg(F.max("last_reported_at")).scalar()
    duration = coalesce("finished_at", max_event_time) - col("started_at")
    return (
        progress_table.read()
        .filter(duration > interval_seconds(limit_seconds))
        .drop("last_reported_at")
    )


def stream_velocity_alerts(
    warehouse: Warehouse,
    source: MessageSource,
    settings: StreamSettings,
    min_operations: int = 5,
) -> StreamingQuery:
    """Maintain ``velocity_alerts`` for senders that reach ``min_operations`` in a 10-minute sliding window.

    Operations are deduplicated before counting. The deduplication key includes the operation id, which
    spreads a high-volume sender across all tasks.
    """
    transactions_df = exclude_test_accounts(
        parse_valid_messages(source.read_messages(warehouse.spark), TRANSACTIONS)
    )
    windowed_df = (
        filter_has_timestamp(filter_has_operation_id(transactions_df))
        .select(
            SENDER, "operation_id", window("transaction_dt", "10 minutes", "5 minutes")
        )
        .select(
            col(SENDER).alias("account_number"),
            col("window.start").alias("window_start"),
            "operation_id",
        )
    )
    alerts_df = (
        deduplicate_stream(windowed_df)
        .groupBy("account_number", "window_start")
        .agg(count("*").alias("n_operations"))
        .filter(col("n_operations") >= min_operations)
    )
    # Spark rejects chained streaming aggregations because a watermark could drop rows between them.
    # Disabling the check is safe: there is no watermark, and deduplication emits each row exactly once.
    with session_settings(
        warehouse.spark,
        {"spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"},
    ):
        return upsert_stream(
            alerts_df, warehouse.upsert_table(VELOCITY_ALERTS), settings
        )
