"""Sessionization of account activity, with exact results for late and out-of-order payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.times import interval_seconds, time_bucket
from tallymart.operators.frames import union_all
from tallymart.operators.messages import parse_payment_messages
from tallymart.operators.payments import SENDER, filter_has_timestamp
from tallymart.runtime import broadcast_if_small, materialize
from tallymart.schemas import TIME
from tallymart.sources.tables import TableSpec
from tallymart.sources.topic import MessageSource
from tallymart.sources.upserts import DELETED, UpsertSpec
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.reach import may_overlap
from tallymart.streaming.runner import Batch, StreamSettings, run_stream

SESSION_GAP_SECONDS = 30 * 60

ACCOUNT_SESSIONS = UpsertSpec(
    TableSpec(
        "account_sessions",
        {
            "account_number": "bigint",
            "session_start": TIME,
            "session_end": TIME,
            "n_messages": "bigint",
        },
        sort_keys=("session_end",),
    ),
    keys=("account_number", "session_start", "session_end"),
)


def stream_account_sessions(
    warehouse: Warehouse,
    source: MessageSource,
    settings: StreamSettings,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain ``account_sessions``, starting a new session when a sender is inactive for over ``gap_seconds``.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. This job uses
    the table as its state instead: each batch merges its payments with existing sessions within the
    gap and deletes the superseded sessions.
    """
    table = warehouse.upsert_table(ACCOUNT_SESSIONS)

    def write_batch(batch: Batch) -> None:
        partial_sessions_df = materialize(
            build_partial_sessions(batch.rows, gap_seconds)
        )
        if table.is_empty():
            batch.upsert(
                table, merge_partial_sessions(partial_sessions_df, gap_seconds)
            )
            return
        existing_df = materialize(
            table.current(
                _find_merge_candidates(
                    table.entries(before=batch.number), partial_sessions_df, gap_seconds
                )
            )
        )
        merged_df = merge_partial_sessions(
            union_all([existing_df, partial_sessions_df]), gap_seconds
        )
        batch.upsert(table, _diff_sessions(existing_df, merged_df))

    stream = filter_has_timestamp(
        parse_payment_messages(source.read_messages(warehouse.spark))
    )
    return run_stream(stream.select(SENDER, "transaction_dt"), write_batch, settings)


def build_partial_sessions(payments_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate payments into one partial session per sender and time bucket.

    Buckets are ``gap_seconds`` wide, so a bucket cannot contain a session break. Partial aggregation
    reduces even a high-volume sender to one row per bucket before the shuffle.
    """
    return (
        payments_df.groupBy(
            col(SENDER).alias("account_number"),
            time_bucket("transaction_dt", gap_seconds),
        )
        .agg(
            F.min("transaction_dt").alias("session_start"),
            F.max("transaction_dt").alias("session_end"),
            count("*").alias("n_messages"),
        )
        .select(*ACCOUNT_SESSIONS.table.columns)
    )


def merge_partial_sessions(
    partial_sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge each account's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    account_window = Window.partitionBy("account_number").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_pause",
            col("session_start") - previous_max_end > interval_seconds(gap_seconds),
        )
        .withColumn("session_no", count_if("after_pause").over(account_window))
        .groupBy("account_number", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("session_no")
    )


def _find_merge_candidates(
    sessions_df: DataFrame, partial_sessions_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions that may merge with a partial session, pruning by time range and then by account."""
    ranges_df = partial_sessions_df.select(
        col("account_number").alias("sender"),
        (col("session_start") - interval_seconds(gap_seconds)).alias("reach_from"),
        (col("session_end") + interval_seconds(gap_seconds)).alias("reach_to"),
    )
    sender_bounds_df = ranges_df.groupBy("sender").agg(
        F.min("reach_from").alias("earliest"), F.max("reach_to").alias("latest")
    )
    join_conditions = [
        col("account_number") == col("sender"),
        col("session_end") >= col("earliest"),
        col("session_start") <= col("latest"),
    ]
    pruned_df = sessions_df.filter(
        may_overlap(ranges_df, "session_start", "session_end")
    )
    return pruned_df.join(
        broadcast_if_small(sender_bounds_df), join_conditions, "left_semi"
    )


def _diff_sessions(existing_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn ``existing_df`` into ``merged_df``."""
    previous_df = existing_df.withColumnRenamed("n_messages", "n_before")
    return (
        merged_df.join(previous_df, list(ACCOUNT_SESSIONS.keys), "full")
        .filter(~col("n_messages").eqNullSafe(col("n_before")))
        .withColumn(DELETED, isnull("n_messages"))
    )
