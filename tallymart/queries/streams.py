"""Queries that run each streaming job until it has consumed a dataset's topic or files."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.frames import union_with_label
from tallymart.queries.rehearsal import (
    both_staging_tables,
    create_empty_warehouse,
    replay_topic,
    drain_stream_settings,
)
from tallymart.runtime import new_scratch_path
from tallymart.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallymart.sources.csv_files import restore_csv_files
from tallymart.sources.dataset import Dataset
from tallymart.sources.warehouse import DEAD_LETTERS
from tallymart.streaming import ingest, monitors, rates, sessions, turnover


def stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into both raw tables and return the stored messages verbatim."""
    raw_layer = replay_topic(spark, data_dir, ingest.stream_to_raw).read_raw_layer()
    return union_with_label(
        "target_table",
        {
            kind.name: df.select("object_type", "raw_json")
            for kind, df in raw_layer.items()
        },
    )


def stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic directly into staging and return both staging tables."""
    return both_staging_tables(replay_topic(spark, data_dir, ingest.stream_to_staging))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message rejected by the direct load, with its partition, offset and rejection reason."""
    return (
        replay_topic(spark, data_dir, ingest.stream_dead_letters)
        .table(DEAD_LETTERS)
        .read()
    )


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated transactions into staging and return them."""
    return replay_topic(
        spark, data_dir, ingest.stream_distinct_transactions
    ).read_staging(TRANSACTIONS)


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transaction CSV files from a landing directory and return the loaded transactions."""
    warehouse = create_empty_warehouse(spark)
    landing_dir = new_scratch_path(spark, "export")
    restore_csv_files(
        Dataset(spark, data_dir).transaction_lines, TRANSACTIONS, landing_dir
    )
    ingest.stream_csv_arrivals(
        warehouse, landing_dir, drain_stream_settings(spark)
    ).awaitTermination()
    return (
        warehouse.staging(TRANSACTIONS)
        .read_stored()
        .select("file_no", *TRANSACTION_COLUMNS)
    )


def stream_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after the streaming job has consumed the topic."""
    return replay_topic(spark, data_dir, turnover.stream_global_metrics).mart.read()


def stream_hourly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and turnover per hour and currency, using the dataset's stored rates."""
    warehouse = replay_topic(
        spark,
        data_dir,
        turnover.stream_hourly_turnover,
        rates=Dataset(spark, data_dir).rates,
    )
    return warehouse.upsert_table(turnover.HOURLY_TURNOVER).read()


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages per type in ten-second windows."""
    return (
        replay_topic(spark, data_dir, monitors.stream_message_counts)
        .upsert_table(monitors.MESSAGE_COUNTS)
        .read()
    )


def stream_overdue_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that did not finish within an hour."""
    return monitors.overdue_operations(
        replay_topic(spark, data_dir, monitors.stream_operation_progress)
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with five or more distinct operations within ten minutes."""
    return (
        replay_topic(spark, data_dir, monitors.stream_velocity_alerts)
        .upsert_table(monitors.VELOCITY_ALERTS)
        .read()
    )


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's payments. A gap of more than 30 minutes starts a new session."""
    warehouse = replay_topic(spark, data_dir, sessions.stream_account_sessions)
    return warehouse.upsert_table(sessions.ACCOUNT_SESSIONS).read()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each currency pair."""
    return (
        replay_topic(spark, data_dir, rates.stream_latest_rates)
        .upsert_table(rates.LATEST_RATES)
        .read()
    )


def stream_rate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment message with the applicable streamed quote and the converted amount."""
    warehouse = replay_topic(spark, data_dir, rates.stream_rate_enrichment)
    return (
        warehouse.upsert_table(rates.ENRICHED_PAYMENTS)
        .read()
        .drop("transaction_dt", "date_update")
    )
