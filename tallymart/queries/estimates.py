"""Approximate aggregations and ML queries over a dataset. Results are estimates; error bounds are noted where they apply."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.times import date_literal, day_of
from tallymart.models import anomalies, blocking, forecast, segments
from tallymart.operators import sketches
from tallymart.plans.derived_tables import write_sender_sketches
from tallymart.queries.rehearsal import create_empty_warehouse
from tallymart.runtime import materialize, new_scratch_path
from tallymart.sources.dataset import Dataset

FIRST_SCORED_DAY = "2022-10-24"
FIRST_FORECAST_DAY = "2022-10-31"


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per period and currency from stored daily sketches, to within 5%."""
    sketch_table = write_sender_sketches(
        create_empty_warehouse(spark), Dataset(spark, data_dir).transactions
    )
    return sketches.estimate_active_accounts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per currency and type, with at most 0.5% rank error."""
    return sketches.amount_quantiles(Dataset(spark, data_dir).transactions)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that appear in at least 0.5% of all rows as sender or as receiver."""
    return sketches.heavy_accounts(Dataset(spark, data_dir).transactions)


def blocked_operation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a blocked-operation classifier on operations before 24 October, then score the rest."""
    operations = materialize(
        blocking.get_labeled_operations(Dataset(spark, data_dir).transactions)
    )
    is_training = day_of("decided_at") < date_literal(FIRST_SCORED_DAY)
    model_path = new_scratch_path(spark, "blocking-model")
    blocking.train(operations.filter(is_training), model_path)
    return blocking.score(operations.filter(~is_training), model_path).select(
        "operation_id", "is_blocked", "score"
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual payment volume per currency for the week starting 31 October."""
    return forecast.forecast_week(
        Dataset(spark, data_dir).transactions, FIRST_FORECAST_DAY
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sender to one of four segments, and return the segment with its behavioral features."""
    return segments.segment_senders(Dataset(spark, data_dir).transactions)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment by how anomalous its amount, hour and receiver are for its sender."""
    return anomalies.score_payments(Dataset(spark, data_dir).transactions)
