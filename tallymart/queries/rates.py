"""Reports on a dataset's exchange rates."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import rate_audit
from tallymart.plans.derived_tables import write_rate_calendar
from tallymart.queries.rehearsal import create_empty_warehouse
from tallymart.sources.dataset import Dataset


def rate_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which mart rows depend on a missing, null, non-positive or duplicate rate, and the amount affected."""
    dataset = Dataset(spark, data_dir)
    return rate_audit.rate_coverage(dataset.transactions, dataset.rates)


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the forward-filled rate calendar, with one rate per currency pair and day."""
    return write_rate_calendar(
        create_empty_warehouse(spark), Dataset(spark, data_dir).rates
    ).read()


def rate_triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangular currency conversions that gain or lose more than 1%."""
    return rate_audit.inconsistent_triangles(Dataset(spark, data_dir).rates)


def cross_rate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest conversion path from each currency to the reporting currency, per day."""
    return rate_audit.cross_rates(Dataset(spark, data_dir).rates)


def rate_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that deviate by more than 20% from their currency pair's recent closing rates."""
    return rate_audit.rate_spikes(Dataset(spark, data_dir).rates)
