"""The mart and its variants, computed from a dataset's staging tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import metrics, turnover
from tallymart.operators.rates import convert_payments
from tallymart.queries.rehearsal import FIRST_RUN_DATE
from tallymart.sources.dataset import Dataset


def _read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.transactions, dataset.rates


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart for every business date without writing it."""
    return metrics.global_metrics(*_read_staging(spark, data_dir))


def convert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's detail rows: each payment with its rate and converted amount."""
    return convert_payments(*_read_staging(spark, data_dir))


def global_metrics_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart in every reporting currency."""
    return metrics.metrics_in_all_targets(*_read_staging(spark, data_dir))


def global_metrics_asof_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover using the rate as of each payment's timestamp."""
    return metrics.metrics_at_asof_rates(*_read_staging(spark, data_dir))


def global_metrics_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart after deduplicating to one row per operation and one rate per day."""
    return metrics.deduplicated_metrics(*_read_staging(spark, data_dir))


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's metrics per week, per month and over the full history."""
    return turnover.metrics_per_period(*_read_staging(spark, data_dir))


def turnover_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover per currency with its change, rolling seven-day total, month-to-date total and rank."""
    return turnover.turnover_trends(*_read_staging(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover and sender counts by day, country and transaction type, with all subtotals."""
    return turnover.metrics_cube(*_read_staging(spark, data_dir))


def constant_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover at current rates and at constant 1 October rates, and the resulting FX impact."""
    return turnover.turnover_at_constant_rates(
        *_read_staging(spark, data_dir), base_day=FIRST_RUN_DATE
    )
