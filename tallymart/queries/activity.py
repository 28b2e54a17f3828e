"""Reports on account and operation activity in a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import accounts, operations, payment_patterns
from tallymart.plans.derived_tables import write_status_history
from tallymart.queries.rehearsal import create_empty_warehouse
from tallymart.sources.dataset import Dataset


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten senders by turnover for each mart row."""
    return accounts.largest_senders(Dataset(spark, data_dir).transactions)


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active senders, along with new senders."""
    return accounts.rolling_activity(Dataset(spark, data_dir).transactions)


def account_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the senders in each cohort that are still active in each subsequent week."""
    return accounts.retention_cohorts(Dataset(spark, data_dir).transactions)


def account_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily net flow per account and currency."""
    return accounts.daily_net_flow(Dataset(spark, data_dir).transactions)


def operation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each operation's status history, with a validity interval per status."""
    return write_status_history(
        create_empty_warehouse(spark), Dataset(spark, data_dir).transactions
    ).read()


def operation_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count done, blocked and open operations by start date, with time to completion."""
    return operations.completion_funnel(Dataset(spark, data_dir).transactions)


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments completed again within a minute under a different operation id."""
    return payment_patterns.find_duplicate_payments(
        Dataset(spark, data_dir).transactions
    )


def round_trip_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's turnover is money sent back within 24 hours."""
    return payment_patterns.returned_turnover(Dataset(spark, data_dir).transactions)


def reversal_adjusted_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily turnover before and after excluding operations that were later reversed."""
    return operations.net_of_reversals(Dataset(spark, data_dir).transactions)


def conflicting_operation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations whose status reports have conflicting accounts, currencies or amounts."""
    return operations.find_conflicting_reports(Dataset(spark, data_dir).transactions)
