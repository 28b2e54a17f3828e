"""Predicates and filters that identify real, completed payments among staging rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

SENDER = "account_number_from"
RECEIVER = "account_number_to"

DONE = "done"
BLOCKED = "blocked"
REVERSED = "reversed"


def has_real_accounts() -> Column:
    """Check that both account numbers are positive, excluding test accounts (0 and below) and nulls."""
    return (col(SENDER) > 0) & (col(RECEIVER) > 0)


def is_done() -> Column:
    return col("status") == DONE


def is_payment() -> Column:
    return has_real_accounts() & is_done()


def exclude_test_accounts(transactions: DataFrame) -> DataFrame:
    """Keep transactions between two real accounts."""
    return transactions.filter(has_real_accounts())


def completed_transactions(transactions: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly ``done``."""
    return transactions.filter(is_done())


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Keep completed transactions between real accounts, including duplicates."""
    return transactions.filter(is_payment())


def filter_dated_payments(transactions: DataFrame) -> DataFrame:
    """Keep payments with a non-null business day. These are the input to the mart."""
    return filter_payments(transactions).filter(isnotnull("date_update"))


def filter_has_operation_id(transactions: DataFrame) -> DataFrame:
    """Keep rows whose ``operation_id`` is neither null nor empty."""
    return transactions.filter(col("operation_id") != "")


def filter_has_timestamp(transactions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``transaction_dt``."""
    return transactions.filter(isnotnull("transaction_dt"))
