"""Exact arithmetic on monetary amounts. Values stay decimal and are rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)

from tallymart.schemas import RATE_TYPE

INTEGER_TOTAL_TYPE = "decimal(38,0)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def to_exact_decimal(amount: Column | str) -> Column:
    """Cast a 64-bit amount to decimal so that sums and absolute values cannot overflow."""
    return (col(amount) if isinstance(amount, str) else amount).cast("decimal(19,0)")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts without currency conversion, treating null as 0."""
    return coalesce(F.sum(to_exact_decimal(amount)), lit(0)).cast(INTEGER_TOTAL_TYPE)


def rate_or_one(rate: Column | str) -> Column:
    """Default a missing exchange rate to 1, following the mart's rule of leaving the amount unconverted."""
    return coalesce(rate, lit(1).cast(RATE_TYPE))


def round_to_type(value: Column, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Round to ``data_type``. Overflow fails the job regardless of ANSI mode."""
    error_message = concat(value.cast("string"), lit(f" is too large for {data_type}"))
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )


def transactions_per_account(n_transactions: Column, n_accounts: Column) -> Column:
    """Return transactions per account to four decimal places, or null if there are no accounts."""
    return try_divide(to_exact_decimal(n_transactions), n_accounts).cast(
        "decimal(18,4)"
    )
