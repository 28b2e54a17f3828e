"""The daily ``global_metrics`` mart, and variants that handle rates or duplicates differently.

The mart pairs each payment with *every* quote of its day. All payments of a day and currency match the
same quotes, so the sum over the pairs is exactly (sum of amounts) x (sum of rates). Payments are
therefore pre-aggregated and rates are joined to the small result, which avoids joining the large table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from tallymart.functions.money import (
    to_exact_decimal,
    transactions_per_account,
    rate_or_one,
    round_to_type,
)
from tallymart.functions.times import day_of
from tallymart.operators.asof import join_rate_asof
from tallymart.operators.frames import first_per_group
from tallymart.operators.payments import (
    SENDER,
    filter_dated_payments,
    filter_has_operation_id,
)
from tallymart.operators.rates import (
    closing_rates,
    filter_target_rates,
    get_valid_quotes,
)
from tallymart.schemas import MART_COLUMNS, REPORTING_CURRENCY

DAY_AND_CURRENCY = ["date_update", "currency_code"]


def daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate unconverted ``amount_sum``, ``n_ids`` (rows with an id) and ``n_senders`` per day and currency.

    Spark counts distinct senders in two stages. The first is also keyed by sender and combined on the map
    side, so neither a high-volume day nor a high-volume sender causes task skew.
    """
    return payments.groupBy(*DAY_AND_CURRENCY).agg(
        F.sum(to_exact_decimal("amount")).alias("amount_sum"),
        count("operation_id").alias("n_ids"),
        count_distinct(SENDER).alias("n_senders"),
    )


def daily_rate_sums(rates: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``n_quotes`` and ``rate_sum`` per day, currency and ``keys``. Null rates default to 1."""
    return rates.groupBy(
        day_of("date_update").alias("date_update"), "currency_code", *keys
    ).agg(
        F.sum(rate_or_one("currency_with_div")).alias("rate_sum"),
        count("*").alias("n_quotes"),
    )


def converted_amount() -> Column:
    """Return the unrounded turnover for totals joined with their rate sums."""
    return col("amount_sum") * rate_or_one("rate_sum")


def counted_transactions() -> Column:
    """Count rows with an id once per quote, or once if there is none, for totals joined with their rate sums."""
    return col("n_ids") * greatest("n_quotes", lit(1))


def build_mart_rows(totals: DataFrame, *leading_columns: Column) -> DataFrame:
    """Build the mart columns from ``daily_totals`` joined with ``daily_rate_sums``."""
    return totals.select(
        *leading_columns,
        "date_update",
        col("currency_code").alias("currency_from"),
        round_to_type(converted_amount(), MART_COLUMNS["amount_total"]).alias(
            "amount_total"
        ),
        counted_transactions().alias("cnt_transactions"),
        transactions_per_account(counted_transactions(), col("n_senders")).alias(
            "avg_transactions_per_account"
        ),
        col("n_senders").alias("cnt_accounts_make_transactions"),
    )


def global_metrics(
    transactions: DataFrame, rates: DataFrame, target_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute turnover in ``target_currency`` and transaction and sender counts per business day and source currency.

    Amounts keep their sign and duplicate rows are counted. A day without a quote converts at 1, with no
    fallback to an earlier or inverse rate.
    """
    totals = daily_totals(filter_dated_payments(transactions))
    return build_mart_rows(
        totals.join(
            daily_rate_sums(filter_target_rates(rates, target_currency)),
            DAY_AND_CURRENCY,
            "left",
        )
    )


def metrics_in_all_targets(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the mart in the reporting currency and every target currency in ``rates``, in one pass over payments."""
    target_currencies = rates.agg(collect_set("currency_code_with")).scalar()
    totals = (
        daily_totals(filter_dated_payments(transactions))
        .withColumn(
            "targets", array_union(target_currencies, array(lit(REPORTING_CURRENCY)))
        )
        .withColumn("currency_code_with", explode("targets"))
    )
    rate_sums = daily_rate_sums(rates, "currency_code_with")
    joined = totals.join(rate_sums, [*DAY_AND_CURRENCY, "currency_code_with"], "left")
    return build_mart_rows(joined, col("currency_code_with").alias("currency_to"))


def metrics_at_asof_rates(
    transactions: DataFrame, rates: DataFrame, target_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute daily turnover using the latest rate as of each payment, regardless of the quote's age.

    The join does not fan out and there is no default rate: payments without one count in ``n_unconverted``.
    """
    quotes = get_valid_quotes(filter_target_rates(rates, target_currency))
    rate = when(col("currency_code") == target_currency, lit(1)).otherwise(col("rate"))
    totals_by_rate = (
        join_rate_asof(filter_dated_payments(transactions), quotes, "transaction_dt")
        .groupBy(*DAY_AND_CURRENCY, rate.alias("rate"))
        .agg(
            F.sum(to_exact_decimal("amount")).alias("amount_sum"), count("*").alias("n")
        )
    )
    return totals_by_rate.groupBy(
        "date_update", col("currency_code").alias("currency_from")
    ).agg(
        round_to_type(F.sum(col("amount_sum") * col("rate"))).alias("amount_total"),
        F.sum("n").alias("n_rows"),
        F.sum(when(isnull("rate"), col("n")).otherwise(0)).alias("n_unconverted"),
    )


def deduplicated_metrics(
    transactions: DataFrame, rates: DataFrame, target_currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Build the mart from only the first completion of each operation, using one closing rate per day."""
    sort_columns = ["transaction_dt", "date_update", "currency_code", "amount", SENDER]
    deduplicated = first_per_group(
        filter_has_operation_id(filter_dated_payments(transactions)),
        ["operation_id"],
        map(asc_nulls_last, sort_columns),
    )
    daily_rates = closing_rates(rates, target_currency).select(
        *DAY_AND_CURRENCY, col("rate").alias("rate_sum"), lit(1).alias("n_quotes")
    )
    return build_mart_rows(
        daily_totals(deduplicated).join(daily_rates, DAY_AND_CURRENCY, "left")
    )
