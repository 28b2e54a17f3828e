"""Turnover analysis: period rollups, dimension cubes, trends and exchange rate effects."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    rank,
    struct,
    trunc,
    unix_date,
    when,
)

from tallymart.functions.money import (
    MONEY_TOTAL_TYPE,
    to_exact_decimal,
    transactions_per_account,
    round_to_type,
    sum_or_zero,
)
from tallymart.functions.times import Day, date_literal, day_of
from tallymart.operators.frames import union_all
from tallymart.operators.metrics import (
    DAY_AND_CURRENCY,
    converted_amount,
    counted_transactions,
    daily_rate_sums,
)
from tallymart.operators.payments import SENDER, filter_dated_payments
from tallymart.operators.rates import (
    closing_rates,
    filter_target_rates,
    get_valid_quotes,
)
from tallymart.schemas import REPORTING_CURRENCY

CUBE_BITS = {"date_update": 4, "country": 2, "transaction_type": 1}


def explode_periods(date_col: str, *grains: str) -> Column:
    """Explode ``date_col`` into one (``grain``, ``period_start``) row for each of ``grains``."""
    starts = {
        "day": col(date_col),
        "week": trunc(date_col, "week"),
        "month": trunc(date_col, "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), starts[grain].alias("period_start"))
        for grain in grains
    )
    return inline(array(*periods))


def _converted_totals(
    payments: DataFrame, rates: DataFrame, target: int, keys: list[str]
) -> DataFrame:
    """Compute unrounded ``turnover`` and ``n_counted`` by the mart's rules. ``keys`` must include day and currency."""
    return (
        payments.groupBy(*keys)
        .agg(
            F.sum(to_exact_decimal("amount")).alias("amount_sum"),
            count("operation_id").alias("n_ids"),
        )
        .join(
            daily_rate_sums(filter_target_rates(rates, target)),
            DAY_AND_CURRENCY,
            "left",
        )
        .select(
            *keys,
            converted_amount().alias("turnover"),
            counted_transactions().alias("n_counted")
        )
    )


def _roll_up(
    transactions: DataFrame,
    rates: DataFrame,
    target: int,
    keys: list[str],
    expand_groups: Callable[..., DataFrame],
) -> DataFrame:
    """Aggregate the mart's measures over overlapping groups. ``expand_groups`` copies a row into each of its groups.

    Totals are additive, but distinct sender counts are not. Rows are first deduplicated on ``keys`` and sender,
    then repartitioned by sender, so that the expanded rows are created and counted without being shuffled.
    """
    payments = filter_dated_payments(transactions)
    totals = _converted_totals(
        payments, rates, target, list(dict.fromkeys([*DAY_AND_CURRENCY, *keys]))
    )
    senders = expand_groups(
        payments.select(*keys, SENDER).distinct().repartition(SENDER), SENDER
    ).distinct()
    group_cols = senders.drop(SENDER).columns
    return (
        union_all(
            [
                expand_groups(totals, "turnover", "n_counted"),
                senders.groupBy(*group_cols).count(),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            round_to_type(F.sum("turnover")).alias("amount_total"),
            F.sum("n_counted").alias("cnt_transactions"),
            transactions_per_account(F.sum("n_counted"), F.sum("count")).alias(
                "avg_transactions_per_account"
            ),
            F.sum("count").alias("cnt_accounts_make_transactions"),
        )
    )


def metrics_per_period(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute the mart's measures by week, month and all time, counting distinct senders for each period."""

    def expand_periods(df: DataFrame, *measures: str) -> DataFrame:
        currency = col("currency_code").alias("currency_from")
        return df.select(
            explode_periods("date_update", "week", "month", "all"), currency, *measures
        )

    return _roll_up(transactions, rates, target, DAY_AND_CURRENCY, expand_periods)


def metrics_cube(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute the mart's measures for every grouping set of day, country and transaction type.

    The ``rolled_up`` bitmask distinguishes subtotals from null values: 4, 2 and 1 mark the respective
    columns as rolled up.
    """
    dimensions = (
        when(col("rolled_up").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in CUBE_BITS.items()
    )
    columns = ["rolled_up", *dimensions]

    def expand_grouping_sets(df: DataFrame, *measures: str) -> DataFrame:
        return df.withColumn("rolled_up", explode(lit(list(range(8))))).select(
            *columns, *measures
        )

    return _roll_up(
        transactions, rates, target, list(CUBE_BITS), expand_grouping_sets
    ).drop("avg_transactions_per_account")


def turnover_trends(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Return daily turnover per currency with its change, rolling 7-day total, month-to-date total and daily rank.

    Window frames range over calendar days, so a day without payments counts as 0 instead of being skipped.
    """
    daily = _converted_totals(
        filter_dated_payments(transactions), rates, target, DAY_AND_CURRENCY
    ).select(
        "date_update",
        col("currency_code").alias("currency_from"),
        round_to_type(coalesce("turnover", lit(0))).alias("amount_total"),
    )
    total = F.sum("amount_total")
    currency_window = Window.partitionBy("currency_from").orderBy(
        unix_date("date_update")
    )
    month_window = Window.partitionBy(
        "currency_from", trunc("date_update", "month")
    ).orderBy("date_update")
    previous_day_total = coalesce(
        total.over(currency_window.rangeBetween(-1, -1)), lit(0)
    )
    return daily.withColumns(
        {
            "day_change": (col("amount_total") - previous_day_total).cast(
                MONEY_TOTAL_TYPE
            ),
            "total_7d": total.over(currency_window.rangeBetween(-6, 0)),
            "month_to_date": total.over(month_window),
            "day_rank": rank().over(
                Window.partitionBy("date_update").orderBy(desc("amount_total"))
            ),
        }
    )


def turnover_at_constant_rates(
    transactions: DataFrame,
    rates: DataFrame,
    base_day: Day,
    target: int = REPORTING_CURRENCY,
) -> DataFrame:
    """Return daily turnover at each day's rate and at the ``base_day`` rate; ``rate_effect`` is the difference.

    A day's rate is the latest close on or before it. Totals and closing rates, at most one of each per
    currency and day, are unioned and the rate is forward-filled in date order.
    """
    totals = (
        filter_dated_payments(transactions)
        .groupBy(*DAY_AND_CURRENCY)
        .agg(sum_or_zero("amount").alias("amount_own"))
    )
    currency_window = Window.partitionBy("currency_code").orderBy("date_update")
    base_rates = (
        get_valid_quotes(filter_target_rates(rates, target))
        .filter(day_of("quoted_at") <= date_literal(base_day))
        .groupBy("currency_code")
        .agg(max_by("rate", "quoted_at").alias("base_rate"))
    )

    def convert_amount(rate_col: str) -> Column:
        return round_to_type(
            col("amount_own")
            * when(col("currency_code") == target, 1).otherwise(col(rate_col))
        )

    return (
        union_all([totals, closing_rates(rates, target)])
        .withColumn("rate", last("rate", ignorenulls=True).over(currency_window))
        .filter(isnotnull("amount_own"))
        .join(base_rates, "currency_code", "left")
        .select(
            "date_update",
            col("currency_code").alias("currency_from"),
            "amount_own",
            convert_amount("rate").alias("amount_current"),
            convert_amount("base_rate").alias("amount_constant"),
        )
        .withColumn(
            "rate_effect",
            (col("amount_current") - col("amount_constant")).cast(MONEY_TOTAL_TYPE),
        )
    )
