"""Account metrics over time: top senders, activity, retention and daily statements.

Payments are first aggregated to one row per account and day or week. This bounds each account's window
partition by the number of periods, however skewed the payment counts are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from tallymart.functions.money import INTEGER_TOTAL_TYPE, to_exact_decimal, sum_or_zero
from tallymart.operators.frames import top_n_per_group
from tallymart.operators.metrics import DAY_AND_CURRENCY
from tallymart.operators.payments import RECEIVER, SENDER, filter_dated_payments

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def largest_senders(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top senders by gross (absolute) turnover per day and currency, with their share of the total.

    Grouping sets produce the group total as an extra row, which ranks first and supplies the denominator.
    Both levels therefore need one scan, and only each task's top rows are shuffled again.
    """
    is_total = isnull(SENDER)
    amounts = (
        filter_dated_payments(transactions)
        .groupingSets(
            [[*DAY_AND_CURRENCY, SENDER], DAY_AND_CURRENCY], *DAY_AND_CURRENCY, SENDER
        )
        .agg(
            sum_or_zero(F.abs(to_exact_decimal("amount"))).alias("gross_amount"),
            count("*").alias("n_rows"),
        )
    )
    order = [desc("gross_amount"), asc_nulls_first(SENDER)]
    total = F.max("gross_amount").over(Window.partitionBy(*DAY_AND_CURRENCY))
    return (
        top_n_per_group(amounts, DAY_AND_CURRENCY, order, limit + 1, "position")
        .withColumn(
            "gross_share",
            try_divide(col("gross_amount").cast("double"), total.cast("double")),
        )
        .filter(~is_total)
        .select(
            *DAY_AND_CURRENCY,
            (col("position") - 1).alias("sender_rank"),
            col(SENDER).alias("account_number"),
            "gross_amount",
            "n_rows",
            "gross_share",
        )
    )


def rolling_activity(
    transactions: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """For each active day, count new senders and the exact distinct senders in each trailing window.

    Each account's activity is forward-filled until its next active day. An account thus appears once per
    date, through its latest activity, which turns distinct counts into plain sums.
    """
    max_window_days = max(window_days)
    sender_window = Window.partitionBy(SENDER).orderBy("date_update")
    days_covered = least(
        datediff(lead("date_update").over(sender_window), "date_update"),
        lit(max_window_days),
    )
    age = col("age")
    n_accounts = col("n_accounts")
    return (
        filter_dated_payments(transactions)
        .select(SENDER, "date_update")
        .distinct()
        .withColumns(
            {
                "days_covered": days_covered,
                "is_first": row_number().over(sender_window) == 1,
            }
        )
        .groupBy("date_update", "days_covered")
        .agg(count("*").alias("n_accounts"), count_if("is_first").alias("n_first"))
        .withColumn("age", explode(sequence(lit(0), col("days_covered") - 1)))
        .groupBy(date_add("date_update", age).alias("date_update"))
        .agg(
            *(
                F.sum(when(age < n_days, n_accounts)).alias(f"active_{n_days}d")
                for n_days in window_days
            ),
            F.sum(when(age == 0, col("n_first"))).alias("n_new"),
        )
        .filter(isnotnull("n_new"))
    )


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by first active week."""
    cohort_week = F.min("week").over(Window.partitionBy(SENDER))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        filter_dated_payments(transactions)
        .select(SENDER, trunc("date_update", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def daily_net_flow(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow and running balance per account, currency and day."""

    def build_leg(account_column: str, is_incoming: bool) -> Column:
        return struct(
            col(account_column).alias("account_number"),
            lit(is_incoming).alias("is_incoming"),
        )

    running_window = Window.partitionBy("account_number", "currency_code").orderBy(
        "date_update"
    )
    return (
        filter_dated_payments(transactions)
        .select(
            *DAY_AND_CURRENCY,
            "amount",
            inline(array(build_leg(SENDER, False), build_leg(RECEIVER, True))),
        )
        .groupBy("account_number", "currency_code", "date_update")
        .agg(
            sum_or_zero(when(col("is_incoming"), col("amount"))).alias("amount_in"),
            sum_or_zero(when(~col("is_incoming"), col("amount"))).alias("amount_out"),
        )
        .withColumn(
            "running_net",
            F.sum(col("amount_in") - col("amount_out"))
            .over(running_window)
            .cast(INTEGER_TOTAL_TYPE),
        )
    )
