"""Streaming jobs that incrementally update turnover metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.money import (
    MONEY_TOTAL_TYPE,
    to_exact_decimal,
    rate_or_one,
    round_to_type,
)
from tallymart.functions.times import day_of, is_in_days
from tallymart.operators.frames import join_null_safe
from tallymart.operators.messages import (
    parse_payment_messages,
    parse_payments_and_quotes,
)
from tallymart.operators.metrics import DAY_AND_CURRENCY, build_mart_rows
from tallymart.operators.payments import SENDER, filter_has_timestamp
from tallymart.operators.rates import closing_rates
from tallymart.runtime import materialize
from tallymart.schemas import RATES, REPORTING_CURRENCY, TIME, TRANSACTIONS
from tallymart.sources.tables import TableSpec
from tallymart.sources.topic import MessageSource
from tallymart.sources.upserts import UpsertSpec
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import (
    Batch,
    StreamSettings,
    is_new_key,
    run_stream,
    with_batch_time,
)

RUNNING_TOTALS = UpsertSpec(
    TableSpec(
        "global_metrics_totals",
        {
            "date_update": "date",
            "currency_code": "int",
            "n_rows": "bigint",
            "amount_sum": "decimal(29,0)",
            "n_ids": "bigint",
            "n_quotes": "bigint",
            "rate_sum": "decimal(28,6)",
            "n_senders": "bigint",
        },
    ),
    keys=tuple(DAY_AND_CURRENCY),
)
HOURLY_TURNOVER = UpsertSpec(
    TableSpec(
        "hourly_turnover",
        {
            "hour_start": TIME,
            "currency_from": "int",
            "cnt_transactions": "bigint",
            "amount_total": MONEY_TOTAL_TYPE,
        },
    ),
    keys=("hour_start", "currency_from"),
)

_SUM_COLUMNS = ("n_rows", "amount_sum", "n_ids", "n_quotes", "rate_sum")


def stream_global_metrics(
    warehouse: Warehouse,
    source: MessageSource,
    settings: StreamSettings,
    target: int = REPORTING_CURRENCY,
) -> StreamingQuery:
    """Maintain the mart incrementally, restating a day whenever a late payment or rate arrives for it.

    The state holds unconverted totals, rate sums and distinct senders per day and currency. Batch cost
    therefore scales with batch size, and earlier payments are never reread.
    """
    totals_table = warehouse.upsert_table(RUNNING_TOTALS)
    mart = warehouse.mart

    def write_batch(batch: Batch) -> None:
        changes_df = materialize(_changes_per_day_and_currency(batch.rows))
        affected_days = mart.count_by_day(changes_df)
        if not affected_days:
            return
        previous_counts_df = totals_table.read(before=batch.number).select(
            *DAY_AND_CURRENCY, "n_senders"
        )
        n_senders = coalesce("n_senders", lit(0)) + col("n_new_senders")
        updated_df = join_null_safe(
            changes_df, previous_counts_df, DAY_AND_CURRENCY, "left"
        )
        batch.upsert(totals_table, updated_df.withColumn("n_senders", n_senders))
        restated_df = totals_table.read().filter(
            is_in_days(col("date_update"), affected_days) & (col("n_rows") > 0)
        )
        mart.replace_days(materialize(build_mart_rows(restated_df)), affected_days)

    state_df = _running_state(
        parse_payments_and_quotes(source.read_messages(warehouse.spark), target)
    )
    return run_stream(state_df, write_batch, settings, "update")


def _running_state(records_df: DataFrame) -> DataFrame:
    """Aggregate each day and currency into a totals row (null ``sender``) and one row per distinct sender."""
    is_quote = col("object_type") == RATES.object_type
    event_date = when(is_quote, day_of(RATES.time_field)).otherwise(
        day_of(TRANSACTIONS.time_field)
    )
    null_sender = lit(None).cast("bigint")
    is_payment_totals_row = ~is_quote & isnull("sender")
    return (
        with_batch_time(records_df)
        .withColumn("date_update", event_date)
        .filter(isnotnull("date_update"))
        .withColumn(
            "sender",
            explode(
                when(is_quote, array(null_sender)).otherwise(array(null_sender, SENDER))
            ),
        )
        .groupBy(*DAY_AND_CURRENCY, "sender")
        .agg(
            is_new_key().alias("is_new"),
            count_if(is_payment_totals_row).alias("n_rows"),
            F.sum(when(is_payment_totals_row, to_exact_decimal("amount"))).alias(
                "amount_sum"
            ),
            count(when(is_payment_totals_row, col("operation_id"))).alias("n_ids"),
            count_if(is_quote).alias("n_quotes"),
            F.sum(when(is_quote, rate_or_one("currency_with_div"))).alias("rate_sum"),
        )
    )


def _changes_per_day_and_currency(updated_groups_df: DataFrame) -> DataFrame:
    is_totals_row = isnull("sender")
    return updated_groups_df.groupBy(*DAY_AND_CURRENCY).agg(
        *(F.max(when(is_totals_row, col(name))).alias(name) for name in _SUM_COLUMNS),
        count_if(~is_totals_row & col("is_new")).alias("n_new_senders"),
    )


def stream_hourly_turnover(
    warehouse: Warehouse,
    source: MessageSource,
    settings: StreamSettings,
    target: int = REPORTING_CURRENCY,
    rates: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_turnover`` per hour and currency, converted at the daily closing rate (1 if missing).

    ``rates`` defaults to the warehouse's staging rates. The state holds unconverted sums, so each update
    reconverts the hour's entire total at the rate available at that time.
    """
    table = warehouse.upsert_table(HOURLY_TURNOVER)
    hourly_totals_df = (
        filter_has_timestamp(
            parse_payment_messages(source.read_messages(warehouse.spark))
        )
        .groupBy(window("transaction_dt", "1 hour"), *DAY_AND_CURRENCY)
        .agg(
            count("*").alias("cnt_transactions"),
            F.sum(to_exact_decimal("amount")).alias("amount_sum"),
        )
    )

    def write_batch(batch: Batch) -> None:
        daily_rates_df = closing_rates(
            warehouse.read_staging(RATES) if rates is None else rates, target
        )
        converted_df = (
            materialize(batch.rows)
            .join(daily_rates_df, DAY_AND_CURRENCY, "left")
            .select(
                col("window.start").alias("hour_start"),
                col("currency_code").alias("currency_from"),
                "cnt_transactions",
                round_to_type(col("amount_sum") * rate_or_one("rate")).alias(
                    "amount_total"
                ),
            )
        )
        batch.upsert(table, converted_df)

    return run_stream(hourly_totals_df, write_batch, settings, "update")
