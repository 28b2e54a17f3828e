"""Streaming jobs that consume exchange rate quotes directly from the topic."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, least, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.money import to_exact_decimal, rate_or_one
from tallymart.functions.times import SECONDS_PER_DAY, Days, interval_seconds
from tallymart.operators.asof import join_rate_asof
from tallymart.operators.frames import union_with_label
from tallymart.operators.messages import (
    POSITION_COLUMNS,
    parse_valid_messages,
    parse_payments_and_quotes,
    filter_by_type,
)
from tallymart.operators.rates import PAIR, get_valid_quotes
from tallymart.operators.records import conform_staging
from tallymart.runtime import cached
from tallymart.schemas import RATE_TYPE, RATES, REPORTING_CURRENCY, TIME, TRANSACTIONS
from tallymart.sources.tables import LOAD_ID, TableSpec
from tallymart.sources.topic import MessageSource
from tallymart.sources.upserts import UpsertSpec
from tallymart.sources.warehouse import STAGING, Warehouse
from tallymart.streaming.reach import may_overlap
from tallymart.streaming.runner import Batch, StreamSettings, run_stream, upsert_stream

LATEST_RATES = UpsertSpec(
    TableSpec(
        "latest_rates",
        {
            "currency_code": "int",
            "currency_code_with": "int",
            "quoted_at": TIME,
            "currency_with_div": RATE_TYPE,
        },
    ),
    keys=tuple(PAIR),
)
RECEIVED_QUOTES = replace(STAGING[RATES], name="enrichment_quotes")
ENRICHED_PAYMENTS = UpsertSpec(
    TableSpec(
        "enriched_payments",
        {
            "partition_no": "bigint",
            "offset_no": "bigint",
            "operation_id": "string",
            "currency_code": "int",
            "amount": "bigint",
            "quoted_at": TIME,
            "rate": RATE_TYPE,
            "amount_converted": "decimal(38,6)",
            "transaction_dt": TIME,
            "date_update": "date",
        },
        day_column="date_update",
        sort_keys=("currency_code", "transaction_dt"),
    ),
    keys=POSITION_COLUMNS,
)

_PAYMENT_COLUMNS = (
    *POSITION_COLUMNS,
    "operation_id",
    "currency_code",
    "amount",
    "transaction_dt",
    "date_update",
)


def stream_latest_rates(
    warehouse: Warehouse, source: MessageSource, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``latest_rates`` with the latest quote per currency pair, breaking ties by latest arrival."""
    quotes_df = parse_valid_messages(
        source.read_messages(warehouse.spark), RATES, "received_at", *POSITION_COLUMNS
    )
    ranking_struct = struct(
        col("date_update").alias("quoted_at"),
        "received_at",
        *POSITION_COLUMNS,
        "currency_with_div"
    )
    latest_df = (
        quotes_df.filter(isnotnull("date_update") & (col("currency_with_div") > 0))
        .groupBy(*PAIR)
        .agg(F.max(ranking_struct).alias("latest"))
        .select(*PAIR, "latest.quoted_at", "latest.currency_with_div")
    )
    return upsert_stream(latest_df, warehouse.upsert_table(LATEST_RATES), settings)


def stream_rate_enrichment(
    warehouse: Warehouse,
    source: MessageSource,
    settings: StreamSettings,
    target: int = REPORTING_CURRENCY,
) -> StreamingQuery:
    """Maintain ``enriched_payments`` by joining each payment to the latest quote in the preceding 24 hours.

    Payments are written immediately with the best available quote. When a better match arrives, only
    payments in its currency up to the next quote are reread, and only the affected ones are rewritten.
    A stream-stream outer join could neither emit immediately nor correct results without dropping late rows.
    """
    enriched_table = warehouse.upsert_table(ENRICHED_PAYMENTS)
    quotes_table = warehouse.table(RECEIVED_QUOTES)

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            new_rates_df = conform_staging(
                filter_by_type(batch_df, RATES), RATES
            ).dropna()
            new_payments_df = conform_staging(
                filter_by_type(batch_df, TRANSACTIONS), TRANSACTIONS, *POSITION_COLUMNS
            )
            rate_counts_by_day = quotes_table.count_by_day(new_rates_df)
            if rate_counts_by_day:
                batch.append_once(
                    quotes_table, new_rates_df, sum(rate_counts_by_day.values())
                )
            affected_days = _with_adjacent_days(rate_counts_by_day, +1)
            quote_days = _with_adjacent_days(
                {*affected_days, *enriched_table.log.count_by_day(new_payments_df)}, -1
            )
            quotes_df = _flag_new_quotes(
                quotes_table.read_stored(quote_days), batch.load_id
            )
            existing_df = enriched_table.entries(affected_days, before=batch.number)
            if rate_counts_by_day and not enriched_table.is_empty():
                existing_df = existing_df.filter(_is_affected_by_new_quotes(quotes_df))
            batch.upsert(
                enriched_table,
                _enrich_affected_payments(new_payments_df, existing_df, quotes_df),
            )

    return run_stream(
        parse_payments_and_quotes(source.read_messages(warehouse.spark), target),
        write_batch,
        settings,
    )


def _with_adjacent_days(days: Days, day_offset: int) -> set[date]:
    """Return ``days`` plus the day after (+1) or before (-1) each, since a quote is valid for up to 24 hours."""
    ordinals = {
        day.toordinal() + offset for day in days if day for offset in (0, day_offset)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 0 < ordinal <= date.max.toordinal()
    }


def _is_affected_by_new_quotes(quotes_df: DataFrame) -> Column:
    """Return a predicate matching payments that a new quote may apply to.

    A quote is valid until the next quote for its currency, up to a maximum of 24 hours.
    """
    next_quoted_at = lead("quoted_at").over(
        Window.partitionBy("currency_code").orderBy("quoted_at")
    )
    valid_to = least(
        next_quoted_at, col("quoted_at") + interval_seconds(SECONDS_PER_DAY)
    )
    ranges_df = quotes_df.withColumns(
        {"reach_from": col("quoted_at"), "reach_to": valid_to}
    ).filter("is_new")
    return may_overlap(ranges_df, "transaction_dt", "transaction_dt", "currency_code")


def _flag_new_quotes(rates_df: DataFrame, load_id: str) -> DataFrame:
    """Return valid quotes, setting ``is_new`` on those added or changed by ``load_id``."""
    rate = col("currency_with_div")
    previous_max_rate = F.max(when(col(LOAD_ID) != load_id, rate))
    return get_valid_quotes(
        rates_df, (~F.max(rate).eqNullSafe(previous_max_rate)).alias("is_new")
    )


def _enrich_affected_payments(
    new_payments_df: DataFrame, existing_df: DataFrame, quotes_df: DataFrame
) -> DataFrame:
    """Enrich all new payments, plus existing payments whose as-of match is a new quote."""
    candidates_df = union_with_label(
        "origin", {"batch": new_payments_df, "table": existing_df}
    ).select("origin", *_PAYMENT_COLUMNS)
    return (
        join_rate_asof(candidates_df, quotes_df, "transaction_dt", SECONDS_PER_DAY)
        .filter((col("origin") == "batch") | col("is_new"))
        .select(*_PAYMENT_COLUMNS, "quoted_at", "rate")
        .distinct()
        .withColumn(
            "amount_converted", to_exact_decimal("amount") * rate_or_one("rate")
        )
    )
