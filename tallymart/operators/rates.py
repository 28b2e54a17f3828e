"""Exchange rates: selecting quotes, joining them to transactions and merging new ones.

Functions that take ``rates`` expect staging rows. Those that take ``quotes`` expect the output of
``get_valid_quotes``, which has one positive ``rate`` per currency pair and ``quoted_at``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from tallymart.functions.money import to_exact_decimal, rate_or_one
from tallymart.functions.times import day_of
from tallymart.operators.payments import RECEIVER, SENDER, filter_payments
from tallymart.runtime import broadcast_if_small
from tallymart.schemas import RATES, REPORTING_CURRENCY

PAIR = ["currency_code", "currency_code_with"]
RATE_KEY = ["date_update", *PAIR]


def filter_target_rates(
    rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Return the rates whose quote currency is ``target``."""
    return rates.filter(col("currency_code_with") == target)


def get_valid_quotes(rates: DataFrame, *aggregates: Column) -> DataFrame:
    """Return complete, positive quotes, deduplicated to the highest rate per pair and timestamp.

    ``aggregates`` are additional columns computed over the same groups.
    """
    return (
        rates.dropna(subset=RATE_KEY)
        .filter(col("currency_with_div") > 0)
        .groupBy(*PAIR, col("date_update").alias("quoted_at"))
        .agg(F.max("currency_with_div").alias("rate"), *aggregates)
    )


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote for each pair and ``rate_date``."""
    return quotes.groupBy(*PAIR, day_of("quoted_at").alias("rate_date")).agg(
        max_by("rate", "quoted_at").alias("rate"), F.max("quoted_at").alias("quoted_at")
    )


def closing_rates(rates: DataFrame, target: int = REPORTING_CURRENCY) -> DataFrame:
    """Return the closing ``rate`` into ``target`` for each ``date_update`` and ``currency_code``."""
    closing = closing_quotes(get_valid_quotes(filter_target_rates(rates, target)))
    return closing.select(
        col("rate_date").alias("date_update"), "currency_code", "rate"
    )


def rate_calendar(rates: DataFrame) -> DataFrame:
    """Return one rate per pair and day, from the pair's first quote to the last day quoted for any pair.

    Days without a quote are forward-filled with the previous close; ``age_days`` is the age of that close.
    """
    closing = closing_quotes(get_valid_quotes(rates))
    max_rate_date = closing.agg(F.max("rate_date")).scalar()
    next_rate_date = lead("rate_date").over(
        Window.partitionBy(*PAIR).orderBy("rate_date")
    )
    return (
        closing.withColumn(
            "last_day", coalesce(date_sub(next_rate_date, 1), max_rate_date)
        )
        .select(
            *PAIR,
            explode(sequence("rate_date", "last_day")).alias("rate_date"),
            "rate",
            "quoted_at"
        )
        .withColumn("age_days", datediff("rate_date", day_of("quoted_at")))
    )


def attach_rates(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Left join each transaction to every quote of its currency into ``target`` on its business day.

    Adds ``rate_dt`` and ``currency_with_div``, which are null if no quote matches. Two quotes on one day
    produce two rows, matching how the mart counts them.
    """
    target_rates = filter_target_rates(rates, target).select(
        "currency_code",
        day_of("date_update").alias("date_update"),
        col("date_update").alias("rate_dt"),
        "currency_with_div",
    )
    joined = transactions.join(
        broadcast_if_small(target_rates), ["currency_code", "date_update"], "left"
    )
    return joined.select(*transactions.columns, "rate_dt", "currency_with_div")


def convert_payments(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Return the mart's detail rows: one per payment and applied rate, with the unrounded converted amount."""
    rate = rate_or_one("currency_with_div")
    return attach_rates(filter_payments(transactions), rates, target).select(
        "operation_id",
        SENDER,
        RECEIVER,
        "date_update",
        "currency_code",
        "amount",
        "rate_dt",
        rate.alias("rate"),
        isnull("currency_with_div").alias("rate_defaulted"),
        (to_exact_decimal("amount") * rate).alias("amount_converted"),
    )


def first_rate_per_key(rates: DataFrame) -> DataFrame:
    """Deduplicate rates read from a file, keeping the lowest ``line_no`` per timestamp and pair."""
    return rates.groupBy(*RATE_KEY).agg(
        min_by("currency_with_div", "line_no").alias("currency_with_div"),
        F.min("line_no").alias("line_no"),
    )


def new_rates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows added by an insert-only merge of a rate file. Stored rates are never updated."""
    return (
        first_rate_per_key(incoming)
        .join(stored, RATE_KEY, "left_anti")
        .select(*RATES.field_names)
    )


def classify_merge_outcomes(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each record of a validated rate file by how ``new_rates`` handles it.

    ``outcome`` is ``bad``, ``already_stored``, ``repeated`` or ``inserted``. ``conflict`` flags a line
    skipped in favour of a different rate that is already stored or appears earlier in the file.
    """
    is_valid = isnull("reason")
    rate = col("currency_with_div")
    first_rates = first_rate_per_key(validated.filter(is_valid)).withColumnsRenamed(
        {"line_no": "first_line_no", "currency_with_div": "first_rate"}
    )
    stored_keys = stored.select(*RATE_KEY, lit(True).alias("key_stored")).distinct()
    stored_rates = stored.select(
        *RATES.field_names, lit(True).alias("rate_stored")
    ).distinct()
    outcome = (
        when(~is_valid, "bad")
        .when(col("key_stored"), "already_stored")
        .when(col("line_no") > col("first_line_no"), "repeated")
        .otherwise("inserted")
    )
    conflict = (
        when(~is_valid, False)
        .when(col("key_stored"), isnull("rate_stored"))
        .otherwise(rate != col("first_rate"))
    )
    return (
        validated.join(first_rates, RATE_KEY, "left")
        .join(stored_keys, RATE_KEY, "left")
        .join(stored_rates, RATES.field_names, "left")
        .select(
            "line_no",
            outcome.alias("outcome"),
            when(is_valid, rate).alias("rate"),
            conflict.alias("conflict"),
        )
    )
