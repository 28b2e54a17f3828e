"""Detect duplicate payments and payments returned to the sender.

Both checks avoid a self-join, whose output would grow quadratically for a high-volume pair of
accounts.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    nullif,
    row_number,
    sequence,
    struct,
    when,
)

from tallymart.functions.money import sum_or_zero
from tallymart.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    to_microseconds,
    interval_seconds,
)
from tallymart.operators.payments import (
    RECEIVER,
    SENDER,
    filter_has_operation_id,
    filter_payments,
)
from tallymart.runtime import broadcast_if_small

MATCH_KEYS = [SENDER, RECEIVER, "currency_code", "amount"]
PAYMENT_COLUMNS = ["operation_id", *MATCH_KEYS, "transaction_dt"]

_SLOT_WIDTHS = 10
_MICROSECONDS = 1_000_000


def select_non_null_payments(transactions: DataFrame) -> DataFrame:
    """Select the id, match keys and timestamp of payments that have all of them, keeping duplicates."""
    return (
        filter_has_operation_id(filter_payments(transactions))
        .select(*PAYMENT_COLUMNS)
        .dropna()
    )


def find_duplicate_payments(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find payments with the same ``MATCH_KEYS`` as another operation's payment in the preceding ``within_seconds``.

    ``n_twins`` counts those earlier payments and ``first_twin_id`` identifies the first. Payments with equal
    keys are partitioned into time slots, each overlapping the end of the previous one. Matches are counted as
    differences of running counts, so the cost stays linear even when every payment is a duplicate.
    """
    lookback_micros = within_seconds * _MICROSECONDS
    event_micros = col("at")
    operation_id = col("operation_id")
    primary_slot, overlap_slot = (
        expr(f"(at + {offset}) div {lookback_micros * _SLOT_WIDTHS}")
        for offset in (0, lookback_micros)
    )
    slot_window = Window.partitionBy(*MATCH_KEYS, "slot")
    asc_window = slot_window.orderBy(event_micros, operation_id)
    desc_window = slot_window.orderBy(event_micros.desc(), operation_id.desc())

    def count_in_lookback(window: WindowSpec) -> Column:
        before_lookback = window.orderBy(event_micros).rangeBetween(
            Window.unboundedPreceding, -lookback_micros - 1
        )
        return (
            row_number().over(window.orderBy(event_micros, operation_id))
            - 1
            - count("*").over(before_lookback)
        )

    candidates = (
        select_non_null_payments(transactions)
        .distinct()
        .withColumn("at", to_microseconds("transaction_dt"))
        .withColumn("slot", explode(sequence(primary_slot, overlap_slot)))
        .withColumn(
            "nearest",
            least(
                event_micros - lag(event_micros).over(asc_window),
                lead(event_micros).over(asc_window) - event_micros,
            ),
        )
        .filter(col("nearest") <= lookback_micros)
    )
    from_lookback_start = slot_window.orderBy(event_micros.desc()).rangeBetween(
        Window.unboundedPreceding, lookback_micros
    )
    first_match = col("first_in_reach")
    return (
        candidates.withColumn(
            "next_other_id", nullif(lead(operation_id).over(asc_window), operation_id)
        )
        .withColumn(
            "next_other_id", last("next_other_id", ignorenulls=True).over(desc_window)
        )
        .withColumn(
            "first_in_reach",
            F.min(struct(event_micros, operation_id, "next_other_id")).over(
                from_lookback_start
            ),
        )
        .withColumn(
            "n_twins",
            count_in_lookback(slot_window)
            - count_in_lookback(Window.partitionBy(*MATCH_KEYS, "slot", operation_id)),
        )
        .filter((col("slot") == primary_slot) & (col("n_twins") > 0))
        .select(
            *PAYMENT_COLUMNS,
            "n_twins",
            coalesce(
                nullif(first_match["operation_id"], operation_id),
                first_match["next_other_id"],
            ).alias("first_twin_id"),
        )
    )


def returned_turnover(transactions: DataFrame) -> DataFrame:
    """Aggregate all payments, and those returning an amount received in the preceding 24 hours, per day and currency."""
    payments = select_non_null_payments(transactions).withColumns(
        {
            "low": least(SENDER, RECEIVER),
            "high": greatest(SENDER, RECEIVER),
            "goes_up": col(SENDER) < col(RECEIVER),
            "business_day": day_of("transaction_dt"),
        }
    )
    pair_keys = ["low", "high", "currency_code", "amount"]
    event_time = col("transaction_dt")

    def has_recent_payment(direction: str) -> Column:
        has_previous_day_match = event_time - col(
            f"last_{direction}_before"
        ) <= interval_seconds(SECONDS_PER_DAY)
        return (col(f"first_{direction}") < event_time) | has_previous_day_match

    is_return = when(col("goes_up"), has_recent_payment("down")).otherwise(
        has_recent_payment("up")
    )
    return (
        payments.distinct()
        .join(
            broadcast_if_small(_find_bidirectional_days(payments, pair_keys)),
            [*pair_keys, "business_day"],
            "left",
        )
        .groupBy("business_day", "currency_code")
        .agg(
            count("*").alias("n_payments"),
            count_if(is_return).alias("n_returns"),
            sum_or_zero("amount").alias("amount_all"),
            sum_or_zero(when(is_return, col("amount"))).alias("amount_returned"),
        )
    )


def _find_bidirectional_days(payments: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Find the few days per ``pair_keys`` group that may contain a return, with the timestamps needed to detect it.

    For each direction, these are the first payment of the day and the last of the previous active day.
    """
    event_time = col("transaction_dt")
    is_low_to_high = col("goes_up")
    day_window = Window.partitionBy(*pair_keys).orderBy("business_day")
    return (
        payments.filter(col("low") < col("high"))
        .groupBy(*pair_keys, "business_day")
        .agg(
            F.min(when(is_low_to_high, event_time)).alias("first_up"),
            F.min(when(~is_low_to_high, event_time)).alias("first_down"),
            F.max(when(is_low_to_high, event_time)).alias("last_up"),
            F.max(when(~is_low_to_high, event_time)).alias("last_down"),
        )
        .withColumns(
            {
                f"last_{direction}_before": lag(f"last_{direction}").over(day_window)
                for direction in ("up", "down")
            }
        )
        .filter(coalesce("first_up", "last_up_before").isNotNull())
        .filter(coalesce("first_down", "last_down_before").isNotNull())
        .drop("last_up", "last_down")
    )
