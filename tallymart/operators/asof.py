"""As-of join that matches each row to the quote in effect at its timestamp.

The large side is neither sorted nor exploded. Quotes are replicated to each day on which they are valid,
and the day is used as a join key. Days with many quotes are split into time buckets (slots), so each row
is compared with only a few quotes, whether rates update daily or every second.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
)

from tallymart.functions.times import SECONDS_PER_DAY, day_of, interval_seconds
from tallymart.operators.frames import first_per_group
from tallymart.runtime import broadcast_if_fits, broadcast_if_small, materialize

QUOTES_PER_SLOT = 8

_DAY_JOIN_KEYS = ["currency_code", "lookup_day"]


def join_rate_asof(
    rows: DataFrame,
    quotes: DataFrame,
    time_column: str,
    max_age_seconds: int | None = None,
) -> DataFrame:
    """Join each row to the latest quote for its ``currency_code`` at or before ``time_column``.

    ``quotes`` must have one row per ``currency_code`` and ``quoted_at``. The added columns are null if no
    quote matches, or if the latest one is older than ``max_age_seconds``.
    """
    intervals = materialize(_explode_validity_intervals(quotes, max_age_seconds))
    interval_stats = intervals.agg(
        count("*"), F.max("n_slots"), F.max("lookup_day").cast("string")
    )
    n_intervals, max_slots, last_day = interval_stats.first()
    event_time = col(time_column)
    keyed_rows = rows.withColumn(
        "lookup_day", least(day_of(time_column), lit(last_day).cast("date"))
    )
    join_keys = _DAY_JOIN_KEYS
    if n_intervals and max_slots > 1:
        slots_per_day = broadcast_if_small(
            intervals.select(*_DAY_JOIN_KEYS, "n_slots").distinct()
        )
        keyed_rows, join_keys = keyed_rows.join(
            slots_per_day, _DAY_JOIN_KEYS, "left"
        ).withColumn("slot", _clamped_time_bucket(event_time)), [
            *_DAY_JOIN_KEYS,
            "slot",
        ]

    lookup = intervals.withColumnsRenamed({key: f"span_{key}" for key in join_keys})
    join_conditions = [col(key) == col(f"span_{key}") for key in join_keys]
    join_conditions += [
        col("quoted_at") <= event_time,
        isnull("replaced_at") | (event_time < col("replaced_at")),
    ]
    if max_age_seconds is not None:
        join_conditions.append(
            event_time - col("quoted_at") <= interval_seconds(max_age_seconds)
        )
    joined = keyed_rows.join(
        broadcast_if_fits(lookup, n_intervals), join_conditions, "left"
    )
    return joined.select(*rows.columns, *quotes.drop("currency_code").columns)


def _explode_validity_intervals(
    quotes: DataFrame, max_age_seconds: int | None
) -> DataFrame:
    """Explode each quote into one row per ``lookup_day`` and ``slot`` in which it is valid."""
    dated_quotes = quotes.withColumn("lookup_day", day_of("quoted_at"))
    day_window = Window.partitionBy(*_DAY_JOIN_KEYS)
    return (
        dated_quotes.unionByName(
            _forward_fill_closing_quotes(dated_quotes, max_age_seconds)
        )
        .withColumn(
            "replaced_at", lead("quoted_at").over(day_window.orderBy("quoted_at"))
        )
        .withColumn("n_slots", ceil(count("*").over(day_window) / QUOTES_PER_SLOT))
        .withColumn(
            "slot",
            explode(
                sequence(
                    _clamped_time_bucket(col("quoted_at")),
                    _clamped_time_bucket(col("replaced_at")),
                )
            ),
        )
    )


def _forward_fill_closing_quotes(
    dated_quotes: DataFrame, max_age_seconds: int | None
) -> DataFrame:
    """Forward-fill each day's closing quote to the following days for which it is the opening quote.

    The date range ends one day after the last quote of any currency. Later rows use that day as their join key.
    """
    closing_quotes = first_per_group(dated_quotes, _DAY_JOIN_KEYS, [desc("quoted_at")])
    end_dates = [
        lead("lookup_day").over(
            Window.partitionBy("currency_code").orderBy("lookup_day")
        ),
        dated_quotes.agg(date_add(F.max("lookup_day"), 1)).scalar(),
    ]
    if max_age_seconds is not None:
        end_dates.append(
            date_add("lookup_day", max(math.ceil(max_age_seconds / SECONDS_PER_DAY), 1))
        )
    following_days = sequence(date_add("lookup_day", 1), "carried_until")
    return (
        closing_quotes.withColumn("carried_until", least(*end_dates))
        .withColumn("lookup_day", explode(following_days))
        .drop("carried_until")
    )


def _clamped_time_bucket(timestamp: Column) -> Column:
    """Return the slot of ``timestamp`` in ``lookup_day``: the first if before that day, the last if after or null."""
    seconds_into_day = (timestamp - col("lookup_day").cast("timestamp_ntz")).cast(
        "bigint"
    )
    slot = floor(seconds_into_day / SECONDS_PER_DAY * col("n_slots"))
    return greatest(least(slot, col("n_slots") - 1), lit(0))
