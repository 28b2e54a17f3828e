"""Predicates that prune table scans to the time ranges a micro-batch can affect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, row_number

from tallymart.functions.times import day_of, to_microseconds

# A predicate excludes at most this many gaps, longest first, to keep query planning cheap.
MAX_GAPS = 64


def may_overlap(
    ranges_df: DataFrame, start_col: str, end_col: str, *keys: str
) -> Column:
    """Return a predicate matching all rows that overlap a range in ``ranges_df`` with the same ``keys``.

    Rows span ``start_col`` to ``end_col``, and ranges span ``reach_from`` to ``reach_to``. ``keys`` must be
    low-cardinality integer columns. Ranges are merged per key and day, so false positives are possible.
    The bounds are inlined as literals so that Parquet predicate pushdown can skip files.
    """
    daily_ranges_df = ranges_df.groupBy(*keys, day_of("reach_from")).agg(
        F.min("reach_from").alias("a"), F.max("reach_to").alias("b")
    )
    key_window = Window.partitionBy(*keys).orderBy("a")
    previous_max_end = F.max(to_microseconds("b")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_long_gap = (col("gap") > 0) & (
        row_number().over(Window.orderBy(desc("gap"))) <= MAX_GAPS
    )
    merged_ranges_df = (
        daily_ranges_df.coalesce(1)
        .withColumn("gap", to_microseconds("a") - previous_max_end)
        .withColumn("is_long", is_long_gap)
        .withColumn("span", count_if("is_long").over(key_window))
        .groupBy(*keys, "span")
        .agg(F.min("a").cast("string"), F.max("b").cast("string"))
    )
    predicates = ["FALSE"]
    for *key_values, _, range_start, range_end in merged_ranges_df.collect():
        time_predicate = f"{end_col} >= TIMESTAMP_NTZ '{range_start}' AND {start_col} <= TIMESTAMP_NTZ '{range_end}'"
        predicates.append(
            " AND ".join(
                [
                    *(f"{key} = {value:d}" for key, value in zip(keys, key_values)),
                    time_predicate,
                ]
            )
        )
    return expr(" OR ".join(predicates))
