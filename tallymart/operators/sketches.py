"""Approximate aggregations using bounded-size sketches, which merge map-side to minimise the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallymart.operators.metrics import DAY_AND_CURRENCY
from tallymart.operators.payments import (
    RECEIVER,
    SENDER,
    filter_dated_payments,
    filter_payments,
)
from tallymart.operators.turnover import explode_periods

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1 percent.
KLL_SIZE = 4096
# Tracking this many items limits the error of each count to 0.03 percent of the total row count.
TRACKED_ACCOUNTS = 10_000

# Pre-merge per-task sketches into this many buckets, so that no single task has to merge them all.
MERGE_BUCKETS = 512

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Return the exact ``n_rows`` and a HyperLogLog sketch of ``senders`` per day and currency."""
    return (
        filter_dated_payments(transactions)
        .groupBy(*DAY_AND_CURRENCY)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(SENDER, HLL_REGISTER_BITS).alias("senders"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders from sketches by day, week, month and all time, per currency and overall."""
    return (
        sketches.select(
            "*", explode_periods("date_update", "day", "week", "month", "all")
        )
        .withColumn("all_currencies", explode(lit([False, True])))
        .withColumn("currency_from", when(~col("all_currencies"), col("currency_code")))
        .groupBy("grain", "period_start", "all_currencies", "currency_from")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("approx_accounts"),
        )
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per currency and transaction type. Each estimate is an observed amount.

    Uses KLL sketches because ``percentile_approx`` works in doubles and could return an amount not in the data.
    """
    estimates = kll_sketch_get_quantile_bigint("sketch", lit(list(QUANTILES.values())))
    return (
        filter_payments(transactions)
        .filter(isnotnull("amount"))
        .transform(_with_merge_bucket)
        .groupBy("currency_code", "transaction_type", "lane")
        .agg(
            count("*").alias("n_rows"),
            kll_sketch_agg_bigint("amount", KLL_SIZE).alias("sketch"),
        )
        .groupBy("currency_code", "transaction_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
        .withColumns({name: estimates[i] for i, name in enumerate(QUANTILES)})
        .drop("sketch")
    )


def heavy_accounts(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: accounts with at least ``min_share`` of the rows as sender or as receiver.

    The threshold is lowered by 10 percent so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_candidates = int(1 / threshold) + 2
    side_sketches = (
        struct(
            lit(side).alias("side"),
            call_function(
                "approx_top_k_accumulate", account_col, lit(TRACKED_ACCOUNTS)
            ).alias("sketch"),
            count(account_col).alias("n_rows"),
        )
        for side, account_col in (("sender", SENDER), ("receiver", RECEIVER))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(TRACKED_ACCOUNTS)
    )
    top_accounts = call_function("approx_top_k_estimate", "sketch", lit(max_candidates))
    return (
        _with_merge_bucket(transactions)
        .groupBy("lane")
        .agg(array(*side_sketches).alias("sides"))
        .select(inline("sides"))
        .groupBy("side")
        .agg(merged_sketch.alias("sketch"), F.sum("n_rows").alias("side_rows"))
        .select(
            "side",
            inline(top_accounts).alias("account_number", "approx_rows"),
            "side_rows",
        )
        .filter(
            isnotnull("account_number")
            & (col("approx_rows") >= threshold * col("side_rows"))
        )
    )


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
