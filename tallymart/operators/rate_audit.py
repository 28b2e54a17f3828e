"""Data quality checks for stored exchange rates, and cross rates as candidates for missing ones."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    isnull,
    last,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallymart.functions.money import sum_or_zero
from tallymart.functions.times import day_of
from tallymart.operators.frames import union_all
from tallymart.operators.metrics import DAY_AND_CURRENCY
from tallymart.operators.payments import filter_dated_payments
from tallymart.operators.rates import (
    PAIR,
    closing_quotes,
    filter_target_rates,
    get_valid_quotes,
)
from tallymart.runtime import materialize
from tallymart.schemas import REPORTING_CURRENCY

_MILLION = 1_000_000


def rate_coverage(
    transactions: DataFrame, rates: DataFrame, target: int = REPORTING_CURRENCY
) -> DataFrame:
    """Return payment totals, quote statistics and a rate coverage finding for each mart row."""
    totals = (
        filter_dated_payments(transactions)
        .groupBy(*DAY_AND_CURRENCY)
        .agg(count("*").alias("n_rows"), sum_or_zero("amount").alias("amount_sum"))
    )
    quote_stats = (
        filter_target_rates(rates, target)
        .groupBy(day_of("date_update").alias("date_update"), "currency_code")
        .agg(
            count("*").alias("n_quotes"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
    )
    n_quotes = col("n_quotes")
    finding = (
        when((n_quotes == 0) & (col("currency_code") == target), "reporting_currency")
        .when(n_quotes == 0, "missing")
        .when(n_quotes > 1, "multiple")
        .when(isnull("min_rate"), "null_rate")
        .when(col("min_rate") <= 0, "not_positive")
        .otherwise("ok")
    )
    return (
        totals.join(quote_stats, DAY_AND_CURRENCY, "left")
        .fillna({"n_quotes": 0})
        .withColumn("finding", finding)
    )


def inconsistent_triangles(rates: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """Find cycles a > b > c > a whose product of daily closing rates differs from 1 by more than the tolerance.

    The joins use one row per day and currency pair, regardless of the number of quotes.
    """
    closing = closing_quotes(get_valid_quotes(rates)).select("rate_date", *PAIR, "rate")
    legs = ("ab", "bc", "ca")
    ab, bc, ca = (
        closing.toDF("rate_date", f"currency_{leg[0]}", f"currency_{leg[1]}", leg)
        for leg in legs
    )
    a, b, c = (col(f"currency_{vertex}") for vertex in "abc")
    product = (
        col("ab").cast("double") * col("bc").cast("double") * col("ca").cast("double")
    )
    # Compare in integer millionths to be exact at the threshold. This fits in 64 bits for rate products below 2.
    ab_micros, bc_micros, ca_micros = (
        (col(leg) * _MILLION).cast("bigint") for leg in legs
    )
    deviation = F.abs(ab_micros * bc_micros * ca_micros - _MILLION**3)
    exceeds_tolerance = when(
        product < 2, deviation > _MILLION**3 * tolerance_percent // 100
    ).otherwise(True)
    return (
        ab.join(bc, ["rate_date", "currency_b"])
        .filter((a < b) & (a < c) & (b != c))
        .join(ca, ["rate_date", "currency_c", "currency_a"])
        .filter(exceeds_tolerance)
        .select("rate_date", a, b, c, product.alias("round_trip"))
    )


def rate_spikes(rates: DataFrame, max_change_percent: int = 20) -> DataFrame:
    """Find outlier quotes relative to the median of their pair's previous seven closing rates.

    The mart applies every quote, so one outlier, such as a misplaced decimal point, distorts a whole day.
    All complete quotes are therefore checked, including zero and negative ones, but only valid quotes feed
    the baseline. Unlike the triangle check, this needs no other pair, but it requires at least three earlier
    closing rates. With an even number of them, the lower median is used.
    """
    quotes = (
        rates.dropna()
        .withColumnsRenamed({"date_update": "quoted_at", "currency_with_div": "rate"})
        .distinct()
    )
    quotes = quotes.withColumn("rate_date", day_of("quoted_at"))
    pair_window = Window.partitionBy(*PAIR).orderBy("rate_date")
    trailing_closes = sort_array(
        collect_list("rate").over(pair_window.rowsBetween(-6, 0))
    ).alias("closes")
    close_history = closing_quotes(get_valid_quotes(rates)).select(
        *PAIR, "rate_date", trailing_closes
    )
    prior_closes = last("closes", ignorenulls=True).over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    baselines = (
        quotes.select(*PAIR, "rate_date")
        .distinct()
        .join(close_history, [*PAIR, "rate_date"], "left")
        .withColumn("closes", prior_closes)
        .filter(size("closes") >= 3)
        .select(
            *PAIR,
            "rate_date",
            get("closes", ((size("closes") - 1) / 2).cast("int")).alias("usual_rate"),
        )
    )
    rate, median = col("rate"), col("usual_rate")
    return (
        quotes.join(baselines, [*PAIR, "rate_date"])
        .filter(F.abs(rate - median) * 100 > median * max_change_percent)
        .select(
            *PAIR,
            "quoted_at",
            rate,
            median,
            (rate.cast("double") / median.cast("double")).alias("factor"),
        )
    )


def cross_rates(rates: DataFrame, target: int = REPORTING_CURRENCY) -> DataFrame:
    """Return the shortest conversion chain into ``target`` and its rate for each day and quoted currency.

    Each step uses the pair's closing rate, falling back to the inverse of the opposite pair's rate. A
    breadth-first search from ``target`` covers all days at once. Ties between chains of equal length are
    broken by the lowest next currency code, and the chain continues along that currency's own best chain.
    """
    steps = materialize(_conversion_steps(rates))
    currencies = steps.select("rate_date", "currency_code").distinct()
    is_target = col("currency_code") == target
    chains = currencies.withColumn(
        "chain",
        when(is_target, _chain_struct(*map(lit, (0, target, str(target), 1.0)))),
    )
    extended_chain = _chain_struct(
        col("chain.n_steps") + 1,
        col("via"),
        concat_ws(">", col("currency_code").cast("string"), "chain.path"),
        col("step_rate") * col("chain.rate"),
    )
    for n_steps in itertools.count():
        frontier = chains.filter(col("chain.n_steps") == n_steps).withColumnRenamed(
            "currency_code", "via"
        )
        if frontier.isEmpty():
            break
        candidates = steps.join(frontier, ["rate_date", "via"]).withColumn(
            "chain", extended_chain
        )
        best = (
            union_all([chains, candidates])
            .groupBy("rate_date", "currency_code")
            .agg(F.min("chain").alias("chain"))
        )
        chains = materialize(best)
    return chains.filter(~is_target).select(
        "rate_date", "currency_code", "chain.path", "chain.n_steps", "chain.rate"
    )


def _chain_struct(n_steps: Column, via: Column, path: Column, rate: Column) -> Column:
    """Build a conversion chain struct, with fields ordered so that ``min`` selects the best chain."""
    return struct(
        n_steps.alias("n_steps"),
        via.alias("via"),
        path.alias("path"),
        rate.alias("rate"),
    )


def _conversion_steps(rates: DataFrame) -> DataFrame:
    """Return the daily ``step_rate`` from ``currency_code`` to ``via``, preferring direct over inverse quotes."""
    closing = closing_quotes(get_valid_quotes(rates))
    quotes = closing.select("rate_date", *PAIR, col("rate").cast("double"))
    forward = quotes.toDF("rate_date", "currency_code", "via", "own_rate")
    backward = quotes.toDF("rate_date", "via", "currency_code", "opposite_rate")
    return (
        union_all([forward, backward])
        .groupBy("rate_date", "currency_code", "via")
        .agg(coalesce(F.max("own_rate"), 1 / F.max("opposite_rate")).alias("step_rate"))
    )
