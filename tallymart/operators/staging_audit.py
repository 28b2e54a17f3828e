"""Staging audits: column profiles, mart exclusion reasons and samples for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    get,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from tallymart.functions.money import sum_or_zero
from tallymart.operators.frames import join_null_safe, top_n_per_group, union_all
from tallymart.operators.metrics import DAY_AND_CURRENCY
from tallymart.operators.payments import (
    RECEIVER,
    SENDER,
    filter_dated_payments,
    has_real_accounts,
    filter_has_operation_id,
    is_done,
)
from tallymart.schemas import TIME

LABEL_COLUMNS = ("country", "status", "transaction_type")


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return the 1-based position, total row count and non-null count for each column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("n_rows"),
            count(name).alias("n_filled"),
        )
        for position, name in enumerate(df.columns, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and most frequent value in a single scan.

    Each column has its own grouping set, so values keep their types and ties are broken in native sort order.
    """
    columns = df.columns
    # A zero-weight placeholder row ensures that every column is reported even if the table is empty.
    placeholder = df.sparkSession.range(1).select(lit(0).alias("weight"))
    weighted = union_all([df.withColumn("weight", lit(1)), placeholder])
    position = coalesce(
        *(when(grouping(name) == 0, i) for i, name in enumerate(columns))
    )
    has_value = expr(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))
    top_value = coalesce(
        *(_as_text(col("top")[name], data_type) for name, data_type in df.dtypes)
    )
    return (
        weighted.groupingSets([[name] for name in columns], *columns)
        .agg(position.alias("position"), F.sum("weight").alias("n"))
        .withColumn("has_value", has_value)
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(col("has_value"), 0).otherwise(col("n"))).alias("n_null"),
            count_if("has_value").alias("n_distinct"),
            F.min(when(col("has_value"), struct(-col("n"), *columns))).alias("top"),
            F.max(when(col("has_value"), col("n")).otherwise(0)).alias("top_count"),
        )
        .withColumns({"position": get(lit(columns), "position"), "top": top_value})
        .withColumnsRenamed({"position": "column_name", "top": "top_value"})
    )


def _as_text(value: Column, data_type: str) -> Column:
    text = value.cast("string")
    return substring_index(text, ".", 1) if data_type == TIME else text


def spelling_variants(transactions: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, surrounding spaces or Unicode form.

    Loads never normalise text, so ``Done`` is excluded from the mart and a country with a trailing space
    counts as a separate country.
    """
    variant_window = Window.partitionBy(
        "column_name", collate(trim("spelling"), "UNICODE_CI")
    )
    return (
        transactions.unpivot([], list(LABEL_COLUMNS), "column_name", "spelling")
        .filter(isnotnull("spelling"))
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "usual_spelling",
            first("spelling").over(variant_window.orderBy(desc("n_rows"), "spelling")),
        )
        .filter(col("spelling") != col("usual_spelling"))
    )


def exclusion_funnel(transactions: DataFrame) -> DataFrame:
    """Summarise all staging rows by outcome: ``counted`` in the mart, or the first matching exclusion reason."""
    outcome = (
        when(isnull("date_update"), "no_date")
        .when(isnull(SENDER) | isnull(RECEIVER), "no_account")
        .when(~has_real_accounts(), "test_account")
        .when(is_done(), "counted")
        .otherwise("not_done")
    )
    return transactions.groupBy(*DAY_AND_CURRENCY, outcome.alias("outcome")).agg(
        count("*").alias("n_rows"),
        count_if(isnull("operation_id")).alias("n_without_id"),
        sum_or_zero("amount").alias("amount_sum"),
    )


def sample_operations(
    transactions: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` uniformly chosen operations per mart row.

    Operations are ranked by a hash of seed, stratum and id, so the sample is deterministic.
    """
    population = (
        filter_has_operation_id(filter_dated_payments(transactions))
        .select(*DAY_AND_CURRENCY, "operation_id")
        .distinct()
    )
    sort_key = xxhash64(lit(seed), *DAY_AND_CURRENCY, "operation_id")
    sampled = top_n_per_group(
        population,
        DAY_AND_CURRENCY,
        [sort_key, col("operation_id")],
        per_stratum,
        "draw_no",
    )
    stratum_sizes = population.groupBy(*DAY_AND_CURRENCY).agg(
        count("*").alias("stratum_size")
    )
    return join_null_safe(sampled, stratum_sizes, DAY_AND_CURRENCY).select(
        *DAY_AND_CURRENCY, "draw_no", "operation_id", "stratum_size"
    )
