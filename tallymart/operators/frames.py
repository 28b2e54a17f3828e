"""Generic DataFrame helpers shared by several operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_N_BUCKETS = 16_384


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated once per row.

    After ``withColumns``, Catalyst inlines an expression into every later filter that uses it, which
    would parse a message many times. Wrapping the expressions in a single-row generator prevents this.
    """
    packed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(packed)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, adding each DataFrame's dict key as a leading ``label_column``."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def find_missing_rows(
    incoming: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute ``incoming.exceptAll(existing)``, reading only ``keys`` from ``existing``. Distinct rows must have distinct keys."""
    incoming_counts = incoming.groupBy(*incoming.columns).agg(
        count("*").alias("n_offered")
    )
    joined = join_null_safe(
        incoming_counts,
        existing.groupBy(*keys).agg(count("*").alias("n_stored")),
        keys,
        "left",
    )
    n_missing = col("n_offered") - coalesce("n_stored", lit(0))
    copies = explode(sequence(lit(1), n_missing)).alias("copy_no")
    return (
        joined.filter(n_missing > 0).select(*incoming.columns, copies).drop("copy_no")
    )


def top_n_per_group(
    df: DataFrame,
    keys: list[str],
    order: Iterable[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a very large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: list[str], order: Iterable[Column]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(df, keys, order, 1, "position").drop("position")


def detect_skewed_keys(df: DataFrame, key: str, skew_threshold: int) -> Column | None:
    """Return a predicate matching the skewed keys in ``df``, or None if there are none.

    Rows are counted per hash bucket of the key, which costs one narrow scan and a minimal shuffle. A bucket
    is skewed if its row count exceeds both ``skew_threshold`` and four times the mean; all its keys then match.
    """
    bucket = pmod(xxhash64(key), lit(_N_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    max_bucket_size = max(skew_threshold, 4 * sum(bucket_sizes.values()) / _N_BUCKETS)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > max_bucket_size
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def cumulative_histogram(
    df: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    """Build a cumulative histogram of ``value_column`` per group, for computing exact percentiles.

    Adds ``n``, ``n_up_to`` (rows with this value or a smaller one) and ``n_valued`` (rows with a non-null
    value). Only distinct values are sorted, so the sort cost per group does not grow with its row count.
    """
    group_window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(col(value_column).isNotNull(), col("n")))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "n_up_to": non_null_count.over(group_window.orderBy(value_column)),
                "n_valued": non_null_count.over(group_window),
            }
        )
    )


def exact_percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate that computes the nearest-rank percentile from ``cumulative_histogram`` output."""
    return F.min(
        when(col("n_up_to") * 100 >= col("n_valued") * percent, col(value_column))
    )
