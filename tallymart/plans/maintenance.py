"""Jobs that rewrite date partitions in place. Run them only on partitions that no stream is writing to."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from tallymart.functions.times import Day, date_literal, day_range
from tallymart.plans.reports import RowsPerDay
from tallymart.runtime import broadcast_if_fits, materialize
from tallymart.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from tallymart.sources.file_swap import finish_swap, swap_files
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024

_PLAN_ROW_BYTES = 128


def compact(
    table: Table,
    before: Day | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small files from streaming writes until each partition has at most one under ``small_bytes``.

    If ``before`` is given, only earlier partitions are compacted. The raw stream writes only to the current
    load day, so it can keep running while earlier partitions are compacted.

    Each pass reads only the small files and writes their rows once. Tiny files are mostly overhead, so their
    size overestimates the data they hold; if the output files are still small, another pass compacts them.
    """
    finish_swap(table)
    while True:
        files = (
            table.files()
            if before is None
            else table.files().filter(col("day") < date_literal(before))
        )
        plan = materialize(_plan_compaction(files, small_bytes, target_bytes))
        daily_counts = plan.groupBy("day", "n_wanted").count().collect()
        if not daily_counts:
            return
        days, n_output_files, n_small_files = zip(*daily_counts)
        log.info(
            "%s: merging %d files of %d days into %d",
            table.spec.name,
            sum(n_small_files),
            len(days),
            sum(n_output_files),
        )
        source_df = table.read_stored(days).filter(
            col("_metadata.file_size") < small_bytes
        )
        joined_df = source_df.select(
            "*", "_metadata.file_name", "_metadata.row_index"
        ).join(
            broadcast_if_fits(plan, sum(n_small_files), _PLAN_ROW_BYTES), "file_name"
        )
        day = col(table.spec.day_column)
        bucket = pmod(xxhash64("file_name", "row_index"), "n_wanted")
        swap_files(
            table,
            plan,
            joined_df.filter(day.eqNullSafe(col("day"))).repartition(
                sum(n_output_files), day, bucket
            ),
        )


def _plan_compaction(
    files: DataFrame, small_bytes: int, target_bytes: int
) -> DataFrame:
    """List the small files in partitions that have more than one, with each partition's target file count.

    The target count is always lower than the number of small files.
    """
    day_window = Window.partitionBy("day")
    n_full_files = floor(F.sum("length").over(day_window) / target_bytes)
    return (
        files.filter(col("length") < small_bytes)
        .withColumn("n_small", F.count("*").over(day_window))
        .withColumn(
            "n_wanted", greatest(least(n_full_files, col("n_small") - 1), lit(1))
        )
        .filter(col("n_small") > 1)
        .select("day", substring_index("path", "/", -1).alias("file_name"), "n_wanted")
    )


def raw_partition_stats(table: Table) -> DataFrame:
    """Return a raw table's row count, id range, character count and file count per load day.

    Compaction changes only the file count.
    """
    return (
        table.read_stored()
        .groupBy("load_day")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            coalesce(F.sum(length("raw_json")), lit(0)).alias("n_chars"),
            count_distinct("_metadata.file_name").alias("n_files"),
        )
    )


def count_duplicates(transactions: DataFrame) -> DataFrame:
    """Return each distinct staging row with its ``n_copies``. Nulls compare equal and strings must match exactly."""
    return transactions.groupBy(*TRANSACTION_COLUMNS).agg(
        F.count("*").alias("n_copies")
    )


def write_deduplicated(counts_df: DataFrame, table: Table) -> RowsPerDay:
    """Overwrite partitions with the ``count_duplicates`` output; log and return the duplicates removed per day."""
    table.overwrite_days(counts_df)
    removed_counts = dict(
        counts_df.groupBy("date_update").agg(F.sum(col("n_copies") - 1)).collect()
    )
    for day, count in removed_counts.items():
        log.info("%s: %d repeated rows removed for %s", table.spec.name, count, day)
    return removed_counts


def dedupe_staging(
    warehouse: Warehouse, start_date: Day | None = None, end_date: Day | None = None
) -> RowsPerDay:
    """Deduplicate staged transactions after a topic replay, for the given date range or all dates by default."""
    table = warehouse.staging(TRANSACTIONS)
    finish_swap(table)
    with table.rewriting(day_range(start_date, end_date) if start_date else None) as df:
        return write_deduplicated(materialize(count_duplicates(df)), table)
