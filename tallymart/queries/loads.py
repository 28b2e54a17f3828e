"""Queries that run the batch loads and end-to-end mart pipelines on a dataset."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallymart.functions.times import day_of
from tallymart.operators.csv_records import validate_csv
from tallymart.operators.frames import union_with_label, union_all
from tallymart.operators.rates import classify_merge_outcomes
from tallymart.operators.records import select_valid_records
from tallymart.plans import (
    csv_load,
    erasure,
    feed_merge,
    incremental,
    mart,
    raw_load,
    routes,
)
from tallymart.plans.imports import import_snapshots
from tallymart.queries.rehearsal import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    both_staging_tables,
    create_seeded_warehouse,
    create_empty_warehouse,
    restore_csv_export,
)
from tallymart.runtime import materialize, new_scratch_path, run_concurrently
from tallymart.schemas import RATES, TRANSACTIONS
from tallymart.sources.dataset import Dataset
from tallymart.sources.warehouse import RAW, RAW_QUARANTINE, STAGING

RERUN_DATE = "2022-10-14"
INCREMENT_CUTOFFS = (datetime(2022, 10, 11), datetime(2022, 10, 21))


def raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite October in both staging tables from the raw layer, and return their rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    import_snapshots(warehouse, dataset, STAGING.values())
    raw_load.raw_to_staging(warehouse, FIRST_RUN_DATE, LAST_RUN_DATE, dataset.raw_layer)
    return both_staging_tables(warehouse)


def csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new rates and overwrite October's transactions from the CSV export, and return both staging tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    export_dir, _ = run_concurrently(
        spark,
        lambda: restore_csv_export(dataset),
        lambda: import_snapshots(warehouse, dataset, STAGING.values()),
    )
    csv_load.csv_to_staging(warehouse, export_dir, FIRST_RUN_DATE, LAST_RUN_DATE)
    return both_staging_tables(warehouse)


def refresh_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh October from the dataset's staging tables and return the stored mart."""
    warehouse = create_empty_warehouse(spark)
    mart.refresh_global_metrics(
        warehouse, FIRST_RUN_DATE, LAST_RUN_DATE, staging=Dataset(spark, data_dir)
    )
    return warehouse.mart.read()


def backfill_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill October into an empty warehouse from the raw layer and return the mart."""
    warehouse = create_empty_warehouse(spark)
    routes.backfill_from_raw(
        warehouse, FIRST_RUN_DATE, LAST_RUN_DATE, raw=Dataset(spark, data_dir).raw_layer
    )
    return warehouse.mart.read()


def backfill_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill October into an empty warehouse from the CSV export and return the mart."""
    warehouse = create_empty_warehouse(spark)
    routes.backfill_from_csv(
        warehouse,
        restore_csv_export(Dataset(spark, data_dir)),
        FIRST_RUN_DATE,
        LAST_RUN_DATE,
    )
    return warehouse.mart.read()


def main_route_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build October's mart with the main pipeline: topic -> raw -> staging -> mart."""
    warehouse = create_empty_warehouse(spark)
    topic = Dataset(spark, data_dir).topic
    routes.run_main_pipeline(
        warehouse,
        topic,
        new_scratch_path(spark, "stream"),
        FIRST_RUN_DATE,
        LAST_RUN_DATE,
    )
    return warehouse.mart.read()


def direct_route_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build October's mart with the direct pipeline: topic -> staging -> mart."""
    warehouse = create_empty_warehouse(spark)
    topic = Dataset(spark, data_dir).topic
    routes.run_direct_pipeline(
        warehouse,
        topic,
        new_scratch_path(spark, "stream"),
        FIRST_RUN_DATE,
        LAST_RUN_DATE,
    )
    return warehouse.mart.read()


def rerun_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess one day from the raw layer in a seeded warehouse and return the full mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset, *STAGING.values())
    routes.backfill_from_raw(warehouse, RERUN_DATE, raw=dataset.raw_layer)
    return warehouse.mart.read()


def incremental_raw_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire raw layer into the mart in three incremental runs and return the load log."""
    raw_layer = Dataset(spark, data_dir).raw_layer
    warehouse = create_empty_warehouse(spark)
    max_loaded_at = (
        union_all(raw_layer.values()).agg(F.max("loaded_at")).first()[0]
        or INCREMENT_CUTOFFS[0]
    )
    for cutoff in (*INCREMENT_CUTOFFS, max_loaded_at + timedelta(microseconds=1)):
        incremental.load_new_raw_rows(warehouse, cutoff, raw=raw_layer)
    return warehouse.table(incremental.LOAD_LOG).read()


def merge_feeds_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic, raw layer and CSV export into staging, and return the rows with their occurrences per feed."""
    dataset = Dataset(spark, data_dir)
    return feed_merge.merge_feeds(
        create_empty_warehouse(spark),
        dataset.messages,
        dataset.raw(TRANSACTIONS),
        dataset.transaction_lines,
    )


def erase_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests; return daily deleted and retained row counts for raw and staging, plus the full mart."""
    dataset = Dataset(spark, data_dir)
    layers = {"raw": RAW[TRANSACTIONS], "staging": STAGING[TRANSACTIONS]}
    warehouse = create_seeded_warehouse(dataset, *layers.values(), STAGING[RATES])
    erasure.erase_accounts(warehouse, dataset.read("erasure_requests"))

    counts_by_layer = {}
    for layer, spec in layers.items():
        rows = union_with_label(
            "state",
            {"before": dataset.read(spec.name), "after": warehouse.table(spec).read()},
        )
        n_before, n_after = (
            count_if(col("state") == state) for state in ("before", "after")
        )
        by_day = rows.groupBy(
            day_of(spec.day_source or spec.day_column).alias("layer_day")
        )
        counts_by_layer[layer] = by_day.agg(
            (n_before - n_after).alias("n_removed"), n_after.alias("n_kept")
        )
    return union_with_label(
        "layer",
        {
            **counts_by_layer,
            "mart": warehouse.mart.read().withColumnRenamed("date_update", "layer_day"),
        },
    )


def rate_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rate history into the stored rates and return the outcome for each CSV line."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    validated_lines, _ = run_concurrently(
        spark,
        lambda: materialize(validate_csv(dataset.rate_lines, RATES)),
        lambda: import_snapshots(warehouse, dataset, [STAGING[RATES]]),
    )
    csv_load.merge_rates(
        warehouse, select_valid_records(validated_lines, RATES, "line_no")
    )
    return classify_merge_outcomes(validated_lines, dataset.rates)


def quarantine_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from both raw tables and return them with their rejection reasons."""
    warehouse = create_empty_warehouse(spark)
    raw_load.quarantine_raw(warehouse, Dataset(spark, data_dir).raw_layer)
    return warehouse.table(RAW_QUARANTINE).read().drop("loaded_at")


def replay_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reload the recoverable quarantined raw rows, and return them with the repairs made."""
    warehouse = create_empty_warehouse(spark)
    raw_load.quarantine_raw(warehouse, Dataset(spark, data_dir).raw_layer)
    return raw_load.replay_quarantine(warehouse)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid CSV lines and return each with the field that failed validation."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    csv_load.quarantine_csv(
        warehouse, {TRANSACTIONS: dataset.transaction_lines, RATES: dataset.rate_lines}
    )
    return warehouse.table(csv_load.CSV_QUARANTINE).read()
