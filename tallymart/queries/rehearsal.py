"""Shared helpers for the predefined queries: run dates, temporary warehouses and stream replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.operators.frames import union_with_label
from tallymart.plans.imports import import_snapshots
from tallymart.plans.mart import refresh_days
from tallymart.runtime import new_scratch_path, run_concurrently
from tallymart.schemas import RATES, TRANSACTIONS
from tallymart.sources.csv_files import restore_csv_files
from tallymart.sources.dataset import Dataset
from tallymart.sources.tables import TableSpec
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import StreamSettings

FIRST_RUN_DATE = "2022-10-01"
LAST_RUN_DATE = "2022-10-31"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(dataset: Dataset, *specs: TableSpec) -> Warehouse:
    """Create a warehouse with the snapshots in ``specs`` and a mart built from the dataset's staging tables."""
    warehouse = create_empty_warehouse(dataset.spark)
    days = warehouse.mart.count_by_day(dataset.transactions).keys() - {None}
    run_concurrently(
        dataset.spark,
        lambda: import_snapshots(warehouse, dataset, specs),
        lambda: refresh_days(warehouse, days, staging=dataset),
    )
    return warehouse


def drain_stream_settings(spark: SparkSession) -> StreamSettings:
    """Return settings for a new stream that processes all available data and stops, with one state partition per core."""
    n_cores = spark.sparkContext.defaultParallelism
    return StreamSettings(
        new_scratch_path(spark, "stream"), drain=True, state_partitions=n_cores
    )


def replay_topic(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], **options
) -> Warehouse:
    """Run a streaming ``job`` over the dataset's entire topic and return the populated warehouse."""
    warehouse = create_empty_warehouse(spark)
    job(
        warehouse,
        Dataset(spark, data_dir).topic,
        drain_stream_settings(spark),
        **options
    ).awaitTermination()
    return warehouse


def restore_csv_export(dataset: Dataset) -> str:
    """Restore the dataset's archived CSV lines as files in a new directory and return its path."""
    export_dir = new_scratch_path(dataset.spark, "export")
    run_concurrently(
        dataset.spark,
        lambda: restore_csv_files(dataset.rate_lines, RATES, export_dir),
        lambda: restore_csv_files(dataset.transaction_lines, TRANSACTIONS, export_dir),
    )
    return export_dir


def both_staging_tables(warehouse: Warehouse) -> DataFrame:
    """Union both staging tables, labeled by ``target_table``. The rate timestamp is renamed to ``rate_dt``."""
    rates = warehouse.read_staging(RATES).withColumnRenamed("date_update", "rate_dt")
    return union_with_label(
        "target_table",
        {TRANSACTIONS.name: warehouse.read_staging(TRANSACTIONS), RATES.name: rates},
    )
