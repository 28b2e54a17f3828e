"""Maintain the ``operation_state`` table, which holds each operation's latest known status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tallymart.operators.operations import get_latest_reports
from tallymart.schemas import TIME
from tallymart.sources.tables import TableSpec
from tallymart.sources.upserts import VERSION, UpsertSpec
from tallymart.sources.warehouse import Warehouse

OPERATION_STATE = UpsertSpec(
    TableSpec(
        "operation_state",
        {
            "operation_id": "string",
            "status": "string",
            "amount": "bigint",
            "transaction_dt": TIME,
            "action": "string",
        },
    ),
    keys=("operation_id",),
)


def merge_status_reports(warehouse: Warehouse, transactions: DataFrame) -> int:
    """Upsert the latest status report for each operation and return the version of this merge.

    New operations are inserted. Existing ones are updated only by a strictly later report, so merging
    the same rows again writes nothing.
    """
    state_table = warehouse.upsert_table(OPERATION_STATE)
    version = state_table.last_version() + 1
    existing_df = (
        state_table.entries()
        .groupBy("operation_id")
        .agg(F.max("transaction_dt").alias("known_until"))
    )
    is_new = isnull("known_until")
    changes_df = (
        get_latest_reports(transactions)
        .join(existing_df, "operation_id", "left")
        .filter(is_new | (col("transaction_dt") > col("known_until")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    state_table.upsert(changes_df, version, keep_tasks=True)
    return version


def state_after_merge(warehouse: Warehouse, version: int) -> DataFrame:
    """Return all operations as of merge ``version``, with that merge's ``action``: inserted, updated or kept."""
    state_table = warehouse.upsert_table(OPERATION_STATE)
    snapshot_df = state_table.current(state_table.entries(before=version + 1), VERSION)
    action = when(col(VERSION) == version, col("action")).otherwise("kept")
    return snapshot_df.withColumn("action", action).drop(VERSION)
