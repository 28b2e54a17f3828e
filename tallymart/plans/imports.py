"""Import snapshots from another system into a warehouse."""

from collections.abc import Iterable
from functools import partial

from tallymart.runtime import run_concurrently
from tallymart.sources.dataset import Dataset
from tallymart.sources.tables import Table, TableSpec
from tallymart.sources.warehouse import RAW, STAGING, Warehouse

SNAPSHOT_TABLES = (*RAW.values(), *STAGING.values())


def import_snapshots(
    warehouse: Warehouse,
    dataset: Dataset,
    specs: Iterable[TableSpec] = SNAPSHOT_TABLES,
    clustered: bool = False,
) -> None:
    """Copy each snapshot, unchanged, into the table of the same name.

    Partitions present in a snapshot are overwritten, so the import is idempotent. ``clustered``
    distributes rows across files by the table's keys, at the cost of a sampling pass.
    """

    def import_table(table: Table) -> None:
        snapshot_df = dataset.read(table.spec.name)
        if clustered:
            table.clustered_write(snapshot_df)
        else:
            table.overwrite_days(snapshot_df, snapshot_df.count())

    run_concurrently(
        warehouse.spark,
        *(partial(import_table, warehouse.table(spec)) for spec in specs)
    )
