"""Replace selected data files with new files containing the same rows, without rewriting whole partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tallymart.sources.tables import Table, TableSpec

_INCOMING = "_incoming"
_SUPERSEDED = "_superseded"


def swap_files(table: Table, old_files_df: DataFrame, df: DataFrame) -> None:
    """Replace the files in ``old_files_df`` (``day``, ``file_name``) with one file per task and day of ``df``.

    New files are staged in an auxiliary table, then a single journal file listing the old files commits the
    swap. ``finish_swap`` rolls back a swap interrupted before the commit and completes one interrupted after it.
    """
    finish_swap(table)
    table.side_table(_INCOMING).overwrite(df, keep_tasks=True)
    _journal_table(table).append_unshuffled(old_files_df.coalesce(1))
    finish_swap(table)


def finish_swap(table: Table) -> None:
    """Complete a committed swap or roll back an uncommitted one. Safe to retry after a failure at any point.

    Spark can only truncate a whole partition, so retained files are temporarily moved alongside the staged
    files. They are only renamed, never read or rewritten.
    """
    if not table.has_side_files(_INCOMING) and not table.has_side_files(_SUPERSEDED):
        return
    journal = _journal_table(table)
    incoming = table.side_table(_INCOMING)
    for day, old_files in (
        journal.read().groupBy("day").agg(collect_set("file_name")).toLocalIterator()
    ):
        partition_dir = table.day_folder(day)
        incoming_dir = incoming.day_folder(day)
        existing_files = partition_dir.data_files()
        if existing_files.intersection(old_files):
            incoming_dir.take(partition_dir, existing_files.difference(old_files))
            table.empty_day(day)
        partition_dir.take(incoming_dir, incoming_dir.data_files())
    journal.clear()
    incoming.clear()


def _journal_table(table: Table) -> Table:
    return table.side_table(
        _SUPERSEDED, TableSpec(table.spec.name, {"day": "date", "file_name": "string"})
    )
