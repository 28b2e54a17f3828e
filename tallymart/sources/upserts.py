"""Upsert tables with one current row per key, backed by an append-only Parquet change log."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    struct,
)

from tallymart.functions.times import Days
from tallymart.sources.files import FILE_OPEN_COST_BYTES
from tallymart.sources.tables import Table, TableSpec

VERSION = "version"
DELETED = "is_deleted"


@dataclass(frozen=True)
class UpsertSpec:
    """A table spec and its primary key columns. A key must never move to a different date partition."""

    table: TableSpec
    keys: tuple[str, ...]

    @property
    def log(self) -> TableSpec:
        """The spec of the change log table, ``<name>_log``, which stores every version of every row."""
        columns = {**self.table.columns, VERSION: "bigint", DELETED: "boolean"}
        return replace(self.table, name=f"{self.table.name}_log", columns=columns)


class UpsertTable:
    """A merge-on-read table: upserts append rows with an increasing version, and reads take the latest per key.

    Write cost depends only on the rows written, not on table size. Upserts never replace files, so a failure
    cannot lose data. Writing the same version again is idempotent, which makes replays safe.
    """

    def __init__(self, log: Table, spec: UpsertSpec):
        self.log = log
        self.spec = spec

    def create_view(self, name: str) -> None:
        """Create the view ``name``, which exposes the current rows to SQL clients."""
        window_spec = (
            f"PARTITION BY {', '.join(self.spec.keys)} ORDER BY {VERSION} DESC"
        )
        self.log.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(self.spec.table.columns)} "
            f"FROM (SELECT *, row_number() OVER ({window_spec}) AS age FROM {self.log.name}) "
            f"WHERE age = 1 AND NOT {DELETED}"
        )

    def upsert(self, df: DataFrame, version: int, keep_tasks: bool = False) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``is_deleted`` is true are tombstones.

        Set ``keep_tasks`` to skip the shuffle when ``df`` is already well partitioned.
        """
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        append = self.log.append_unshuffled if keep_tasks else self.log.append
        append(
            df.withColumns({VERSION: lit(version).cast("bigint"), DELETED: is_deleted})
        )

    def read(self, days: Days | None = None, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot just before version ``before`` was written."""
        return self.current(self.entries(days, before))

    def entries(self, days: Days | None = None, before: int | None = None) -> DataFrame:
        """Return all stored row versions. Filter them by key before passing them to ``current``."""
        log_df = self.log.read(days)
        if self.log.was_interrupted():
            log_df = log_df.unionByName(self.log.safety_table().read(days))
        return log_df if before is None else log_df.filter(col(VERSION) < before)

    def current(self, log_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the latest row per key in ``log_df``, excluding deleted keys."""
        return (
            self._newest(log_df)
            .filter(~col(DELETED))
            .select(*self.spec.table.columns, *extra_columns)
        )

    def is_empty(self) -> bool:
        return not self.log.has_files() and not self.log.was_interrupted()

    def last_version(self) -> int:
        """Return the highest version written, or -1 if there is none."""
        return (
            -1
            if self.is_empty()
            else self.entries().agg(coalesce(F.max(VERSION), lit(-1))).first()[0]
        )

    def is_fragmented(self) -> bool:
        """Return whether opening the excess files (beyond one per partition) costs more than scanning all the data.

        Compacting only past this threshold keeps the amortized cost per upsert constant as the table grows.
        """
        n_excess_files = count("*") - count_distinct(struct("day"))
        return bool(
            self.log.files()
            .agg(n_excess_files * FILE_OPEN_COST_BYTES > F.sum("length"))
            .first()[0]
        )

    def compact(self) -> None:
        """Compact the log files and drop superseded row versions.

        The latest version is not merged because a stream may still replay it. Tombstones are retained for one
        compaction longer than the rows they delete, so an interrupted compaction cannot restore those rows.
        """
        with self.log.rewriting() as log_df:
            is_latest_version = col(VERSION) == log_df.agg(F.max(VERSION)).scalar()
            compacted_df = self._newest(log_df.filter(~is_latest_version)).filter(
                ~col(DELETED) | (col("n_entries") > 1)
            )
            self.log.overwrite(
                compacted_df.drop("n_entries").unionByName(
                    log_df.filter(is_latest_version).distinct()
                )
            )

    def _newest(self, log_df: DataFrame) -> DataFrame:
        agg_exprs = (
            max_by(name, VERSION).alias(name)
            for name in self.log.spec.columns
            if name not in self.spec.keys
        )
        return log_df.groupBy(*self.spec.keys).agg(
            *agg_exprs, count("*").alias("n_entries")
        )
