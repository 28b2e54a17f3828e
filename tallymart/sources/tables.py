"""Date-partitioned Parquet tables in the Spark catalog and their write operations.

All writes are plain ``INSERT`` statements, so Spark's commit protocol controls when files are added and
removed. A table supports one writer at a time; only a rewrite of other partitions may run concurrently.
"""

import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from tallymart.functions.times import Days, day_of, is_in_days
from tallymart.operators.frames import find_missing_rows
from tallymart.schemas import to_ddl
from tallymart.sources.files import Folder

LOAD_ID = "load_id"
FILE_NO = "file_no"
REPLAY_OF = "replay_of"
PROVENANCE_TYPES = {LOAD_ID: "string", FILE_NO: "bigint", REPLAY_OF: "bigint"}

# For writes up to this row count, each date partition fits in a single task.
SMALL_ROW_COUNT = 500_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BACKUP_SUFFIX = "_safety"


class DerivedColumn(NamedTuple):
    """A narrow storage column computed at write time so that readers can avoid scanning a wide column."""

    name: str
    data_type: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and file layout.

    ``day_column`` is the partition column: either one of ``columns`` or a storage column holding the
    date of ``day_source``. ``provenance`` lists additional storage columns that track row lineage.
    Files are sorted by ``sort_keys``; clustered writes also co-locate rows with the same ``spread_keys``.
    ``identity`` lists the stored columns that identify a distinct row.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    day_column: str | None = None
    day_source: str | None = None
    sort_keys: tuple[str, ...] = ()
    spread_keys: tuple[str, ...] = ()
    provenance: tuple[str, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()
    identity: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns in catalog order, with the partition column last."""
        columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name != self.day_column
        }
        columns |= {name: PROVENANCE_TYPES[name] for name in self.provenance}
        columns |= {column.name: column.data_type for column in self.derived}
        if self.day_column:
            columns[self.day_column] = "date"
        return columns

    def with_derived(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            column.name: column.value()
            for column in self.derived
            if column.name not in df.columns
        }
        return df.withColumns(missing_columns) if missing_columns else df


class Table:
    """A warehouse table. Initialization creates the table if needed and registers any existing files."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, location: str
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self.folder = Folder(spark, f"{location}/{spec.name}")
        self._database = database
        self._location = location
        self._data_pattern = f"{spec.day_column}=*" if spec.day_column else "part-*"
        self._register()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the declared columns, pruning partitions to ``days`` if given."""
        return self.read_stored(days).select(*self.spec.columns)

    def read_stored(self, days: Days | None = None) -> DataFrame:
        """Like ``read``, but include the storage columns."""
        # Streams write through a separate session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df
            if days is None
            else df.filter(is_in_days(col(self.spec.day_column), days))
        )

    def has_files(self) -> bool:
        return self.folder.holds(self._data_pattern)

    def is_empty(self) -> bool:
        return not self.has_files() or self.read().isEmpty()

    def day_folder(self, day: date | None) -> Folder:
        return Folder(
            self.spark,
            f"{self.folder.path}/{self.spec.day_column}={day or _NULL_PARTITION}",
        )

    def days(self) -> set[date | None]:
        """Return the partition dates registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (partition[0].partition("=")[2] for partition in partitions)
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` in bytes and ``day`` of each data file without reading its contents."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.folder.path)
        )
        day = regexp_extract(
            "path", f"/{self.spec.day_column}=([^/]+)/[^/]+$", 1
        ).try_cast("date")
        return files_df.select("path", "length", day.alias("day"))

    def count_by_day(self, df: DataFrame) -> dict[date | None, int]:
        """Count the rows of ``df`` by this table's partition date."""
        return dict(
            df.groupBy(day_of(self.spec.day_source or self.spec.day_column))
            .count()
            .collect()
        )

    def append(
        self, df: DataFrame, load_id: str | None = None, n_rows: int | None = None
    ) -> None:
        """Append ``df``, tagging its rows with ``load_id``. Passing ``n_rows`` speeds up small writes."""
        self._insert(self._balanced(self._with_storage_columns(df, load_id), n_rows))

    def append_unshuffled(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` without a shuffle. Best suited to writes that target a single date partition."""
        self._insert(self._with_storage_columns(df, load_id))

    def not_yet_written(self, df: DataFrame, load_id: str) -> DataFrame:
        """Return the rows of a load that a previous, interrupted attempt did not write.

        Uses a multiset difference, so legitimate duplicates within the load are preserved.
        """
        if not self.has_files():
            return df
        days = self.count_by_day(df) if self.spec.day_column else None
        written_df = self.read_stored(days).filter(col(LOAD_ID) == load_id)
        return df.exceptAll(written_df.select(*df.columns))

    def append_absent(self, df: DataFrame, predicate: Column | None = None) -> None:
        """Idempotently append the rows of ``df`` that are not already in the table.

        ``predicate`` filters the existing rows to avoid a full table scan. Every row of ``df`` must satisfy it.
        """
        df = df.select(*self.spec.columns)
        if self.has_files():
            existing_df = (
                self.read_stored()
                if predicate is None
                else self.read_stored().filter(predicate)
            )
            df = find_missing_rows(
                self.spec.with_derived(df),
                existing_df,
                list(self.spec.identity or self.spec.columns),
            )
        self.append(df)

    def overwrite(self, df: DataFrame, keep_tasks: bool = False) -> None:
        """Overwrite the whole table with ``df``. Set ``keep_tasks`` to skip shuffling evenly partitioned input."""
        output_df = self._with_storage_columns(df)
        self._insert(
            self._sorted(output_df) if keep_tasks else self._balanced(output_df),
            overwrite="static",
        )

    def overwrite_days(
        self, df: DataFrame, n_rows: int | None = None, keep_tasks: bool = False
    ) -> None:
        """Overwrite the date partitions present in ``df``. Old files are deleted only after all new ones are written.

        With ``keep_tasks``, the shuffle is skipped and each task writes one file per date it contains.
        """
        output_df = self._with_storage_columns(df)
        self._insert(
            (
                self._sorted(output_df)
                if keep_tasks
                else self._balanced(output_df, n_rows)
            ),
            overwrite="dynamic",
        )

    def replace_days(
        self, df: DataFrame, days: Days, counts: dict[date | None, int] | None = None
    ) -> dict[date | None, int]:
        """Overwrite ``days`` from ``df``, dropping those with no matching rows, and return row counts per day.

        Other partitions are unchanged. ``df`` is evaluated twice, so if it is expensive, cache it or pass exact
        ``counts`` for all of ``days``.
        """
        df = self._with_storage_columns(df).filter(
            is_in_days(col(self.spec.day_column), days)
        )
        counts = (
            self.count_by_day(df)
            if counts is None
            else {day: counts[day] for day in days if counts[day]}
        )
        if counts:
            self.overwrite_days(df, sum(counts.values()))
        for day in self.days().intersection(days).difference(counts):
            self.empty_day(day)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._partition(day)}"
            )
        return {day: counts.get(day, 0) for day in days}

    def clustered_write(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df`` with files that each cover one range of ``spread_keys``.

        Unlike hash partitioning, range partitioning lets a key lookup skip all but one file, and produces
        about one file per task regardless of the number of dates.
        """
        clustered_df = self._with_storage_columns(df).repartitionByRange(
            *self.spec.spread_keys
        )
        self.overwrite_days(clustered_df, keep_tasks=True)

    def reset(self) -> None:
        """Drop the table and its data, then recreate it empty."""
        if self.was_interrupted():
            self.safety_table().clear()
        self.clear()
        self.spark.sql(f"DROP TABLE {self.name}")
        self._register()

    def clear(self) -> None:
        self._insert(
            empty_dataframe(self.spark, dict(self.spark.table(self.name).dtypes)),
            overwrite="static",
        )

    def empty_day(self, day: date | None) -> None:
        """Truncate one date partition, leaving it registered in the catalog."""
        empty_df = empty_dataframe(self.spark, self.spec.stored_columns).drop(
            self.spec.day_column
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._partition(day)} SELECT * FROM {{rows}}",
            rows=empty_df,
        )

    def was_interrupted(self) -> bool:
        """Return whether a rewrite was interrupted. The next ``rewriting`` call recovers its partitions."""
        return Folder(self.spark, f"{self.folder.path}{_BACKUP_SUFFIX}").holds(
            self._data_pattern
        )

    @contextmanager
    def rewriting(self, days: Days | None = None) -> Iterator[DataFrame]:
        """Yield the rows of ``days``, or of the whole table, for the caller to transform and overwrite in place.

        Overwriting a partition is not atomic, and the table holds the only copy of the data. The rows are
        therefore copied to a backup table first, which is cleared only after the ``with`` block succeeds.
        """
        backup = self.safety_table()
        df = self.read_stored(None if days is None else {*days, *backup.days()})
        backup.append(df.exceptAll(backup.read_stored()) if backup.has_files() else df)
        yield backup.read_stored()
        backup.clear()

    def safety_table(self) -> "Table":
        return self.side_table(_BACKUP_SUFFIX, replace(self.spec, sort_keys=()))

    def side_table(self, suffix: str, spec: TableSpec | None = None) -> "Table":
        """Return the auxiliary table ``<name><suffix>``, which uses this table's spec by default."""
        spec = replace(spec or self.spec, name=f"{self.spec.name}{suffix}")
        return Table(self.spark, spec, self._database, self._location)

    def has_side_files(self, suffix: str) -> bool:
        return bool(Folder(self.spark, f"{self.folder.path}{suffix}").data_files())

    def _register(self) -> None:
        self.folder.create()
        partition_clause = (
            f"PARTITIONED BY ({self.spec.day_column})" if self.spec.day_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.spec.stored_columns)}) USING parquet "
            f"{partition_clause} LOCATION {sql_string(self.folder.path)}"
        )
        if self.spec.day_column and self.has_files():
            self.spark.catalog.recoverPartitions(self.name)

    def _with_storage_columns(
        self, df: DataFrame, load_id: str | None = None
    ) -> DataFrame:
        column_exprs = {
            name: lit(load_id if name == LOAD_ID else None).cast(PROVENANCE_TYPES[name])
            for name in self.spec.provenance
            if name not in df.columns
        }
        if self.spec.day_source:
            column_exprs[self.spec.day_column] = day_of(self.spec.day_source)
        df, columns = self.spec.with_derived(df), self.spec.stored_columns
        return df.select(
            *(
                column_exprs[name].alias(name) if name in column_exprs else name
                for name in columns
            )
        )

    def _balanced(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Repartition so that each date is written by few tasks, splitting dates too large for one task.

        Small writes are hash-partitioned: rebalancing would leave one task writing every date's file sequentially.
        """
        partition_columns = [self.spec.day_column] if self.spec.day_column else []
        if partition_columns and n_rows is not None and n_rows <= SMALL_ROW_COUNT:
            return self._sorted(
                df.repartition(
                    self.spark.sparkContext.defaultParallelism, *partition_columns
                )
            )
        return self._sorted(df.hint("rebalance", *partition_columns))

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_keys = [key for key in (self.spec.day_column, *self.spec.sort_keys) if key]
        return df.sortWithinPartitions(*dict.fromkeys(sort_keys)) if sort_keys else df

    def _insert(self, df: DataFrame, overwrite: str | None = None) -> None:
        # Options are set in the SQL statement because DataFrameWriter.insertInto ignores them. Without a unique
        # attempt ID, this write would also commit the completed task output of a previously killed write.
        options = f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        if overwrite:
            options += f", 'partitionOverwriteMode' = '{overwrite}'"
        insert_mode = "OVERWRITE" if overwrite else "INTO"
        df.sparkSession.sql(
            f"INSERT {insert_mode} {self.name} WITH ({options}) SELECT * FROM {{rows}}",
            rows=df,
        )

    def _partition(self, day: date | None) -> str:
        return f"PARTITION ({self.spec.day_column} = {sql_string(str(day)) if day else 'NULL'})"


def empty_dataframe(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
