"""Warehouse layers backed by SQL database tables, used as sinks by the ingest streams and daily loads.

Spark's JDBC writer commits each task separately. To make writes atomic, rows are first written in parallel
to a temporary table, then inserted into the target table in a single database transaction.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.times import Days, day_of, is_in_days
from tallymart.operators.frames import find_missing_rows
from tallymart.runtime import cached
from tallymart.schemas import RAW_COLUMNS
from tallymart.sources.jdbc import Database
from tallymart.sources.tables import TableSpec, empty_dataframe
from tallymart.sources.warehouse import Layers

# Tracks the loads committed to each table. A load ID is recorded in the same transaction as its rows.
_LEDGER = "stored_loads"
_LEDGER_COLUMNS = '"table_name" VARCHAR(128), "load_id" VARCHAR(128), PRIMARY KEY ("table_name", "load_id")'


class DatabaseTable:
    """JDBC equivalent of ``Table``. The table is created on initialization if it does not exist."""

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._database = database
        self._time_column = spec.day_source or spec.day_column
        self._is_raw = spec.columns == RAW_COLUMNS
        if self._is_raw:
            database.create_raw_table(spark, spec.name)
        else:
            database.append(empty_dataframe(spark, spec.columns), spec.name)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only ``days`` with one connection per day. Full raw reads are split by ID range."""
        if days is None and self._is_raw:
            return self._database.read_raw(self.spark, self.spec.name)
        predicates = (
            None
            if days is None
            else [self._on_day(day) for day in set(days)] or ["1 = 0"]
        )
        df = self._database.read(self.spark, self.spec.name, predicates)
        return df.select(
            *(
                col(name).cast(data_type)
                for name, data_type in self.spec.columns.items()
            )
        )

    def is_empty(self) -> bool:
        return self._database.read(self.spark, self.spec.name).isEmpty()

    def append(
        self, df: DataFrame, load_id: str | None = None, n_rows: int | None = None
    ) -> None:
        """Append ``df`` atomically. The database rejects a ``load_id`` already committed to this table."""
        ledger_inserts = (
            [
                f"INSERT INTO {_LEDGER} VALUES ({_sql_literal(self.spec.name)}, {_sql_literal(load_id)})"
            ]
            if load_id
            else []
        )
        with self._uploaded(df) as insert_sql:
            if insert_sql:
                self._database.execute(self.spark, *ledger_inserts, insert_sql)

    # Database tables have no storage columns or file layout to manage.
    read_stored = read
    append_unshuffled = append

    def not_yet_written(self, df: DataFrame, load_id: str) -> DataFrame:
        """Return ``df``, or an empty DataFrame if a previous attempt already committed ``load_id``."""
        load_predicate = f'"table_name" = {_sql_literal(self.spec.name)} AND "load_id" = {_sql_literal(load_id)}'
        return (
            df
            if self._database.read(self.spark, _LEDGER, [load_predicate]).isEmpty()
            else df.limit(0)
        )

    def append_absent(self, df: DataFrame, predicate: Column | None = None) -> None:
        """Idempotently append the rows of ``df`` that are not already in the table."""
        existing_df = (
            self.read() if predicate is None else self.read().filter(predicate)
        )
        key_columns = self.spec.identity or self.spec.columns
        incoming_df, existing_df = map(
            self.spec.with_derived, (df.select(*self.spec.columns), existing_df)
        )
        self.append(find_missing_rows(incoming_df, existing_df, list(key_columns)))

    def replace_days(self, df: DataFrame, days: Days) -> dict[date | None, int]:
        """Overwrite ``days`` with the matching rows of ``df`` in one transaction and return row counts per day."""
        day = day_of(self._time_column)
        df = df.filter(is_in_days(day, days))
        counts = dict(df.groupBy(day).count().collect())
        with self._uploaded(df) as insert_sql:
            deletes = (
                f"DELETE FROM {self.spec.name} WHERE {self._on_day(day)}"
                for day in days
            )
            self._database.execute(self.spark, *deletes, *filter(None, [insert_sql]))
        return {day: counts.get(day, 0) for day in days}

    @contextmanager
    def _uploaded(self, df: DataFrame) -> Iterator[str | None]:
        """Stage ``df`` in a temporary table and yield the INSERT for the target, or None if ``df`` is empty."""
        with cached(df.select(*self.spec.columns)) as cached_df:
            if not (n_rows := cached_df.count()):
                yield None
                return
            temp_table = f"upload_{uuid.uuid4().hex}"
            columns = ", ".join(f'"{name}"' for name in self.spec.columns)
            try:
                self._database.append(cached_df, temp_table)
                # A task that fails just after committing is retried, which would duplicate its rows.
                if (
                    self._database.read(
                        self.spark, f"(SELECT COUNT(*) AS n FROM {temp_table}) sizes"
                    ).first()[0]
                    != n_rows
                ):
                    raise RuntimeError(
                        f"Rows for {self.spec.name} were uploaded twice; none were stored, so run again"
                    )
                yield f"INSERT INTO {self.spec.name} ({columns}) SELECT {columns} FROM {temp_table}"
            finally:
                if self._database.has_table(self.spark, temp_table):
                    self._database.execute(self.spark, f"DROP TABLE {temp_table}")

    def _on_day(self, day: date | None) -> str:
        column = f'"{self._time_column}"'
        if day is None:
            return f"{column} IS NULL"
        if self.spec.day_source is None:
            return f"{column} = {{d '{day}'}}"
        return f"{column} BETWEEN {{ts '{day} 00:00:00'}} AND {{ts '{day} 23:59:59.999999'}}"


class DatabaseLayers(Layers[DatabaseTable]):
    """Drop-in replacement for ``Warehouse`` in both ingest streams, the daily raw load and the mart refresh."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__(spark)
        self._database = database
        database.create_table(spark, _LEDGER, _LEDGER_COLUMNS)

    def _open(self, spec: TableSpec) -> DatabaseTable:
        return DatabaseTable(self.spark, self._database, spec)


def _sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
