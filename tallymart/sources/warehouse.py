"""Warehouse tables for the raw, staging and mart layers, stored under a single location."""

import hashlib
from abc import ABC, abstractmethod
from functools import partial
from typing import Generic, TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

from tallymart.functions.times import Days
from tallymart.operators.raw_records import RECORD_DAY, shown_day
from tallymart.schemas import (
    MART_COLUMNS,
    RATE_COLUMNS,
    RATES,
    RAW_COLUMNS,
    RECORD_KINDS,
    TIME,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    RecordKind,
)
from tallymart.sources.file_swap import finish_swap
from tallymart.sources.files import Folder
from tallymart.sources.tables import (
    FILE_NO,
    LOAD_ID,
    REPLAY_OF,
    DerivedColumn,
    Table,
    TableSpec,
    sql_string,
)
from tallymart.sources.upserts import UpsertSpec, UpsertTable

RAW = {
    kind: TableSpec(
        f"raw_{kind.name}",
        RAW_COLUMNS,
        day_column="load_day",
        day_source="loaded_at",
        sort_keys=(RECORD_DAY, "id"),
        spread_keys=("load_day", RECORD_DAY, "id"),
        provenance=(LOAD_ID, REPLAY_OF),
        derived=(DerivedColumn(RECORD_DAY, "date", partial(shown_day, kind)),),
    )
    for kind in RECORD_KINDS
}
STAGING = {
    TRANSACTIONS: TableSpec(
        "staging_transactions",
        TRANSACTION_COLUMNS,
        day_column="date_update",
        sort_keys=("date_update", "operation_id"),
        spread_keys=("date_update", "operation_id"),
        provenance=(LOAD_ID, FILE_NO),
    ),
    RATES: TableSpec(
        "staging_currencies",
        RATE_COLUMNS,
        day_column="rate_date",
        day_source="date_update",
        sort_keys=("date_update", "currency_code"),
        spread_keys=("date_update", "currency_code", "currency_code_with"),
        provenance=(LOAD_ID,),
    ),
}
MART = TableSpec(
    "global_metrics",
    MART_COLUMNS,
    day_column="date_update",
    sort_keys=("date_update", "currency_from"),
    spread_keys=("date_update", "currency_from"),
)
LAYERS = (*RAW.values(), *STAGING.values(), MART)

_ERROR_COLUMNS = {"reason": "string", "bad_field": "string"}
RAW_QUARANTINE = TableSpec(
    "quarantine_raw",
    {
        "source_table": "string",
        "id": "bigint",
        **_ERROR_COLUMNS,
        "raw_json": "string",
        "loaded_at": TIME,
    },
    sort_keys=("loaded_at",),
    identity=("source_table", "id", "loaded_at"),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {"file_name": "string", **_ERROR_COLUMNS, "line_text": "string"},
    provenance=(LOAD_ID,),
    derived=(
        DerivedColumn("line_digest", "binary", lambda: unhex(sha2("line_text", 256))),
    ),
    identity=("file_name", "line_digest"),
)
DEAD_LETTERS = TableSpec(
    "dead_letters",
    {
        "partition_no": "bigint",
        "offset_no": "bigint",
        **_ERROR_COLUMNS,
        "message": "string",
    },
    provenance=(LOAD_ID,),
    identity=("partition_no", "offset_no"),
)

AnyTable = TypeVar("AnyTable")


class Layers(ABC, Generic[AnyTable]):
    """Storage-agnostic access to the tables that loads write to. Each table is created on first use."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, AnyTable] = {}

    def table(self, spec: TableSpec) -> AnyTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = self._open(spec)
        return self._tables[spec.name]

    def raw(self, kind: RecordKind) -> AnyTable:
        return self.table(RAW[kind])

    def staging(self, kind: RecordKind) -> AnyTable:
        return self.table(STAGING[kind])

    @property
    def mart(self) -> AnyTable:
        return self.table(MART)

    def read_staging(self, kind: RecordKind, days: Days | None = None) -> DataFrame:
        return self.staging(kind).read(days)

    def read_raw_layer(self) -> dict[RecordKind, DataFrame]:
        return {kind: self.raw(kind).read() for kind in RECORD_KINDS}

    @abstractmethod
    def _open(self, spec: TableSpec) -> AnyTable:
        """Return the table for ``spec``, creating it if it does not exist."""


class Warehouse(Layers[Table]):
    """The tables under ``location``, registered in the session's catalog under ``database``.

    With a shared metastore they remain visible to other SQL clients; without one, each new session registers
    the existing files again.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        super().__init__(spark)
        self.location = Folder(spark, location).path
        self.database = (
            database
            or f"tallymart_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_string(self.location)}"
        )
        if (
            database
            and Folder(
                spark, unquote(spark.catalog.getDatabase(database).locationUri)
            ).path
            != self.location
        ):
            raise ValueError(
                f"The database {database} already exists at another location"
            )

    def upsert_table(self, spec: UpsertSpec) -> UpsertTable:
        table = UpsertTable(self.table(spec.log), spec)
        table.create_view(f"`{self.database}`.`{spec.table.name}`")
        return table

    def _open(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.database, self.location)


def create_layers(
    spark: SparkSession, location: str, reset: bool = False, database: str | None = None
) -> Warehouse:
    """Create the raw, staging and mart tables. Existing data is preserved unless ``reset`` is set."""
    warehouse = Warehouse(spark, location, database)
    for spec in LAYERS:
        table = warehouse.table(spec)
        if reset:
            finish_swap(table)
            table.reset()
    return warehouse
