"""Builders for small synthetic test data and helpers for comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tallymart.queries import sql
from tallymart.sources.dataset import SNAPSHOTS
from tallymart.sources.tables import Table

OCT_1 = date(2022, 10, 1)
OCT_2 = date(2022, 10, 2)
OCT_3 = date(2022, 10, 3)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_transaction_record(**overrides) -> dict:
    """Build the producer payload for a completed transaction, omitting fields set to ``ABSENT``."""
    record = {
        "operation_id": "a1",
        "account_number_from": 1,
        "account_number_to": 2,
        "currency_code": 410,
        "country": "nowhere",
        "status": "done",
        "transaction_type": "transfer",
        "amount": 100,
        "transaction_dt": "2022-10-01 10:00:00",
    }
    return {
        name: value
        for name, value in (record | overrides).items()
        if value is not ABSENT
    }


def make_rate_record(**overrides) -> dict:
    record = {
        "date_update": "2022-10-01",
        "currency_code": 410,
        "currency_code_with": 420,
        "currency_with_div": 2,
    }
    return {
        name: value
        for name, value in (record | overrides).items()
        if value is not ABSENT
    }


def make_transaction_message(**overrides) -> str:
    return json.dumps(
        {"object_type": "TRANSACTION", "payload": make_transaction_record(**overrides)}
    )


def make_rate_message(**overrides) -> str:
    return json.dumps(
        {"object_type": "CURRENCY", "payload": make_rate_record(**overrides)}
    )


def transaction(**overrides) -> dict:
    """Build a staging transaction row. The business date defaults to the date of ``transaction_dt``."""
    row = make_transaction_record(**overrides)
    timestamp = parse_timestamp(row["transaction_dt"])
    return {
        "date_update": timestamp and timestamp.date(),
        **row,
        "transaction_dt": timestamp,
    }


def rate(
    timestamp: str | None, from_code: int | None, to_code: int | None, value: str | None
) -> dict:
    fields = {
        "currency_code": from_code,
        "currency_code_with": to_code,
        "currency_with_div": value and Decimal(value),
    }
    return {"date_update": parse_timestamp(timestamp), **fields}


def make_raw_rows(
    messages: Iterable[str | None],
    loaded_at: str | None = "2022-10-01 12:00",
    first_id: int = 1,
) -> list[dict]:
    return [
        {"id": row_id, "raw_json": message, "loaded_at": parse_timestamp(loaded_at)}
        for row_id, message in enumerate(messages, first_id)
    ]


def make_topic_rows(
    messages: Iterable[str | None], first_offset: int = 0
) -> list[dict]:
    return [
        {
            "partition_no": 0,
            "offset_no": offset,
            "received_at": parse_timestamp("2022-10-01 12:00"),
            "message": message,
        }
        for offset, message in enumerate(messages, first_offset)
    ]


def make_arrow_table(snapshot: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in SNAPSHOTS[snapshot].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, snapshot: str, rows: list[dict]) -> DataFrame:
    columns = SNAPSHOTS[snapshot]
    return spark.createDataFrame(
        make_arrow_table(snapshot, rows), ", ".join(map(" ".join, columns.items()))
    )


def transactions(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, "staging_transactions", list(rows))


def rates(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, "staging_currencies", list(rows))


def write_dataset(folder: Path, **snapshots: list[dict]) -> str:
    """Write one Parquet file per snapshot. Omitted snapshots are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for name in SNAPSHOTS:
        pq.write_table(
            make_arrow_table(name, snapshots.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each snapshot."""
    connection = duckdb.connect()
    for name in SNAPSHOTS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_matches_statement(result_df, sql.load_statement(query_name), data_dir)


def assert_matches_statement(
    result_df: DataFrame, statement: str, data_dir: str
) -> None:
    """Assert that columns and rows match DuckDB's: doubles to a relative tolerance of 1e-9, other types exactly."""
    cursor = connect_duckdb(data_dir).execute(statement)
    assert result_df.columns == [column[0] for column in cursor.description]
    double_indices = [
        i for i, (_, data_type) in enumerate(result_df.dtypes) if data_type == "double"
    ]

    def exact_values(row: tuple) -> tuple:
        return tuple(value for i, value in enumerate(row) if i not in double_indices)

    def double_values(rows: list[tuple]) -> list[float | None]:
        return [
            row[i]
            for row in sorted(rows, key=lambda row: repr(exact_values(row)))
            for i in double_indices
        ]

    actual_rows = result_df.collect()
    expected_rows = cursor.fetchall()
    actual = bag(map(exact_values, actual_rows))
    expected = bag(map(exact_values, expected_rows))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    assert double_values(actual_rows) == pytest.approx(
        double_values(expected_rows), rel=1e-9
    )


def data_files(table: Table) -> set[str]:
    """Return the table's data files as ``partition_dir/file_name`` paths."""
    return {"/".join(path.split("/")[-2:]) for path in table.read().inputFiles()}


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return ``rows`` instrumented to increment ``read_counter`` each time a job reads a row."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return rows.filter(
        udf(increment_counter, "boolean", useArrow=False).asNondeterministic()()
    )


class InjectedFailure(Exception):
    """Raised to simulate a crash."""


def fail_once(
    monkeypatch,
    method_name: str,
    table_name: str,
    after_writing: bool = False,
    table_cls: type = Table,
) -> None:
    """Make the next call to a ``Table`` method fail for one table, either before or after the method runs."""
    original = getattr(table_cls, method_name)
    failure_pending = [True]

    def inject_failure(table: Table, *args, **kwargs):
        if table.spec.name != table_name or not failure_pending:
            return original(table, *args, **kwargs)
        failure_pending.clear()
        if after_writing:
            original(table, *args, **kwargs)
        raise InjectedFailure(table_name)

    monkeypatch.setattr(table_cls, method_name, inject_failure)
