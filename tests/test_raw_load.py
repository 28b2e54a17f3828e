"""Tests for daily, date-range and incremental loads from the raw layer into staging and the mart."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymart.operators.metrics import global_metrics
from tallymart.operators.raw_records import parse_raw
from tallymart.plans.imports import import_snapshots
from tallymart.plans.incremental import LOAD_LOG, load_new_raw_rows
from tallymart.plans.raw_load import quarantine_raw, raw_to_staging, replay_quarantine
from tallymart.plans.routes import backfill_from_raw
from tallymart.schemas import RATES, RECORD_KINDS, TRANSACTIONS
from tallymart.sources.dataset import Dataset
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import MART, RAW, RAW_QUARANTINE, STAGING, Warehouse
from tests.builders import (
    OCT_1,
    OCT_2,
    OCT_3,
    InjectedFailure,
    assert_matches_sql,
    parse_timestamp,
    bag,
    data_files,
    fail_once,
    make_dataframe,
    rate,
    make_rate_message,
    rates,
    make_raw_rows,
    transaction,
    make_transaction_message,
    make_transaction_record,
    transactions,
)


def collect_warehouse_rows(warehouse: Warehouse) -> list:
    return [bag(warehouse.table(spec).read()) for spec in (*STAGING.values(), MART)]


def corrupt_column(table: Table, column_name: str) -> None:
    """Deliberately corrupt one column in the table's files, so that any job that reads it fails."""
    for path in Path(table.folder.path.removeprefix("file:")).rglob("part-*"):
        parquet_file = pq.ParquetFile(path)
        column_chunk = parquet_file.metadata.row_group(0).column(
            parquet_file.schema.names.index(column_name)
        )
        with path.open("r+b") as handle:
            handle.seek(
                column_chunk.dictionary_page_offset or column_chunk.data_page_offset
            )
            handle.write(bytes(column_chunk.total_compressed_size))
        path.with_name(f".{path.name}.crc").unlink()


def test_overwrites_partitions_in_both_staging_tables_even_with_no_rows(
    spark, warehouse
):
    stale_rows = [
        transaction(amount=-1, transaction_dt=str(day)) for day in (OCT_1, OCT_2, OCT_3)
    ]
    warehouse.staging(TRANSACTIONS).append(transactions(spark, *stale_rows))
    warehouse.staging(RATES).append(
        rates(spark, rate("2022-10-01 09:00", 410, 420, "2"), rate(None, 410, 420, "2"))
    )
    messages = [
        make_transaction_message(),
        make_transaction_message(),
        make_transaction_message(amount="many"),
        "made-up garbage",
    ]
    warehouse.raw(TRANSACTIONS).append(
        make_dataframe(spark, "raw_transactions", make_raw_rows(messages))
    )
    untouched_files = {
        file for file in data_files(warehouse.staging(TRANSACTIONS)) if "10-03" in file
    }

    for _ in range(2):
        report = raw_to_staging(warehouse, OCT_1, OCT_2)
        assert report == {
            "staging_transactions": {OCT_1: 2, OCT_2: 0},
            "staging_currencies": {OCT_1: 0, OCT_2: 0},
        }
        assert bag(warehouse.read_staging(TRANSACTIONS), "date_update", "amount") == {
            (OCT_1, 100): 2,
            (OCT_3, -1): 1,
        }
        assert bag(warehouse.read_staging(RATES), "date_update") == {(None,): 1}
        quarantined = bag(warehouse.table(RAW_QUARANTINE).read(), "id", "reason")
        assert quarantined == bag([(3, "bad_value"), (4, "invalid_json")])
    assert untouched_files < data_files(warehouse.staging(TRANSACTIONS))


@pytest.mark.parametrize("last, from_snapshot", [(None, False), ("2022-10-31", True)])
def test_any_load_quarantines_invalid_dates_once(spark, warehouse, last, from_snapshot):
    timestamps = [
        "2022-10-32 10:00:00",
        "2022-13-01",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2022-02-30",
        "2021-01-01 25:00",
    ]
    raw_df = make_dataframe(
        spark,
        "raw_transactions",
        make_raw_rows(make_transaction_message(transaction_dt=ts) for ts in timestamps),
    )
    warehouse.raw(TRANSACTIONS).append(raw_df)
    for _ in range(2):
        raw_to_staging(
            warehouse, OCT_1, last, {TRANSACTIONS: raw_df} if from_snapshot else None
        )
        assert bag(warehouse.table(RAW_QUARANTINE).read(), "id") == bag(
            zip(range(1, 6))
        )


def test_daily_load_does_not_read_other_days_or_quarantined_json(spark, warehouse):
    raw_table = warehouse.raw(TRANSACTIONS)
    quarantine_table = warehouse.table(RAW_QUARANTINE)
    other_day_message = make_transaction_message(transaction_dt="2022-10-02")
    raw_table.append(
        make_dataframe(
            spark,
            "raw_transactions",
            make_raw_rows([other_day_message] * 3, "2022-10-02"),
        )
    )
    corrupt_column(raw_table, "raw_json")
    late_messages = [
        make_transaction_message(amount=5),
        other_day_message,
        make_transaction_message(transaction_dt=None),
    ]
    raw_table.append(
        make_dataframe(
            spark,
            "raw_transactions",
            make_raw_rows(late_messages, "2022-12-24", first_id=10),
        )
    )

    raw_to_staging(warehouse, OCT_1)
    corrupt_column(quarantine_table, "raw_json")
    raw_to_staging(warehouse, OCT_1)
    assert bag(warehouse.read_staging(TRANSACTIONS), "amount") == bag([(5,)])
    assert bag(quarantine_table.read(), "id", "reason") == bag([(12, "no_time")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        raw_to_staging(warehouse, OCT_2)


def test_quarantine_raw_is_idempotent(spark, warehouse, awkward_dir):
    for _ in range(2):
        quarantine_raw(warehouse, Dataset(spark, awkward_dir).raw_layer)
    assert_matches_sql(
        warehouse.table(RAW_QUARANTINE).read().drop("loaded_at"),
        "quarantine_raw_records",
        awkward_dir,
    )


def test_retried_range_backfill_matches_out_of_order_daily_loads(
    spark, warehouse, tmp_path, awkward_dir, monkeypatch
):
    raw_layer = Dataset(spark, awkward_dir).raw_layer
    daily_warehouse = Warehouse(spark, tmp_path / "day by day")
    for day in (OCT_2, OCT_3, OCT_1):
        backfill_from_raw(daily_warehouse, day, raw=raw_layer)

    fail_once(monkeypatch, "overwrite_days", "staging_currencies")
    with pytest.raises(InjectedFailure):
        backfill_from_raw(warehouse, OCT_1, OCT_3, raw=raw_layer)
    assert warehouse.mart.read().isEmpty()
    backfill_from_raw(warehouse, OCT_1, OCT_3, raw=raw_layer)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(daily_warehouse)


def test_incremental_loads_match_full_rebuild_despite_failures(
    spark, warehouse, awkward_dir, monkeypatch
):
    dataset = Dataset(spark, awkward_dir)
    import_snapshots(warehouse, dataset, RAW.values())
    fail_once(monkeypatch, "overwrite_days", "global_metrics")
    with pytest.raises(InjectedFailure):
        load_new_raw_rows(warehouse, parse_timestamp("2022-10-11"))
    load_new_raw_rows(warehouse, parse_timestamp("2022-10-11"))
    load_new_raw_rows(warehouse, parse_timestamp("2022-10-11"))
    fail_once(monkeypatch, "append", "staging_currencies")
    with pytest.raises(InjectedFailure):
        load_new_raw_rows(warehouse, parse_timestamp("2022-10-21"))
    load_new_raw_rows(warehouse, parse_timestamp("2030-01-01"))

    staging_dfs = [parse_raw(dataset.raw(kind), kind) for kind in RECORD_KINDS]
    assert collect_warehouse_rows(warehouse) == [
        *map(bag, staging_dfs),
        bag(global_metrics(*staging_dfs)),
    ]
    assert_matches_sql(
        warehouse.table(LOAD_LOG).read(), "incremental_raw_to_mart", awkward_dir
    )


def test_incremental_load_rewrites_only_affected_partitions(spark, warehouse):
    on_time_rows = make_raw_rows(
        [
            make_transaction_message(),
            make_transaction_message(transaction_dt="2022-10-02"),
        ],
        "2022-10-02",
    )
    late_rows = make_raw_rows(
        [make_transaction_message(amount=5)], "2022-10-09", first_id=3
    )
    warehouse.raw(TRANSACTIONS).append(
        make_dataframe(spark, "raw_transactions", on_time_rows + late_rows)
    )
    load_new_raw_rows(warehouse, parse_timestamp("2022-10-09"))
    files_before = data_files(warehouse.mart)
    load_new_raw_rows(warehouse, parse_timestamp("2022-10-10"))
    assert bag(warehouse.mart.read(), "date_update", "amount_total") == bag(
        [(OCT_1, 105), (OCT_2, 100)]
    )
    assert {
        file.split("/")[0] for file in files_before & data_files(warehouse.mart)
    } == {"date_update=2022-10-02"}


def test_replay_repairs_unambiguous_records_once(spark, warehouse):
    # These malformed messages are synthetic test data.
    repairable_messages = {
        "single_quotes,type_case": make_transaction_message()
        .replace('"', "'")
        .replace("TRANSACTION", "Transaction"),
        "payload_as_text": json.dumps(
            {
                "object_type": "TRANSACTION",
                "payload": json.dumps(make_transaction_record()),
            }
        ),
        "day_first_time": make_transaction_message(
            transaction_dt="01.10.2022 10:00:00"
        ),
        "decimal_comma": make_transaction_message(amount="100,00"),
    }
    unrepairable_messages = [
        make_transaction_message(amount="1,000"),
        make_transaction_message(amount="100,50"),
        "{'cut",
        None,
    ]
    rate_messages = [
        make_rate_message(currency_with_div="0,5"),
        make_rate_message(currency_with_div="1,500"),
    ]
    warehouse.raw(TRANSACTIONS).append(
        make_dataframe(
            spark,
            "raw_transactions",
            make_raw_rows([*repairable_messages.values(), *unrepairable_messages]),
        )
    )
    warehouse.raw(RATES).append(
        make_dataframe(spark, "raw_currencies", make_raw_rows(rate_messages))
    )
    quarantine_raw(warehouse)

    expected = [
        ("raw_transactions", *entry) for entry in enumerate(repairable_messages, 1)
    ]
    replayed_df = replay_quarantine(warehouse).drop("raw_json")
    assert bag(replayed_df) == bag([*expected, ("raw_currencies", 1, "decimal_comma")])
    assert replay_quarantine(warehouse).isEmpty()
    backfill_from_raw(warehouse, OCT_1)
    assert bag(warehouse.read_staging(TRANSACTIONS)) == bag(
        transactions(spark, *[transaction()] * 4)
    )
    assert bag(warehouse.mart.read(), "amount_total") == bag([(200,)])


def test_replay_accepts_any_source_id_and_assigns_unique_ids(spark, warehouse):
    repairable_message = make_transaction_message(amount="100,00")
    raw_table = warehouse.raw(TRANSACTIONS)
    rows = [
        row
        for row_id in (-3, 0, 7)
        for row in make_raw_rows([repairable_message], first_id=row_id)
    ]
    raw_table.append(
        make_dataframe(
            spark,
            "raw_transactions",
            rows + make_raw_rows([make_transaction_message()], first_id=-7),
        )
    )
    quarantine_raw(warehouse)
    assert bag(replay_quarantine(warehouse), "id") == bag([(-3,), (0,), (7,)])
    assert list(bag(raw_table.read(), "id").values()) == [1] * 7
