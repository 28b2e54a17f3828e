"""Test account erasure. The malformed messages and CSV lines are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymart.plans.erasure import erase_accounts
from tallymart.plans.routes import backfill_from_raw
from tallymart.schemas import TRANSACTIONS
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import REJECTED_LINES
from tests.builders import (
    OCT_1,
    OCT_2,
    OCT_3,
    InjectedFailure,
    bag,
    with_read_counter,
    data_files,
    fail_once,
    make_dataframe,
    make_raw_rows,
    transaction,
    make_transaction_message,
    transactions,
)

ACCOUNT_NUMBER = 7_654_321_987


def test_interrupted_erasure_removes_all_account_data_on_retry(
    spark, warehouse, monkeypatch
):
    retained = [
        make_transaction_message(),
        make_transaction_message(transaction_dt="2022-10-03"),
    ]
    erased = [
        make_transaction_message(account_number_to=ACCOUNT_NUMBER),
        make_transaction_message(
            account_number_from=f"+0{ACCOUNT_NUMBER}", transaction_dt="2022-10-02"
        ),
        f"{{'account_number_to': {ACCOUNT_NUMBER}, 'cut off",
    ]
    warehouse.raw(TRANSACTIONS).append(
        make_dataframe(spark, "raw_transactions", make_raw_rows(retained + erased))
    )
    rejected_lines = [
        ("file", "bad_value", "amount", text)
        for text in (f'a,"{ACCOUNT_NUMBER}",many', "b,2,many")
    ]
    warehouse.table(REJECTED_LINES).append(
        spark.createDataFrame(rejected_lines, list(REJECTED_LINES.columns))
    )
    backfill_from_raw(warehouse, OCT_1, OCT_3)
    mart_files = data_files(warehouse.mart)

    fail_once(monkeypatch, "overwrite_days", "global_metrics")
    with pytest.raises(InjectedFailure):
        erase_accounts(warehouse, ACCOUNT_NUMBER)
    erase_accounts(warehouse, ACCOUNT_NUMBER)

    assert bag(warehouse.raw(TRANSACTIONS).read(), "raw_json") == bag(zip(retained))
    assert bag(warehouse.table(REJECTED_LINES).read(), "line_text") == bag(
        [("b,2,many",)]
    )
    assert bag(warehouse.mart.read(), "date_update", "amount_total") == bag(
        [(OCT_1, 100), (OCT_3, 100)]
    )
    assert [file.split("/")[0] for file in mart_files & data_files(warehouse.mart)] == [
        "date_update=2022-10-03"
    ]
    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    part_files = set(warehouse_dir.rglob("part-*"))
    assert not any(
        str(ACCOUNT_NUMBER) in str(pq.ParquetFile(file).read().to_pylist())
        for file in part_files
    )
    erase_accounts(warehouse, ACCOUNT_NUMBER)
    assert set(warehouse_dir.rglob("part-*")) == part_files


def test_erasure_scans_rows_once_each_for_search_copy_and_rewrite(
    spark, warehouse, monkeypatch
):
    payloads = [
        make_transaction_message(account_number_to=ACCOUNT_NUMBER + i)
        for i in range(10)
    ]
    warehouse.raw(TRANSACTIONS).append(
        make_dataframe(spark, "raw_transactions", make_raw_rows(payloads))
    )
    rows_read = spark.sparkContext.accumulator(0)
    read_stored = Table.read_stored
    monkeypatch.setattr(
        Table,
        "read_stored",
        lambda *args: with_read_counter(read_stored(*args), rows_read),
    )
    erase_accounts(warehouse, ACCOUNT_NUMBER)
    assert rows_read.value == 3 * len(payloads)
    assert bag(warehouse.raw(TRANSACTIONS).read(), "raw_json") == bag(zip(payloads[1:]))


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "shuffled"])
def test_erases_null_duplicate_and_malformed_rows_only_on_account_match(
    request, spark, warehouse, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits_a_broadcast")

    def make_row(sender, receiver, day):
        return transaction(
            account_number_from=sender, account_number_to=receiver, date_update=day
        )

    retained = [
        make_row(None, None, OCT_1),
        make_row(0, None, None),
        make_row(1, 2, OCT_3),
        make_row(1, 2, OCT_3),
    ]
    erased = [
        make_row(ACCOUNT_NUMBER, 5, OCT_1),
        make_row(ACCOUNT_NUMBER, None, None),
        make_row(None, 5, OCT_2),
        make_row(5, 5, OCT_2),
    ] * 2
    overflow_payload = f"account_number_from: {'9' * 30}"
    retained_payloads = [None, "", "", overflow_payload, "account_number_to: 55"]
    erased_payloads = [
        f"{overflow_payload} account_number_to: 5",
        "account_number_to: 1 " * 2 + "account_number_to: 5 " * 3,
    ]
    raw_rows = make_raw_rows(
        retained_payloads + erased_payloads, loaded_at=None
    ) + make_raw_rows(erased_payloads * 2)
    raw = warehouse.raw(TRANSACTIONS)
    staging = warehouse.staging(TRANSACTIONS)
    raw.append(make_dataframe(spark, "raw_transactions", raw_rows))
    staging.append(transactions(spark, *retained, *erased))
    files_before = data_files(staging)

    erasure_requests = [
        {"account_number": account} for account in (ACCOUNT_NUMBER, 5, 5, 0, None)
    ]
    erase_accounts(
        warehouse, make_dataframe(spark, "erasure_requests", erasure_requests)
    )
    assert (bag(raw.read(), "raw_json"), raw.days()) == (
        bag(zip(retained_payloads)),
        {None},
    )
    assert (bag(staging.read()), staging.days()) == (
        bag(transactions(spark, *retained)),
        {OCT_1, OCT_3, None},
    )
    assert [file.split("/")[0] for file in files_before & data_files(staging)] == [
        "date_update=2022-10-03"
    ]


def test_erasing_another_account_recovers_partition_lost_in_failed_run(
    spark, warehouse, monkeypatch
):
    staging = warehouse.staging(TRANSACTIONS)
    retained = [transaction(), transaction(), transaction(account_number_to=5)]
    staging.append(
        transactions(
            spark,
            *retained,
            transaction(account_number_to=ACCOUNT_NUMBER, date_update=OCT_2),
        )
    )
    fail_once(monkeypatch, "overwrite_days", "staging_transactions")
    with pytest.raises(InjectedFailure):
        erase_accounts(warehouse, 5)
    staging.empty_day(OCT_1)
    erase_accounts(warehouse, ACCOUNT_NUMBER)
    assert (
        bag(staging.read()) == bag(transactions(spark, *retained))
        and not staging.was_interrupted()
    )
