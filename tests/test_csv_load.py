"""Test reading, restoring and loading CSV files. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallymart.functions.csv_text import contains_column_name
from tallymart.operators.csv_records import (
    validate_lines,
    extract_headers,
    parse_csv,
    get_rejected_lines,
)
from tallymart.operators.rates import first_rate_per_key
from tallymart.operators.records import select_valid_records
from tallymart.plans.csv_load import CSV_QUARANTINE, csv_to_staging, quarantine_csv
from tallymart.plans.feed_merge import merge_feeds
from tallymart.plans.routes import backfill_from_csv
from tallymart.queries import sql
from tallymart.runtime import session_settings
from tallymart.schemas import RATES, TRANSACTIONS
from tallymart.sources import csv_files
from tallymart.sources.dataset import Dataset
from tallymart.sources.warehouse import MART, REJECTED_LINES, STAGING, Warehouse
from tests.builders import (
    OCT_1,
    OCT_2,
    InjectedFailure,
    assert_matches_sql,
    parse_timestamp,
    bag,
    with_read_counter,
    connect_duckdb,
    fail_once,
    make_dataframe,
    get_physical_plan,
    rate,
    rates,
    make_raw_rows,
    make_topic_rows,
    make_transaction_message,
)

HEADER = ",".join(TRANSACTIONS.field_names)


@pytest.fixture
def export(tmp_path) -> Path:
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    files = {
        "transactions_batch_1.csv": [
            HEADER,
            'a,1,2,410,"x, ""y""",done,transfer,100,2022-10-01 10:00:00',
            "b,1,2,410,x,done,transfer,1.5,2022-10-01 10:00:00",
            "",
            HEADER,
            ",1,2,410,,done,transfer,7,2022-10-01 10:00:00,surplus",
            "later,1,2,410,x,done,transfer,9,2022-10-05",
        ],
        "transactions_batch_3.csv": [
            "\N{BYTE ORDER MARK}transaction_dt,amount,account_number_to,account_number_from,currency_code,status\r",
            "2022-10-01,50,4,3,410,done\r",
        ],
        "currencies_history.csv": [
            "currency_with_div,date_update,currency_code,currency_code_with",
            "2,2022-10-01,410,420",
            "3,2022-10-01T00:00:00,410,420",
            "4,2022-10-01 12:00:00,410,420",
            "5,2022-08-01,430,420",
        ],
        "notes.csv": ["not,part", "of,the export"],
    }
    for name, lines in files.items():
        (export_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return export_dir


def test_load_maps_columns_by_header_and_tolerates_malformed_input(
    spark, warehouse, export, caplog
):
    warehouse.staging(RATES).append(rates(spark, rate("2022-08-01", 430, 420, "9")))
    for new_rates in (2, 0):
        report = csv_to_staging(warehouse, export, OCT_1, OCT_2)
        assert (report.new_rates, report.rows_per_day) == (
            new_rates,
            {"staging_transactions": {OCT_1: 3, OCT_2: 0}},
        )
        assert bag(report.rows_per_file) == bag([(OCT_1, 1, 2, 2), (OCT_1, 3, 1, 3)])
        staged_df = warehouse.read_staging(TRANSACTIONS)
        assert bag(
            staged_df,
            "operation_id",
            "account_number_from",
            "country",
            "status",
            "amount",
        ) == bag(
            [
                ("a", 1, 'x, "y"', "done", 100),
                ("", 1, "", "done", 7),
                ("", 3, "", "done", 50),
            ]
        )
        assert bag(
            warehouse.read_staging(RATES), "date_update", "currency_with_div"
        ) == bag(
            [
                (parse_timestamp("2022-08-01"), Decimal(9)),
                (parse_timestamp("2022-10-01"), Decimal(2)),
                (parse_timestamp("2022-10-01 12:00"), Decimal(4)),
            ]
        )
        assert bag(
            warehouse.table(REJECTED_LINES).read(), "file_name", "bad_field"
        ) == bag(
            [
                ("transactions_batch_1.csv", "amount"),
                ("transactions_batch_1.csv", "account_number_from"),
            ]
        )
    assert "Transaction file 2 is missing" in caplog.text
    assert "Transaction file 4 to 10 is missing" in caplog.text


def test_rejects_non_utf8_line(spark, tmp_path):
    (tmp_path / "transactions_batch_1.csv").write_text(
        f"{HEADER}\na,1,2,410,é,done,fee,1,2022-10-01", "latin-1"
    )
    validated_df = validate_lines(
        csv_files.read_transactions_csv(spark, tmp_path), TRANSACTIONS, "file_name"
    )
    assert bag(get_rejected_lines(validated_df), "reason") == bag([("bad_encoding",)])


def test_blank_first_line_is_treated_as_empty_header(spark, tmp_path):
    (tmp_path / "transactions_batch_1.csv").write_text(
        f"\n{HEADER}\na,1,2,410,x,done,fee,1,2022-10-01\n"
    )
    (tmp_path / "transactions_batch_2.csv").touch()
    validated_df = validate_lines(
        csv_files.read_transactions_csv(spark, tmp_path), TRANSACTIONS, "file_name"
    )
    assert (
        select_valid_records(validated_df, TRANSACTIONS).count(),
        get_rejected_lines(validated_df).count(),
    ) == (0, 2)


def test_merge_feeds_scans_lines_once_for_headers_and_once_for_records(
    spark, warehouse
):
    record = "a1,1,2,410,nowhere,done,transfer,100,2022-10-01 10:00:00"
    quoted_header = ",".join(f'"{name}"' for name in TRANSACTIONS.field_names)
    line_rows = [
        (1, 9, record),
        (1, 8, HEADER),
        (1, 7, HEADER),
        (2, -4, quoted_header),
        (2, 0, record),
    ]
    lines = spark.createDataFrame(
        line_rows, "file_no long, line_no long, line_text string"
    )
    messages = make_dataframe(
        spark, "topic_messages", make_topic_rows([make_transaction_message()])
    )
    raw_df = make_dataframe(
        spark, "raw_transactions", make_raw_rows([make_transaction_message()])
    )
    rows_read = spark.sparkContext.accumulator(0)
    merged_df = merge_feeds(
        warehouse, messages, raw_df, with_read_counter(lines, rows_read)
    )
    assert bag(merged_df, "operation_id", "n_topic", "n_raw", "n_csv") == bag(
        [("a1", 1, 1, 2)]
    )
    assert bag(warehouse.table(CSV_QUARANTINE).read(), "line_no") == bag([(8,)])
    assert rows_read.value == 2 * len(line_rows)


@pytest.mark.parametrize(
    "starts",
    [
        [HEADER],
        [None],
        [""],
        ["a,b"],
        [HEADER, HEADER],
        [HEADER, f"{HEADER},note"],
        [HEADER, "a,b"],
    ],
    ids=[
        "usual",
        "null",
        "empty",
        "without a time",
        "repeated",
        "tied with a header",
        "tied with another line",
    ],
)
def test_lowest_numbered_line_is_header_regardless_of_content(spark, starts):
    header_rows = [(1, 5, text) for text in starts] + [(2, 1, HEADER)]
    other_rows = [
        (1, 6, HEADER),
        (1, 7, None),
        (1, None, HEADER),
        (None, 1, HEADER),
        (3, None, HEADER),
    ]
    lines = spark.createDataFrame(
        other_rows + header_rows, "file_no long, line_no long, line_text string"
    )
    is_header_candidate = contains_column_name(
        col("line_text"), TRANSACTIONS.time_field
    )
    assert bag(extract_headers(lines, "file_no", is_header_candidate)) == bag(
        header_rows
    )
    assert extract_headers(lines.limit(0), "file_no", is_header_candidate).isEmpty()


def test_retried_range_backfill_matches_daily_backfills(
    spark, warehouse, export, tmp_path, monkeypatch
):
    daily_warehouse = Warehouse(spark, tmp_path / "day by day")
    for day in ("2022-10-05", OCT_1):
        backfill_from_csv(daily_warehouse, export, day)
    fail_once(monkeypatch, "overwrite_days", "staging_transactions")
    with pytest.raises(InjectedFailure):
        backfill_from_csv(warehouse, export, OCT_1, "2022-10-05")
    backfill_from_csv(warehouse, export, OCT_1, "2022-10-05")
    for spec in (*STAGING.values(), MART, REJECTED_LINES):
        assert bag(warehouse.table(spec).read()) == bag(
            daily_warehouse.table(spec).read()
        )


def test_restored_files_match_archived_lines(spark, tmp_path, awkward_dir):
    lines = Dataset(spark, awkward_dir).transaction_lines
    csv_files.restore_csv_files(lines, TRANSACTIONS, tmp_path)
    expected = {}
    for row in lines.orderBy("line_no").collect():
        name = f"transactions_batch_{row.file_no}.csv"
        expected[name] = expected.get(name, "") + row.line_text + "\n"
    assert {
        file.name: file.read_text(encoding="utf-8") for file in tmp_path.glob("[!.]*")
    } == expected
    with pytest.raises(OSError, match="already exist"):
        csv_files.restore_csv_files(lines, TRANSACTIONS, tmp_path)


def test_restore_writes_single_file_for_sparse_line_numbers(spark, tmp_path):
    lines = [
        {"file_no": 4, "line_no": 10**power, "line_text": str(power)}
        for power in (12, 0, 5, 9, 7)
    ]
    csv_files.restore_csv_files(
        make_dataframe(spark, "transaction_csv_lines", lines), TRANSACTIONS, tmp_path
    )
    assert [file.read_text().split() for file in tmp_path.glob("[!.]*")] == [
        ["0", "5", "7", "9", "12"]
    ]


def test_daily_load_scans_once_and_casts_only_requested_day(spark, export):
    invalid_lines = [
        "bad,1,2,410,x,done,fee,many,2022-10-05",
        "timeless,1,2,410,x,done,fee,1,2022-10-32",
    ]
    (export / "transactions_batch_4.csv").write_text(
        "\n".join([HEADER, *invalid_lines])
    )
    lines = csv_files.read_transactions_csv(spark, export)
    headers = csv_files.read_headers(lines)
    assert bag(headers) == bag(extract_headers(lines, "file_name").drop("header_no"))
    assert "FileScan" not in get_physical_plan(
        headers
    ) and "Sort" not in get_physical_plan(extract_headers(lines, "file_name"))

    for day, expected_ids in [
        (OCT_2, ["timeless"]),
        (date(2022, 10, 5), ["timeless", "bad", "later"]),
    ]:
        validated_df = validate_lines(lines, TRANSACTIONS, "file_name", headers, [day])
        assert get_physical_plan(validated_df).count("FileScan") == 1
        assert bag(validated_df.filter("NOT like_header"), "operation_id") == bag(
            zip(expected_ids)
        )
    assert bag(
        get_rejected_lines(validated_df).filter("file_name LIKE '%4.csv'"), "line_text"
    ) == bag(zip(invalid_lines))


def test_part_files_and_input_splits_match_unsplit_results(
    spark, tmp_path, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    csv_files.restore_csv_files(
        dataset.transaction_lines, TRANSACTIONS, tmp_path, part_lines=250
    )
    csv_files.restore_csv_files(dataset.rate_lines, RATES, tmp_path, part_lines=50)
    assert (tmp_path / "currencies_history.part10.csv").exists()

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        validated_df = validate_lines(
            csv_files.read_transactions_csv(spark, tmp_path), TRANSACTIONS, "file_name"
        )
        assert bag(select_valid_records(validated_df, TRANSACTIONS)) == bag(
            parse_csv(dataset.transaction_lines, TRANSACTIONS)
        )
        expected_rejects = (
            connect_duckdb(awkward_dir)
            .sql(sql.load_statement("quarantine_csv_lines"))
            .filter("file_no > 0")
            .select("line_text")
        )
        assert bag(get_rejected_lines(validated_df), "line_text") == bag(
            expected_rejects.fetchall()
        )

        validated_df = validate_lines(
            csv_files.read_rates_csv(spark, tmp_path), RATES, "file_name"
        )
        file_rates = first_rate_per_key(
            select_valid_records(validated_df, RATES, "line_no")
        )
        archive_rates = first_rate_per_key(
            parse_csv(dataset.rate_lines, RATES, "line_no")
        )
        assert bag(file_rates.drop("line_no")) == bag(archive_rates.drop("line_no"))


def test_quarantine_csv_is_idempotent(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    for _ in range(2):
        quarantine_csv(
            warehouse,
            {TRANSACTIONS: dataset.transaction_lines, RATES: dataset.rate_lines},
        )
    assert_matches_sql(
        warehouse.table(CSV_QUARANTINE).read(), "quarantine_csv_lines", awkward_dir
    )
