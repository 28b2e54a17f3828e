"""Test the CLI end to end, from an empty warehouse to a report."""

import pytest

from tallymart.cli import main
from tallymart.streaming.rates import LATEST_RATES
from tests.builders import assert_matches_sql

OCTOBER_ARGS = ["--first", "2022-10-01", "--last", "2022-10-31"]


def test_import_dedupe_derive_and_erase(spark, tmp_path, awkward_dir):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "from_command_line",
    ]
    main(["import-snapshots", *warehouse_args, "--data-dir", awkward_dir])
    main(["dedupe", *warehouse_args, *OCTOBER_ARGS])
    main(["derive", "operation_status_history", *warehouse_args])
    history_df = spark.table("from_command_line.operation_status_history")
    assert_matches_sql(history_df, "operation_status_history", awkward_dir)

    account_query = "SELECT * FROM from_command_line.staging_transactions WHERE account_number_to = 7"
    assert not spark.sql(account_query).isEmpty()
    main(["erase", *warehouse_args, "--account", "7"])
    assert spark.sql(account_query).isEmpty()


def test_failed_job_logs_alert(spark, tmp_path, caplog):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(
            [
                "load-csv",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--folder",
                str(tmp_path / "absent"),
                *OCTOBER_ARGS,
            ]
        )
    assert "ALERT: load-csv failed" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["load-raw", "--warehouse", "w", "--first", "1 October"],
        ["stream", "raw", "--warehouse", "w", "--checkpoint", "c"],
        ["query", "no_such_report", "--data-dir", "d"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
