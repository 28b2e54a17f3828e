"""Daily load from the CSV export to staging."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymart.functions.times import Day, Days, day_range
from tallymart.operators.csv_records import (
    validate_csv,
    validate_lines,
    get_rejected_lines,
)
from tallymart.operators.frames import union_with_label, union_all
from tallymart.operators.load_audit import with_running_total
from tallymart.operators.rates import new_rates
from tallymart.operators.records import (
    select_invalid_records,
    select_valid_records,
    clear_valid_source_text,
)
from tallymart.plans.reports import LoadReport, replace_and_report
from tallymart.runtime import cached, materialize, run_concurrently
from tallymart.schemas import RATES, TRANSACTIONS, RecordKind
from tallymart.sources import csv_files
from tallymart.sources.tables import TableSpec
from tallymart.sources.warehouse import REJECTED_LINES, Warehouse

log = logging.getLogger(__name__)

CSV_QUARANTINE = TableSpec(
    "quarantine_csv",
    {
        "source_table": "string",
        "file_no": "bigint",
        "line_no": "bigint",
        "bad_field": "string",
        "n_bad_fields": "int",
        "line_text": "string",
    },
    identity=("source_table", "file_no", "line_no"),
)
_ARCHIVES = {TRANSACTIONS: "transaction_csv_lines", RATES: "rate_csv_lines"}


@dataclass(frozen=True)
class CsvLoadReport:
    """Row counts for a CSV load.

    ``rows_per_file`` has the columns ``run_date``, ``file_no``, ``n_loaded`` and ``running_loaded``.
    """

    new_rates: int
    rows_per_day: LoadReport
    rows_per_file: DataFrame


def csv_to_staging(
    warehouse: Warehouse,
    folder: str,
    start_date: Day,
    end_date: Day | None = None,
    expected_files: int = csv_files.EXPECTED_FILE_COUNT,
) -> CsvLoadReport:
    """Insert new rates from the rate history file, then overwrite the run dates from the transaction files.

    Missing files are logged and invalid lines are written to ``rejected_lines``; neither fails the load.
    The export is read once. An invalid transaction line is rejected by the run for its date, or by any
    run if it has no date.
    """
    spark = warehouse.spark
    days = day_range(start_date, end_date)
    csv_files.warn_of_missing_files(spark, folder, expected_files)
    with (
        cached(
            _validate_files(csv_files.read_rates_csv(spark, folder), RATES)
        ) as rates,
        cached(
            _validate_files(
                csv_files.read_transactions_csv(spark, folder), TRANSACTIONS, days
            )
        ) as transactions,
    ):
        valid_df = select_valid_records(transactions, TRANSACTIONS, "file_no")
        n_new_rates, rows_per_file = run_concurrently(
            spark,
            lambda: merge_rates(
                warehouse, select_valid_records(rates, RATES, "line_no")
            ),
            lambda: materialize(_rows_per_file(valid_df)),
        )
        staging_table = warehouse.staging(TRANSACTIONS)
        rejects_table = warehouse.table(REJECTED_LINES)
        rows_per_day, _ = run_concurrently(
            spark,
            lambda: replace_and_report(staging_table, valid_df, days),
            lambda: rejects_table.append_absent(
                get_rejected_lines(union_all([rates, transactions]))
            ),
        )
    if log.isEnabledFor(logging.INFO):
        for row in rows_per_file.orderBy("run_date", "file_no").toLocalIterator():
            log.info("%s: file %s gave %d transactions, %d so far", *row)
    return CsvLoadReport(n_new_rates, rows_per_day, rows_per_file)


def merge_rates(warehouse: Warehouse, incoming_df: DataFrame) -> int:
    """Insert rates that are not yet in staging and return the number inserted.

    Rates are deduplicated by timestamp and currency pair, keeping the lowest ``line_no``.
    """
    table = warehouse.staging(RATES)
    new_rates_df = materialize(new_rates(incoming_df, table.read()))
    count = new_rates_df.count()
    if count:
        table.append(new_rates_df, n_rows=count)
    log.info("%s: %d new rates", table.spec.name, count)
    return count


def quarantine_csv(
    warehouse: Warehouse, archives: Mapping[RecordKind, DataFrame]
) -> None:
    """Quarantine every invalid archived line with its file number, line number and invalid field."""
    set_aside_lines(
        warehouse, {kind: validate_csv(lines, kind) for kind, lines in archives.items()}
    )


def set_aside_lines(
    warehouse: Warehouse, checked: Mapping[RecordKind, DataFrame]
) -> None:
    """Append archived lines that failed validation to the CSV quarantine table, skipping existing entries."""
    invalid_df = union_with_label(
        "source_table",
        {
            _ARCHIVES[kind]: select_invalid_records(lines)
            for kind, lines in checked.items()
        },
    )
    file_no = when(col("source_table") == _ARCHIVES[TRANSACTIONS], col("file_no"))
    warehouse.table(CSV_QUARANTINE).append_absent(
        invalid_df.withColumn("file_no", file_no)
    )


def _validate_files(
    lines: DataFrame, kind: RecordKind, days: Days | None = None
) -> DataFrame:
    return clear_valid_source_text(
        validate_lines(lines, kind, "file_name", csv_files.read_headers(lines), days),
        "line_text",
    )


def _rows_per_file(valid_df: DataFrame) -> DataFrame:
    grouped_by_file = valid_df.groupBy(col("date_update").alias("run_date"), "file_no")
    return with_running_total(grouped_by_file.agg(F.count("*").alias("n_loaded")))
