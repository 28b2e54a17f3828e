"""Incremental load of new raw rows, so late-arriving records reach the mart without a manual rerun."""

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from tallymart.functions.times import day_of, timestamp_literal
from tallymart.operators.frames import union_all
from tallymart.operators.payments import SENDER, filter_payments
from tallymart.operators.records import select_valid_records
from tallymart.plans.mart import refresh_days
from tallymart.plans.raw_load import RawLayer, validate_for_load, set_aside
from tallymart.plans.reports import RowsPerDay
from tallymart.runtime import cached, run_concurrently
from tallymart.schemas import RATES, REPORTING_CURRENCY, TIME, TRANSACTIONS, RecordKind
from tallymart.sources.tables import Table, TableSpec
from tallymart.sources.warehouse import Warehouse

LOAD_POSITION = TableSpec(
    "incremental_position",
    {"run_no": "int", "stored_from": TIME, "stored_before": TIME, "is_done": "boolean"},
)
LOAD_LOG = TableSpec(
    "incremental_log",
    {
        "run_no": "int",
        "date_update": "date",
        "n_new_transactions": "bigint",
        "n_new_rates": "bigint",
        "n_done": "bigint",
        "n_senders": "bigint",
    },
)


@dataclass(frozen=True)
class Run:
    """An incremental run over the raw rows with a load time in ``[stored_from, stored_before)``.

    The first run has no lower bound and also includes rows with a null load time.
    """

    run_no: int
    stored_from: datetime | None
    stored_before: datetime

    def covers(self, loaded_at: Column) -> Column:
        is_before_cutoff = loaded_at < timestamp_literal(self.stored_before)
        if self.stored_from is None:
            return is_before_cutoff | loaded_at.isNull()
        return is_before_cutoff & (loaded_at >= timestamp_literal(self.stored_from))


def load_new_raw_rows(
    warehouse: Warehouse,
    stored_before: datetime,
    target: int = REPORTING_CURRENCY,
    raw: RawLayer | None = None,
) -> None:
    """Stage the raw rows ingested since the last run and refresh only the affected mart days.

    Choose ``stored_before`` far enough back that every micro-batch started by then has been written. Each
    run saves its bounds before it starts, so an interrupted run is first completed over the same rows.
    Each run appends to the ``incremental_log`` table.
    """
    last_run = _read_last_position(warehouse.table(LOAD_POSITION))
    if last_run is None:
        _start_run(warehouse, Run(1, None, stored_before), target, raw)
        return
    if not last_run.is_done:
        interrupted_run = Run(
            last_run.run_no, last_run.stored_from, last_run.stored_before
        )
        _finish_run(warehouse, interrupted_run, target, raw, was_stopped=True)
    if stored_before > last_run.stored_before:
        _start_run(
            warehouse,
            Run(last_run.run_no + 1, last_run.stored_before, stored_before),
            target,
            raw,
        )


def _start_run(
    warehouse: Warehouse, run: Run, target: int, raw: RawLayer | None
) -> None:
    _save_position(warehouse, run, is_done=False)
    _finish_run(warehouse, run, target, raw, was_stopped=False)


def _finish_run(
    warehouse: Warehouse, run: Run, target: int, raw: RawLayer | None, was_stopped: bool
) -> None:
    with ExitStack() as stack:
        validated_dfs = {
            kind: stack.enter_context(
                cached(validate_for_load(_new_rows(warehouse, kind, run, raw), kind))
            )
            for kind in (TRANSACTIONS, RATES)
        }
        records = {
            kind: select_valid_records(df, kind) for kind, df in validated_dfs.items()
        }
        append_jobs = [
            partial(_stage_records, warehouse.staging(kind), df, run, was_stopped)
            for kind, df in records.items()
        ]
        days = sorted(set().union(*run_concurrently(warehouse.spark, *append_jobs)))
        log_df = _build_log_rows(
            run, records, warehouse.read_staging(TRANSACTIONS, days)
        )
        run_concurrently(
            warehouse.spark,
            lambda: refresh_days(warehouse, days, target),
            lambda: warehouse.table(LOAD_LOG).append_absent(log_df),
            lambda: set_aside(warehouse, validated_dfs, run.covers(col("loaded_at"))),
        )
    _save_position(warehouse, run, is_done=True)


def _new_rows(
    warehouse: Warehouse, kind: RecordKind, run: Run, raw: RawLayer | None
) -> DataFrame:
    df = raw[kind] if raw else warehouse.raw(kind).read_stored()
    if run.stored_from and "load_day" in df.columns:
        df = df.filter(col("load_day") >= run.stored_from.date())
    return df.filter(run.covers(col("loaded_at")))


def _stage_records(
    table: Table, records: DataFrame, run: Run, was_stopped: bool
) -> RowsPerDay:
    counts = table.count_by_day(records)
    load_id = f"incremental-{run.run_no}"
    if counts:
        pending_df = table.not_yet_written(records, load_id) if was_stopped else records
        table.append(pending_df, load_id, sum(counts.values()))
    return counts


def _build_log_rows(
    run: Run, records: dict[RecordKind, DataFrame], staged_df: DataFrame
) -> DataFrame:
    entries = union_all(
        [
            records[TRANSACTIONS].select(
                "date_update", lit(1).alias("new_transaction")
            ),
            records[RATES].select(
                day_of("date_update").alias("date_update"), lit(1).alias("new_rate")
            ),
            filter_payments(staged_df).select("date_update", SENDER),
        ]
    )
    return entries.groupBy(lit(run.run_no).alias("run_no"), "date_update").agg(
        count("new_transaction").alias("n_new_transactions"),
        count("new_rate").alias("n_new_rates"),
        count(SENDER).alias("n_done"),
        count_distinct(SENDER).alias("n_senders"),
    )


def _read_last_position(table: Table) -> Row | None:
    return (
        table.read().orderBy(desc("run_no"), desc("is_done")).first()
        if table.has_files()
        else None
    )


def _save_position(warehouse: Warehouse, run: Run, is_done: bool) -> None:
    position_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(run.run_no).alias("run_no"),
        timestamp_literal(run.stored_from).alias("stored_from"),
        timestamp_literal(run.stored_before).alias("stored_before"),
        lit(is_done).alias("is_done"),
    )
    warehouse.table(LOAD_POSITION).append_unshuffled(position_df)
