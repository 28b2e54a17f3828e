"""Test that streaming results are independent of micro-batch boundaries and failure points."""

import logging
import shutil
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymart.operators.frames import union_with_label
from tallymart.plans.imports import import_snapshots
from tallymart.queries.rehearsal import both_staging_tables
from tallymart.schemas import RATES, RECORD_KINDS, TRANSACTIONS
from tallymart.sources.csv_files import restore_csv_files
from tallymart.sources.dataset import Dataset
from tallymart.sources.topic import ArchivedTopic
from tallymart.sources.upserts import UpsertSpec
from tallymart.sources.warehouse import DEAD_LETTERS, STAGING, Warehouse
from tallymart.streaming import ingest, monitors, rates, runner, sessions, turnover
from tallymart.streaming.runner import StreamSettings
from tests.builders import (
    OCT_1,
    OCT_2,
    InjectedFailure,
    make_arrow_table,
    assert_matches_sql,
    parse_timestamp,
    bag,
    data_files,
    fail_once,
    make_rate_message,
    make_topic_rows,
    make_transaction_message,
)


class Topic:
    """A file-backed test topic that stores one Parquet file per micro-batch."""

    def __init__(self, folder: Path):
        self.folder = folder / "topic"
        self.folder.mkdir()
        self.source = ArchivedTopic(str(self.folder), max_batch_files=1)
        self.settings = StreamSettings(
            str(folder / "checkpoint"), drain=True, state_partitions=2
        )
        self.n_files = 0

    def publish(self, messages: pa.Table) -> None:
        pq.write_table(messages, self.folder / f"{self.n_files}.parquet")
        self.n_files += 1

    def send(self, *payloads: str) -> "Topic":
        self.publish(
            make_arrow_table(
                "topic_messages",
                make_topic_rows(payloads, first_offset=1000 * self.n_files),
            )
        )
        return self

    def run(self, job: Callable, warehouse: Warehouse) -> None:
        job(warehouse, self.source, self.settings).awaitTermination()


@pytest.fixture
def topic(tmp_path) -> Topic:
    return Topic(tmp_path)


@dataclass
class StreamCase:
    job: Callable
    result: Callable[[Warehouse], DataFrame]
    crashing_table: str
    crashing_write: str = "append"


def make_upsert_case(
    job: Callable, spec: UpsertSpec, *excluded_columns: str
) -> StreamCase:
    return StreamCase(
        job,
        lambda warehouse: warehouse.upsert_table(spec).read().drop(*excluded_columns),
        spec.log.name,
    )


def raw_layer(warehouse: Warehouse) -> DataFrame:
    tables = {kind.name: df for kind, df in warehouse.read_raw_layer().items()}
    raw_df = union_with_label("target_table", tables)
    assert (
        raw_df.dropna().select("target_table", "id").distinct().count()
        == raw_df.count()
    )
    return raw_df.select("target_table", "object_type", "raw_json")


STREAM_CASES = {
    "stream_to_raw": StreamCase(
        ingest.stream_to_raw, raw_layer, "raw_currencies", "append_unshuffled"
    ),
    "stream_to_staging": StreamCase(
        ingest.stream_to_staging, both_staging_tables, "staging_currencies"
    ),
    "stream_dead_letters": StreamCase(
        ingest.stream_dead_letters,
        lambda w: w.table(DEAD_LETTERS).read(),
        "dead_letters",
    ),
    "stream_dedupe_transactions": StreamCase(
        ingest.stream_distinct_transactions,
        lambda w: w.read_staging(TRANSACTIONS),
        "staging_transactions",
    ),
    "stream_global_metrics": StreamCase(
        turnover.stream_global_metrics,
        lambda w: w.mart.read(),
        "global_metrics_totals_log",
    ),
    "stream_hourly_turnover": make_upsert_case(
        turnover.stream_hourly_turnover, turnover.HOURLY_TURNOVER
    ),
    "stream_message_counts": make_upsert_case(
        monitors.stream_message_counts, monitors.MESSAGE_COUNTS
    ),
    "stream_overdue_operations": StreamCase(
        monitors.stream_operation_progress,
        monitors.overdue_operations,
        "operation_progress_log",
    ),
    "stream_velocity_alerts": make_upsert_case(
        monitors.stream_velocity_alerts, monitors.VELOCITY_ALERTS
    ),
    "stream_account_sessions": make_upsert_case(
        sessions.stream_account_sessions, sessions.ACCOUNT_SESSIONS
    ),
    "stream_latest_rates": make_upsert_case(
        rates.stream_latest_rates, rates.LATEST_RATES
    ),
    "stream_rate_enrichment": make_upsert_case(
        rates.stream_rate_enrichment,
        rates.ENRICHED_PAYMENTS,
        "transaction_dt",
        "date_update",
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_batches_crashes_and_restarts_do_not_change_the_result(
    spark, warehouse, topic, awkward_dir, monkeypatch, name
):
    case = STREAM_CASES[name]
    if name == "stream_hourly_turnover":
        import_snapshots(warehouse, Dataset(spark, awkward_dir), [STAGING[RATES]])
    messages = pq.read_table(f"{awkward_dir}/topic_messages.parquet")

    topic.publish(messages[:400])
    topic.run(case.job, warehouse)
    topic.publish(messages[400:800])
    for after_writing in (False, True):
        fail_once(monkeypatch, case.crashing_write, case.crashing_table, after_writing)
        with pytest.raises(StreamingQueryException, match="InjectedFailure"):
            topic.run(case.job, warehouse)
    topic.publish(messages[800:])
    topic.run(case.job, warehouse)
    assert_matches_sql(case.result(warehouse), name, awkward_dir)


def test_running_stream_logs_counts_and_alerts_on_failure(
    warehouse, topic, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "tallymart")
    query = ingest.stream_to_raw(
        warehouse,
        topic.source,
        StreamSettings(topic.settings.checkpoint, "100 milliseconds"),
    )
    try:
        topic.send(make_transaction_message(), make_transaction_message())
        query.processAllAvailable()
        assert "{'TRANSACTION': 2}" in caplog.text

        fail_once(monkeypatch, "append_unshuffled", "raw_currencies")
        topic.send(make_rate_message())
        with pytest.raises(StreamingQueryException):
            query.awaitTermination(60)
        assert "ALERT: batch 1" in caplog.text
    finally:
        query.stop()


@pytest.mark.parametrize("job", [ingest.stream_to_raw, ingest.stream_to_staging])
def test_batch_without_records_writes_nothing(warehouse, topic, job):
    topic.send("{}").send().run(job, warehouse)
    for kind in RECORD_KINDS:
        assert not warehouse.raw(kind).folder.holds("*")
        assert not warehouse.staging(kind).folder.holds("*")


def test_populated_upsert_table_rejects_new_checkpoint(warehouse, topic, tmp_path):
    topic.send(make_rate_message()).send(make_rate_message()).run(
        rates.stream_latest_rates, warehouse
    )
    topic.settings = StreamSettings(str(tmp_path / "new checkpoint"), drain=True)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        topic.run(rates.stream_latest_rates, warehouse)


def test_late_rate_rewrites_only_its_date_partition(warehouse, topic):
    topic.send(
        make_transaction_message(),
        make_transaction_message(transaction_dt="2022-10-02"),
    )
    topic.run(turnover.stream_global_metrics, warehouse)
    files_before = data_files(warehouse.mart)
    topic.send(make_rate_message(currency_with_div=3), make_transaction_message()).run(
        turnover.stream_global_metrics, warehouse
    )
    assert bag(warehouse.mart.read()) == bag(
        [(OCT_1, 410, 600, 2, 2, 1), (OCT_2, 410, 100, 1, 1, 1)]
    )
    assert {
        file.split("/")[0] for file in files_before & data_files(warehouse.mart)
    } == {"date_update=2022-10-02"}


def test_late_payment_merges_sessions_and_log_is_compacted(
    warehouse, topic, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_TIDYING", 2)
    table = warehouse.upsert_table(sessions.ACCOUNT_SESSIONS)
    topic.send(
        *(
            make_transaction_message(transaction_dt=ts)
            for ts in ("2022-10-01 23:30:00", "2022-10-02 00:30:00")
        )
    )
    topic.run(sessions.stream_account_sessions, warehouse)
    assert table.read().count() == 2
    topic.send(make_transaction_message(transaction_dt="2022-10-02")).run(
        sessions.stream_account_sessions, warehouse
    )
    assert bag(table.read()) == bag(
        [
            (
                1,
                parse_timestamp("2022-10-01 23:30"),
                parse_timestamp("2022-10-02 00:30"),
                3,
            )
        ]
    )
    assert len(data_files(table.log)) == 1


def test_late_status_clears_overdue_flag(warehouse, topic):
    topic.send(
        make_transaction_message(status="queued"),
        make_transaction_message(operation_id="b", transaction_dt="2022-10-02"),
    )
    topic.run(monitors.stream_operation_progress, warehouse)
    assert bag(monitors.overdue_operations(warehouse)) == bag(
        [("a1", parse_timestamp("2022-10-01 10:00"), None)]
    )
    topic.send(make_transaction_message(transaction_dt="2022-10-01 11:00:00"))
    topic.run(monitors.stream_operation_progress, warehouse)
    assert monitors.overdue_operations(warehouse).isEmpty()


def test_late_quote_rewrites_only_affected_payments(warehouse, topic):
    timestamps = ("2022-10-01 09:59:59", "2022-10-02 10:00:00", "2022-10-02 10:00:01")
    topic.send(*(make_transaction_message(transaction_dt=ts) for ts in timestamps))
    topic.run(rates.stream_rate_enrichment, warehouse)
    topic.send(make_rate_message(date_update="2022-10-01 10:00:00")).run(
        rates.stream_rate_enrichment, warehouse
    )
    table = warehouse.upsert_table(rates.ENRICHED_PAYMENTS)
    assert bag(table.read(), "offset_no", "amount_converted") == bag(
        [(0, 100), (1, 200), (2, 100)]
    )
    assert bag(table.entries().filter(col("version") == 1), "offset_no") == bag([(1,)])


def test_late_quote_rereads_only_its_currency_until_next_quote(spark):
    quotes = [
        (410, "2022-10-01 08:00", True),
        (410, "2022-10-01 09:00", False),
        (410, "2022-10-20 12:00", True),
    ]
    quotes = spark.createDataFrame(
        [
            (code, parse_timestamp(ts), is_new)
            for code, ts, is_new in [*quotes, (430, "2022-10-01 08:00", False)]
        ],
        "currency_code int, quoted_at timestamp_ntz, is_new boolean",
    )
    affected_rows = [
        (410, parse_timestamp("2022-10-01 08:30")),
        (410, parse_timestamp("2022-10-21 12:00")),
    ]
    unaffected_rows = [
        (430, parse_timestamp("2022-10-01 08:30")),
        (410, parse_timestamp("2022-10-01 09:01")),
        (410, parse_timestamp("2022-10-10")),
    ]
    payments_df = spark.createDataFrame(
        affected_rows + unaffected_rows,
        "currency_code int, transaction_dt timestamp_ntz",
    )
    assert bag(payments_df.filter(rates._is_affected_by_new_quotes(quotes))) == bag(
        affected_rows
    )
