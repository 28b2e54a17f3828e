"""Tests that all load pipelines produce the same mart from clean input."""

import json

from tallymart.operators.metrics import global_metrics
from tallymart.queries import loads
from tallymart.schemas import RATES, TRANSACTIONS, RecordKind
from tallymart.sources.dataset import Dataset
from tests.awkward import EdgeCaseRowGenerator, format_csv_line
from tests.builders import bag, make_raw_rows, make_topic_rows, write_dataset

LOAD_PIPELINES = (
    loads.main_route_to_mart,
    loads.direct_route_to_mart,
    loads.backfill_from_raw,
    loads.backfill_from_csv,
)


def is_valid_october_record(record: dict, kind: RecordKind) -> bool:
    return (
        None not in record.values()
        and record[kind.time_field].strftime("%Y-%m") == "2022-10"
    )


def to_json_messages(records: list[dict], kind: RecordKind) -> list[str]:
    return [
        json.dumps({"object_type": kind.object_type, "payload": record}, default=str)
        for record in records
    ]


def to_csv_lines(records: list[dict], kind: RecordKind) -> list[dict]:
    lines = [kind.field_names, *(record.values() for record in records)]
    return [
        {"file_no": 1, "line_no": line_no, "line_text": format_csv_line(fields)}
        for line_no, fields in enumerate(lines)
    ]


def test_all_pipelines_produce_same_mart(spark, tmp_path):
    generator = EdgeCaseRowGenerator(seed=1)
    transactions = [
        record
        for record in (generator.transaction() for _ in range(400))
        if is_valid_october_record(record, TRANSACTIONS)
    ]
    rates = [
        record
        for record in (generator.rate() for _ in range(200))
        if is_valid_october_record(record, RATES)
    ]
    # Deduplicate rates by timestamp and currency pair up front, since only the CSV pipeline does so itself.
    rates = list({tuple(rate.values())[:3]: rate for rate in rates}.values())
    data_dir = write_dataset(
        tmp_path,
        staging_transactions=[
            {**record, "date_update": record["transaction_dt"].date()}
            for record in transactions
        ],
        staging_currencies=rates,
        topic_messages=make_topic_rows(
            to_json_messages(transactions, TRANSACTIONS)
            + to_json_messages(rates, RATES)
        ),
        raw_transactions=make_raw_rows(to_json_messages(transactions, TRANSACTIONS)),
        raw_currencies=make_raw_rows(to_json_messages(rates, RATES)),
        transaction_csv_lines=to_csv_lines(transactions, TRANSACTIONS),
        rate_csv_lines=to_csv_lines(rates, RATES),
    )
    dataset = Dataset(spark, data_dir)
    expected = bag(global_metrics(dataset.transactions, dataset.rates))
    assert len(expected) > 10
    for pipeline in LOAD_PIPELINES:
        assert bag(pipeline(spark, data_dir)) == expected, pipeline.__name__
