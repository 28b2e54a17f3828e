"""Generate a small random dataset of edge cases, including synthetic malformed messages and CSV lines.

Values are sampled from small pools, so ties, duplicates, nulls and boundary timestamps are common.
The data is skewed: one operation, one sender and one partition each hold about a third of the rows.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tallymart.schemas import RATES, TRANSACTIONS, RecordKind
from tests.builders import write_dataset

EDGE_CASE_DATES = [
    "2022-09-30",
    "2022-10-01",
    "2022-10-01",
    "2022-10-02",
    "2022-10-14",
    "2022-10-31",
    "2022-11-01",
    "1969-12-31",
]
OFFSET_SECONDS = [
    0,
    0,
    1,
    59.999999,
    60,
    60.000001,
    120,
    300,
    590,
    599.5,
    600,
    650,
    1800,
    3600,
    3600.5,
    5400.5,
    7300,
    86_399,
]
CURRENCY_CODES = [410, 410, 420, 430, 440, 450, 90]
MALFORMED_VALUES = [
    "",
    " ",
    "abc",
    "1.0",
    "1e3",
    "0,9",
    "NaN",
    str(2**63),
    "2022-02-30",
    "2022-10-01 24:00:00",
    "é" * 51,
]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: list, null_share: float = 0.03):
        return None if self.random.random() < null_share else self.random.choice(values)

    def time(self, null_share: float = 0.03) -> datetime | None:
        day = self.pick(EDGE_CASE_DATES, null_share)
        return day and datetime.fromisoformat(day) + timedelta(
            seconds=self.random.choice(OFFSET_SECONDS)
        )

    def transaction(self) -> dict:
        is_hot_key = self.random.random() < 0.35
        accounts = [1, 1, 2] if is_hot_key else [-1, 0, 2**40, *range(1, 25)]
        return {
            "operation_id": self.pick(
                ["hot"] * 40
                + ["", "OP-1", "я", "🙂", "～"]
                + [f"op-{n}" for n in range(80)]
            ),
            "account_number_from": self.pick(accounts),
            "account_number_to": self.pick(accounts),
            "currency_code": 410 if is_hot_key else self.pick(CURRENCY_CODES),
            "country": self.pick(["x", "X", "", 'a "b", c', "é", "é", "🙂" * 50]),
            "status": self.pick(
                ["done"] * 9
                + ["queued", "processing", "blocked", "reversed", "Done", "done ", ""]
            ),
            "transaction_type": self.pick(["transfer", "refund", ""]),
            "amount": (
                100
                if is_hot_key
                else self.pick([0, 1, -1, 5, 100, -100, 3_000_000_000])
            ),
            "transaction_dt": self.time(),
        }

    def rate(self) -> dict:
        value = self.pick(
            [
                "1",
                "1",
                "0.99",
                "1.01",
                "0.5",
                "2",
                "0.905",
                "0.000001",
                "0",
                "-1.5",
                "100.123456",
            ]
        )
        return {
            "date_update": self.time(),
            "currency_code": self.pick(CURRENCY_CODES),
            "currency_code_with": self.pick([420, *CURRENCY_CODES]),
            "currency_with_div": value and Decimal(value),
        }

    def as_sent(self, record: dict) -> dict:
        """Convert a record to a payload using random producer formats, occasionally injecting a malformed value."""
        payload = {}
        for name, value in record.items():
            if isinstance(value, datetime):
                value = value.isoformat(self.random.choice(" T")) + self.random.choice(
                    ["", "", "Z", "-09:00"]
                )
            elif isinstance(value, (int, Decimal)):
                value = self.random.choice(
                    [json.loads(str(value))] * 4 + [str(value), f" {value:+} "]
                )
            if value is not None or self.random.random() < 0.5:
                payload[name] = value
        if self.random.random() < 0.12:
            payload[self.random.choice(list(record))] = self.random.choice(
                MALFORMED_VALUES
            )
        return payload

    def message(self, kind: RecordKind, record: dict) -> str | None:
        payload = self.as_sent(record)
        envelope = {"object_type": kind.object_type, "payload": payload}
        if self.random.random() < 0.8:
            return json.dumps(
                envelope,
                ensure_ascii=self.random.random() < 0.5,
                indent=self.random.choice([None, 1]),
            )
        variants = [
            {"object_type": kind.object_type, **payload},
            {"object_type": kind.object_type, "payload": None, **payload},
            {**envelope, "payload": json.dumps(payload)},
            {**envelope, "payload": [payload]},
            {
                **envelope,
                "payload": {**payload, "a.b": [1], "É": {"x": 1.5}, "flag": True},
                "extra": None,
            },
            {
                **envelope,
                "object_type": self.random.choice(
                    ["transaction", "CURRENCY", "TRANSACTION", None, 1]
                ),
            },
            [envelope],
        ]
        text = json.dumps(envelope)
        return self.random.choice(
            [
                *map(json.dumps, variants),
                None,
                "",
                text[:-1],
                text + " x",
                text.replace('"', "'"),
            ]
        )

    def csv_lines(self, header: list[str], records: list[dict]) -> list[dict]:
        lines = [header]
        for payload in map(self.as_sent, records):
            fields = [payload.get(name) for name in header]
            lines.append(
                self.random.choice(
                    [fields] * 30 + [fields[:-2], [*fields, "surplus"], [], header]
                )
            )
        return [
            {"line_no": 5 + 2 * i, "line_text": format_csv_line(fields)}
            for i, fields in enumerate(lines)
        ]


def format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_edge_case_dataset(folder: Path, seed: int = 7) -> str:
    generator = EdgeCaseRowGenerator(seed)
    pools = {
        TRANSACTIONS: [generator.transaction() for _ in range(900)],
        RATES: [generator.rate() for _ in range(400)],
    }
    pools[RATES] = [
        quote
        for quote in pools[RATES]
        if not quote["date_update"] or quote["date_update"].year > 2000
    ]

    def sample_records(kind: RecordKind, count: int) -> list[dict]:
        return generator.random.choices(pools[kind], k=count)

    def build_raw_rows(kind: RecordKind, count: int) -> list[dict]:
        return [
            {
                "id": 3 * i - 10,
                "raw_json": generator.message(kind, record),
                "object_type": "",
                "loaded_at": generator.time(),
            }
            for i, record in enumerate(sample_records(kind, count))
        ]

    def to_staging_row(record: dict) -> dict:
        timestamp = generator.pick([record["transaction_dt"]] * 9 + [generator.time()])
        return {**record, "date_update": timestamp and timestamp.date()}

    def to_topic_row(offset: int, message: str | None) -> dict:
        partition = generator.pick([0, 0, 0, 1, 5], null_share=0)
        return {
            "partition_no": partition,
            "offset_no": offset,
            "received_at": generator.time(0),
            "message": message,
        }

    messages = [
        generator.message(TRANSACTIONS, record)
        for record in sample_records(TRANSACTIONS, 900)
    ]
    messages += [
        generator.message(RATES, record) for record in sample_records(RATES, 200)
    ]
    generator.random.shuffle(messages)
    offsets = generator.random.sample(range(65_000, 66_400), len(messages))
    columns = TRANSACTIONS.field_names
    file_specs = {
        1: (columns, 300),
        2: (["memo", *columns[::-1]], 200),
        9: (columns, 0),
        10: (columns[1:], 50),
        12: (columns[:-1], 9),
    }
    return write_dataset(
        folder,
        staging_transactions=list(
            map(to_staging_row, sample_records(TRANSACTIONS, 1500))
        ),
        staging_currencies=sample_records(RATES, 300),
        raw_transactions=build_raw_rows(TRANSACTIONS, 700),
        raw_currencies=build_raw_rows(RATES, 200),
        topic_messages=list(map(to_topic_row, offsets, messages)),
        transaction_csv_lines=[
            {"file_no": file_no, **line}
            for file_no, (header, count) in file_specs.items()
            for line in generator.csv_lines(header, sample_records(TRANSACTIONS, count))
        ],
        rate_csv_lines=generator.csv_lines(
            RATES.field_names[::-1], sample_records(RATES, 300)
        ),
        archive_transactions=list(
            map(to_staging_row, sample_records(TRANSACTIONS, 200))
        ),
        archive_currencies=sample_records(RATES, 100),
        archive_global_metrics=[
            {"date_update": to_staging_row(record)["date_update"]}
            for record in sample_records(TRANSACTIONS, 30)
        ],
        erasure_requests=[
            {"request_id": i, "account_number": account}
            for i, account in enumerate([2, 2, 2**40, 0, -1, 99, None])
        ],
    )
