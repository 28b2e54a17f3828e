"""Tests for message parsing and validation in each load pipeline. The malformed messages are synthetic."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymart.operators.envelope import parse_envelope, with_message_type
from tallymart.operators.messages import (
    batch_counts,
    validate_messages,
    parse_valid_messages,
    to_raw_records,
)
from tallymart.operators.raw_records import validate_raw, parse_raw, prefilter_by_day
from tallymart.schemas import RATES, TRANSACTIONS
from tests.builders import (
    ABSENT,
    OCT_1,
    bag,
    make_dataframe,
    make_rate_message,
    make_raw_rows,
    make_topic_rows,
    make_transaction_message,
    make_transaction_record,
)

VALID_MESSAGE = make_transaction_message()
FLAT_MESSAGE = {"object_type": "TRANSACTION", **make_transaction_record()}
LOADED = (None, None)
INVALID_JSON = ("invalid_json", None)

# Each case is a message followed by its expected (reason, bad_field) for the direct load and for the raw load.
VALIDATION_CASES = [
    (VALID_MESSAGE, LOADED, LOADED),
    (make_transaction_message(memo={"any": [1.5]}, amount="100"), LOADED, LOADED),
    (make_transaction_message(amount=3_000_000_000, operation_id=""), LOADED, LOADED),
    (f" \n{VALID_MESSAGE}\n", LOADED, LOADED),
    (VALID_MESSAGE + '],"x":[1', INVALID_JSON, INVALID_JSON),
    (VALID_MESSAGE + '],"_ended":true} junk', INVALID_JSON, INVALID_JSON),
    (VALID_MESSAGE + ',{"object_type":"_"}]} junk', INVALID_JSON, INVALID_JSON),
    ('],"_framed":[' + VALID_MESSAGE, INVALID_JSON, INVALID_JSON),
    (json.dumps(FLAT_MESSAGE), ("no_payload", None), LOADED),
    (
        json.dumps({**FLAT_MESSAGE, "payload": None}),
        ("no_payload", None),
        ("bad_payload", None),
    ),
    (
        json.dumps({**FLAT_MESSAGE, "payload": json.dumps(FLAT_MESSAGE)}),
        ("no_payload", None),
        ("bad_payload", None),
    ),
    (
        json.dumps({**FLAT_MESSAGE, "payload": []}),
        ("no_payload", None),
        ("bad_payload", None),
    ),
    (
        json.dumps({**FLAT_MESSAGE, "payload": ""}),
        ("no_payload", None),
        ("bad_payload", None),
    ),
    (
        json.dumps({**FLAT_MESSAGE, "payload": {}}),
        ("missing_key", "operation_id"),
        ("no_time", None),
    ),
    (
        make_transaction_message(operation_id=ABSENT, Operation_Id="a1"),
        ("missing_key", "operation_id"),
        LOADED,
    ),
    (make_transaction_message(transaction_dt=None), LOADED, ("no_time", None)),
    (
        make_transaction_message(amount=1.0),
        ("bad_value", "amount"),
        ("bad_value", "amount"),
    ),
    (
        make_transaction_message(amount=True, status="s" * 21),
        ("bad_value", "status"),
        ("bad_value", "status"),
    ),
    (
        VALID_MESSAGE.replace("TRANSACTION", "transaction"),
        ("unknown_type", None),
        ("wrong_type", None),
    ),
    (make_rate_message(), LOADED, ("wrong_type", None)),
    (
        make_rate_message(currency_code=None, date_update="?"),
        ("missing_key", "currency_code"),
        ("wrong_type", None),
    ),
    (
        make_rate_message(currency_code_with=ABSENT),
        ("missing_key", "currency_code_with"),
        ("wrong_type", None),
    ),
    ("{}", ("unknown_type", None), ("wrong_type", None)),
    *(
        (message, INVALID_JSON, INVALID_JSON)
        for message in (
            None,
            "",
            "null",
            '""',
            f"[{VALID_MESSAGE}]",
            VALID_MESSAGE[:-1],
            VALID_MESSAGE + "}",
            VALID_MESSAGE + "]}",
            VALID_MESSAGE + ",",
            VALID_MESSAGE + VALID_MESSAGE,
            f"{VALID_MESSAGE},{VALID_MESSAGE}",
            VALID_MESSAGE.replace('"', "'"),
            VALID_MESSAGE.replace("100", "NaN"),
            VALID_MESSAGE.replace("100", "0100"),
            VALID_MESSAGE.replace("100", "01.5"),
            VALID_MESSAGE.replace("nowhere", "no\\where\t"),
        )
    ),
]
MESSAGES = [message for message, _, _ in VALIDATION_CASES]


def test_direct_load_validation_results(spark):
    validated_df = validate_messages(
        make_dataframe(spark, "topic_messages", make_topic_rows(MESSAGES))
    )
    assert bag(validated_df, "message", "reason", "bad_field") == bag(
        (message, *expected) for message, expected, _ in VALIDATION_CASES
    )
    expected_counts = {
        "received": len(MESSAGES),
        "transactions": 5,
        "currencies": 1,
        "refused": len(MESSAGES) - 6,
    }
    assert batch_counts(validated_df).first().asDict() == expected_counts


def test_raw_load_validation_results(spark):
    validated_df = validate_raw(
        make_dataframe(spark, "raw_transactions", make_raw_rows(MESSAGES)), TRANSACTIONS
    )
    assert bag(validated_df, "raw_json", "reason", "bad_field") == bag(
        (message, *expected) for message, _, expected in VALIDATION_CASES
    )


def test_raw_layer_accepts_any_payload_of_known_type(spark):
    raw_df = to_raw_records(
        make_dataframe(spark, "topic_messages", make_topic_rows(MESSAGES)), lit(None)
    )
    expected = [
        (message,)
        for message, (reason, _), _ in VALIDATION_CASES
        if reason not in ("invalid_json", "unknown_type")
    ]
    assert bag(raw_df, "raw_json") == bag(expected)


def test_unquoted_numbers_preserve_precision(spark):
    rate_literals = [
        "123456789012.123456",
        "0.12345649999999999999",
        "1234567890121234565e-7",
    ]
    messages = [
        make_rate_message(currency_with_div="?").replace('"?"', number)
        for number in rate_literals
    ]
    messages += [
        make_transaction_message(country="?").replace('"?"', number)
        for number in ("1.50", "1e3", "1e400")
    ]
    messages.append(make_transaction_message(country='a": 1.50'))
    messages_df = make_dataframe(spark, "topic_messages", make_topic_rows(messages))
    expected_rates = ["123456789012.123456", "0.123456", "123456789012.123457"]
    assert bag(parse_valid_messages(messages_df, RATES), "currency_with_div") == bag(
        (Decimal(r),) for r in expected_rates
    )
    countries = bag(parse_valid_messages(messages_df, TRANSACTIONS), "country")
    assert countries == bag([("1.50",), ("1e3",), ("1e400",), ('a": 1.50',)])


def test_day_prefilter_has_no_false_negatives(spark):
    other_day_message = make_transaction_message(transaction_dt="2022-10-02")
    target_day_messages = [
        VALID_MESSAGE,
        json.dumps({"transaction_dt": "2022-10-02", **json.loads(VALID_MESSAGE)}),
        VALID_MESSAGE.replace("2022-10-01", "2022\\u002d10-01")[:-1]
        + ', "transaction_dt": "2022-10-02"}',
    ]
    raw_df = make_dataframe(
        spark,
        "raw_transactions",
        make_raw_rows([*target_day_messages, other_day_message, "not json", None]),
    )
    filtered_df = prefilter_by_day(raw_df, TRANSACTIONS, [OCT_1])
    assert bag(filtered_df, "raw_json") == bag(
        (message,) for message in [*target_day_messages, "not json", None]
    )
    assert bag(parse_raw(filtered_df, TRANSACTIONS), "date_update") == {(OCT_1,): 3}


def is_strict_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


EDIT_STRATEGY = st.tuples(
    st.integers(0, len(VALID_MESSAGE)),
    st.integers(0, 3),
    st.text('{}[]",:\\ .-+eu01x\n', max_size=3),
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(edits=st.lists(EDIT_STRATEGY, min_size=300, max_size=300, unique=True))
def test_json_validation_matches_strict_parser(spark, edits):
    messages = {
        VALID_MESSAGE[:start] + inserted + VALID_MESSAGE[start + n_removed :]
        for start, n_removed, inserted in edits
    }
    messages_df = spark.createDataFrame(
        [(message,) for message in messages], "message string"
    )
    expected = bag((message, is_strict_json_object(message)) for message in messages)
    assert (
        bag(with_message_type(messages_df, "message"), "message", "is_json") == expected
    )
    assert (
        bag(
            parse_envelope(messages_df, "message", TRANSACTIONS.fields),
            "message",
            "is_json",
        )
        == expected
    )


def test_decimal_digits_are_preserved_and_nested_decimals_stay_numeric(spark):
    messages = [
        template.replace('"nowhere"', value)
        for template in (VALID_MESSAGE, json.dumps(FLAT_MESSAGE))
        for value in ("1.50", '{"a":1.25}')
    ]
    parsed_df = parse_raw(
        make_dataframe(spark, "raw_transactions", make_raw_rows(messages)), TRANSACTIONS
    )
    assert bag(parsed_df, "country") == {("1.50",): 2, ('{"a":1.25}',): 2}
