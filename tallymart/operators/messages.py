"""Convert topic messages to raw rows and typed records. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallymart.functions.json_text import may_contain_any
from tallymart.operators.envelope import parse_envelope, with_message_type
from tallymart.operators.payments import DONE, is_payment, filter_payments
from tallymart.operators.records import (
    select_valid_records,
    invalid_field_names,
    get_field_text,
    cast_fields,
)
from tallymart.schemas import RATES, RECORD_KINDS, TRANSACTIONS, RecordKind

POSITION_COLUMNS = ("partition_no", "offset_no")
OBJECT_TYPES = [kind.object_type for kind in RECORD_KINDS]


def to_raw_records(messages: DataFrame, loaded_at: Column) -> DataFrame:
    """Return each transaction or rate message verbatim as ``raw_json``, with its type and load time."""
    typed = with_message_type(messages, "message")
    return typed.filter(col("message_type").isin(OBJECT_TYPES)).select(
        col("message").alias("raw_json"),
        col("message_type").alias("object_type"),
        loaded_at.alias("loaded_at"),
    )


def filter_by_type(df: DataFrame, kind: RecordKind) -> DataFrame:
    """Keep rows whose ``object_type`` exactly matches that of ``kind``."""
    return df.filter(col("object_type") == kind.object_type)


def validate_messages(
    messages: DataFrame, kinds: Sequence[RecordKind] = RECORD_KINDS
) -> DataFrame:
    """Flatten and cast each message's payload, and tag invalid messages with a rejection reason.

    Adds ``object_type``, the fields of all ``kinds``, ``reason`` and ``bad_field``. The reason is the
    first match among ``invalid_json``, ``unknown_type``, ``no_payload``, ``missing_key`` and
    ``bad_value``. Record fields outside the payload are ignored, and only key fields must be non-null.
    """
    fields = {field.name: field for kind in kinds for field in kind.fields}
    typed = cast_fields(
        parse_envelope(messages, "message", list(fields.values())), fields.values()
    )

    message_type = col("message_type")
    is_known_type = coalesce(
        message_type.isin([kind.object_type for kind in kinds]), lit(False)
    )
    has_payload = col("payload_shape") == "object"
    missing_keys, bad_values = [], []
    for kind in kinds:
        matches_kind = has_payload & (message_type == kind.object_type)
        null_key_names = [
            when(get_field_text(name).isNull(), lit(name)) for name in kind.key_fields
        ]
        missing_keys.append(when(matches_kind, coalesce(*null_key_names)))
        bad_values.append(when(matches_kind, coalesce(*invalid_field_names(kind))))
    field_errors = {
        "missing_key": coalesce(*missing_keys),
        "bad_value": coalesce(*bad_values),
    }

    reason = (
        when(~col("is_json"), "invalid_json")
        .when(~is_known_type, "unknown_type")
        .when(~has_payload, "no_payload")
        .when(isnotnull("missing_key"), "missing_key")
        .when(isnotnull("bad_value"), "bad_value")
    )
    return typed.withColumns(field_errors).select(
        *messages.columns,
        message_type.alias("object_type"),
        *fields,
        reason.alias("reason"),
        coalesce(*field_errors).alias("bad_field"),
    )


def prefilter_messages(messages: DataFrame, *words: str) -> DataFrame:
    """Drop messages that cannot contain any of ``words`` as a value, without parsing them."""
    return messages.filter(may_contain_any(col("message"), *words))


def parse_valid_messages(
    messages: DataFrame, kind: RecordKind, *passthrough_columns: str
) -> DataFrame:
    """Parse the valid messages of one kind into staging rows, with ``passthrough_columns`` first."""
    return select_valid_records(
        validate_messages(prefilter_messages(messages, kind.object_type), [kind]),
        kind,
        *passthrough_columns,
    )


def parse_payment_messages(messages: DataFrame) -> DataFrame:
    """Parse valid messages into staging rows, keeping completed transactions between real accounts."""
    return filter_payments(
        parse_valid_messages(prefilter_messages(messages, DONE), TRANSACTIONS)
    )


def parse_payments_and_quotes(messages: DataFrame, target_currency: int) -> DataFrame:
    """Parse the valid messages needed to compute turnover: payments, and rates into ``target_currency``."""
    validated = validate_messages(prefilter_messages(messages, DONE, RATES.object_type))
    is_rate = col("object_type") == RATES.object_type
    is_relevant = when(is_rate, col("currency_code_with") == target_currency).otherwise(
        is_payment()
    )
    return validated.filter(isnull("reason") & is_relevant).drop(
        "message", "reason", "bad_field"
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the messages rejected by ``validate_messages``, unchanged and with their partition and offset."""
    return validated.filter(isnotnull("reason")).select(
        *POSITION_COLUMNS, "reason", "bad_field", "message"
    )


def batch_counts(validated: DataFrame) -> DataFrame:
    """Return one row of message counts: total (``received``), valid per kind, and rejected (``refused``)."""
    is_valid = isnull("reason")
    valid_counts = (
        count_if(is_valid & (col("object_type") == kind.object_type)).alias(kind.name)
        for kind in RECORD_KINDS
    )
    return validated.agg(
        count("*").alias("received"),
        *valid_counts,
        count_if(~is_valid).alias("refused"),
    )
