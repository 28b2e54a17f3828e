"""Parsing and validation of stored raw rows into typed records."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftleft,
    spark_partition_id,
    when,
)

from tallymart.functions.json_text import may_contain_escaped_ascii
from tallymart.functions.times import is_in_days
from tallymart.functions.values import DATE_PATTERN
from tallymart.operators.envelope import parse_envelope, with_message_type
from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.operators.records import (
    select_invalid_records,
    select_valid_records,
    invalid_field_names,
    get_field_text,
    cast_fields,
)
from tallymart.schemas import RecordKind

RECORD_DAY = "record_day"


def scan_raw(raw: DataFrame, kind: RecordKind) -> DataFrame:
    """Return raw rows containing valid JSON of ``kind``, based on the type in the JSON, not the stored column."""
    typed = with_message_type(raw, "raw_json")
    return typed.filter(col("message_type") == kind.object_type).select(*raw.columns)


def validate_raw(raw: DataFrame, kind: RecordKind) -> DataFrame:
    """Parse each raw row into typed fields, with a rejection reason if it is invalid.

    Adds the kind's fields, ``reason`` and ``bad_field``. The reason is the first match among
    ``invalid_json``, ``wrong_type``, ``bad_payload``, ``no_time`` and ``bad_value``. Unlike the direct
    stream load, this accepts top-level fields and null keys, but requires a timestamp to derive the day.
    """
    typed = cast_fields(parse_envelope(raw, "raw_json", kind.fields), kind.fields)
    parse_error = (
        when(~col("is_json"), "invalid_json")
        .when(~col("message_type").eqNullSafe(kind.object_type), "wrong_type")
        .when(col("payload_shape") == "other", "bad_payload")
        .when(get_field_text(kind.time_field).isNull(), "no_time")
    )
    bad_field = when(isnull("unreadable"), coalesce(*invalid_field_names(kind)))
    reason = when(isnotnull("bad_field"), "bad_value").otherwise(col("unreadable"))
    return (
        typed.withColumn("unreadable", parse_error)
        .withColumn("bad_field", bad_field)
        .select(*raw.columns, *kind.field_names, reason.alias("reason"), "bad_field")
    )


def parse_raw(raw: DataFrame, kind: RecordKind, *passthrough_cols: str) -> DataFrame:
    """Return valid raw records as staging rows, with the raw ``passthrough_cols`` first."""
    return select_valid_records(validate_raw(raw, kind), kind, *passthrough_cols)


def select_raw_rejects(validated: DataFrame, kind: RecordKind) -> DataFrame:
    """Return the rows rejected by ``validate_raw`` in the quarantine table's schema."""
    source_table = lit(f"raw_{kind.name}").alias("source_table")
    return select_invalid_records(validated).select(
        source_table, "id", "reason", "bad_field", "raw_json", "loaded_at"
    )


def shown_day(kind: RecordKind) -> Column:
    """Extract the record's only possible date from ``raw_json`` by regex, which is much cheaper than parsing.

    Returns null if the date is missing, ambiguous or invalid, or if escape sequences could hide one.
    """
    text = col("raw_json")
    dates = array_distinct(
        regexp_extract_all(
            text, lit(rf'"{kind.time_field}"\s*:\s*"({DATE_PATTERN})'), 1
        )
    )
    return when(
        ~may_contain_escaped_ascii(text), array_join(dates, "&").try_cast("date")
    )


def prefilter_by_day(
    raw: DataFrame, kind: RecordKind, days: Collection[date]
) -> DataFrame:
    """Drop rows known to fall outside ``days``. Rows with a null ``shown_day`` are kept for parsing.

    The warehouse's raw tables store that day and are sorted by it, so Parquet predicate pushdown skips the
    JSON of other days. External raw tables require a full scan.
    """
    if RECORD_DAY not in raw.columns:
        raw = with_columns_evaluated_once(raw, {RECORD_DAY: shown_day(kind)})
    return raw.filter(is_in_days(col(RECORD_DAY), [*days, None]))


def assign_raw_id(df: DataFrame, first_id: int, n_partitions: int) -> DataFrame:
    """Add a unique ``id`` starting at ``first_id``, interleaved across partitions to avoid a shuffle."""
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    return df.coalesce(n_partitions).withColumn(
        "id", row_index * n_partitions + spark_partition_id() + first_id
    )
