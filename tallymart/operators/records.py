"""Type casting and validation shared by all three record sources.

A *validated* DataFrame has one row per input record, with the typed fields, ``reason`` (the rejection
reason, null for valid records) and ``bad_field``. Invalid input is flagged and never fails a job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from tallymart.functions.times import Days, day_of, is_in_days
from tallymart.functions.values import to_staging_type
from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.schemas import TRANSACTIONS, Field, RecordKind


def cast_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a typed column for each field by casting its ``text_column``."""
    return with_columns_evaluated_once(
        df,
        {
            field.name: to_staging_type(get_field_text(field.name), field)
            for field in fields
        },
    )


def text_column(name: str) -> str:
    """Return the name of the column that holds a field's original text, before casting."""
    return f"{name}_text"


def get_field_text(name: str) -> Column:
    return col(text_column(name))


def invalid_field_names(kind: RecordKind) -> list[Column]:
    """Return one expression per field, in staging order: its name if its value failed to cast, else null."""
    checks = (
        f"IF({name} IS NULL AND {text_column(name)} IS NOT NULL, '{name}', NULL)"
        for name in kind.field_names
    )
    return list(map(expr, checks))


def conform_staging(
    records: DataFrame, kind: RecordKind, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the columns of the kind's staging table."""
    business_day = (
        [day_of(kind.time_field).alias("date_update")] if kind is TRANSACTIONS else []
    )
    return records.select(*passthrough_cols, *kind.field_names, *business_day)


def select_valid_records(
    validated: DataFrame, kind: RecordKind, *passthrough_cols: str
) -> DataFrame:
    """Return the records that passed validation as staging rows."""
    return conform_staging(validated.filter(isnull("reason")), kind, *passthrough_cols)


def select_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, the complement of ``select_valid_records``."""
    return validated.filter(isnotnull("reason"))


def clear_valid_source_text(validated: DataFrame, source_text_col: str) -> DataFrame:
    """Set the source text of valid records to null before caching, since only invalid records need it."""
    return validated.withColumn(
        source_text_col, when(isnotnull("reason"), col(source_text_col))
    )


def filter_days(records: DataFrame, kind: RecordKind, days: Days) -> DataFrame:
    """Return the records whose event time, not ingestion time, falls on one of ``days``."""
    return records.filter(is_in_days(day_of(kind.time_field), days))
