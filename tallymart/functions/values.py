"""Parsers that convert string fields to their staging column types.

Spark's casts are more lenient than the warehouse allows: they accept ``2022`` as a timestamp and ignore
tabs around a number. Each parser therefore validates the format first. Invalid values return null
instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, regexp_extract, when

from tallymart.schemas import RATE_TYPE, TEXT_TYPE, TIME, Field

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
RATE_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = (
    rf"\A({DATE_PATTERN}(?:\z|[ T]{_TIME_OF_DAY_PATTERN}))(?:{_TIMEZONE_PATTERN})?\z"
)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer within the range of ``data_type``. Values such as ``1.0`` are rejected."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_rate(text: Column) -> Column:
    """Parse a decimal number, rounding half away from zero to six decimal places.

    The magnitude is checked as a double first, because casting ``1e-999999999`` directly to decimal would
    try to expand all of its digits.
    """
    magnitude = when(text.rlike(RATE_PATTERN), F.abs(text.try_cast("double")))
    return when(magnitude < 1e-7, lit(0).cast(RATE_TYPE)).when(
        magnitude < 1e13, text.try_cast(RATE_TYPE)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time. A time zone suffix is dropped without applying its offset."""
    return regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast(TIME)


def to_staging_type(text: Column, field: Field) -> Column:
    """Convert ``text`` to the staging type of ``field``, returning null if it is invalid."""
    if field.data_type == TEXT_TYPE:
        return when(length(text) <= field.max_length, text)
    if field.data_type == TIME:
        return parse_timestamp(text)
    if field.data_type == RATE_TYPE:
        return parse_rate(text)
    return parse_integer(text, field.data_type)
