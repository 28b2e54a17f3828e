"""Tests for casting strings to staging column types, CSV parsing and date/time helpers."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from tallymart.functions.csv_text import split_cells, unquote
from tallymart.functions.times import day_range, to_microseconds, to_whole_seconds
from tallymart.functions.values import to_staging_type
from tallymart.runtime import session_settings
from tallymart.schemas import RATE_TYPE, TEXT_TYPE, TIME, Field
from tests.builders import OCT_1, OCT_2, parse_timestamp

INTEGER_CASES = {
    "7": 7,
    " +007 ": 7,
    "-0": 0,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "1.0": None,
    "1e3": None,
    "7\n": None,
    "\t7": None,
    "- 7": None,
    "٧": None,
    "": None,
}
RATE_CASES = {
    "0.905": Decimal("0.905"),
    " +.5 ": Decimal("0.5"),
    "5.": Decimal(5),
    "9.35E-2": Decimal("0.0935"),
    "0.0000005": Decimal("0.000001"),
    "-0.0000005": Decimal("-0.000001"),
    "0.00000049999999999999999999": Decimal(0),
    "0." + "3" * 60: Decimal("0.333333"),
    "999999999999.9999994": Decimal("999999999999.999999"),
    "999999999999.9999995": None,
    "1e-999999999": Decimal(0),
    "0e999999999999": Decimal(0),
    "1e999999999": None,
    "NaN": None,
    "0,9": None,
    "1d": None,
    ".": None,
}
TIMESTAMP_CASES = {
    "2022-10-01": parse_timestamp("2022-10-01 00:00"),
    "2022-10-01T23:30:00-05:00": parse_timestamp("2022-10-01 23:30"),
    "2022-10-01 10:00:00.123456Z": parse_timestamp("2022-10-01 10:00:00.123456"),
    "2022-03-13 02:30:00": parse_timestamp("2022-03-13 02:30"),
    "2024-02-29": parse_timestamp("2024-02-29"),
    "2022-02-29": None,
    "0000-01-01": None,
    "2022-10-01 24:00:00": None,
    "2022-10-01 23:59:60": None,
    "2022-10-01 10:00": None,
    "2022-10-01 10:00:00.1234567": None,
    "2022-10-01Z": None,
    " 2022-10-01": None,
    "2022-10-01\n": None,
    "2022": None,
}
STRING_CASES = {"": "", " a ": " a ", "🙂🙂🙂": "🙂🙂🙂", "abcd": None}


def evaluate_expression(spark, inputs, expression) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "field, expected",
    [
        (Field("f", "bigint"), INTEGER_CASES),
        (Field("f", "int"), {"2147483647": 2**31 - 1, "2147483648": None}),
        (Field("f", RATE_TYPE), RATE_CASES),
        (Field("f", TIME), TIMESTAMP_CASES),
        (Field("f", TEXT_TYPE, 3), STRING_CASES),
    ],
    ids=["bigint", "int", "rate", "time", "text"],
)
def test_to_staging_type_accepts_only_valid_values(spark, field, expected, ansi):
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        assert evaluate_expression(
            spark, [*expected, None], to_staging_type(col("text"), field)
        ) == {**expected, None: None}


def test_splits_and_unquotes_csv_cells(spark):
    expected = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ' a ,back\\slash,""""': [" a ", "back\\slash", '"'],
        '"open,b': ['"open', "b"],
        '"' + 'x""' * 50_000 + '",z': ['x"' * 50_000, "z"],
    }
    assert (
        evaluate_expression(
            spark, expected, transform(split_cells(col("text")), unquote)
        )
        == expected
    )


def test_timestamp_arithmetic_ignores_session_time_zone_and_epoch_boundary(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "1970-01-01 00:00:00.25",
        "2022-03-13 01:30:00",
        "2022-03-13 03:30:00",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.createDataFrame([(ts,) for ts in timestamps], "t string").select(
            col("t").cast(TIME)
        )
        seconds, micros = zip(
            *df.select(to_whole_seconds("t"), to_microseconds("t")).collect()
        )
    assert (
        seconds[1] - seconds[0],
        micros[1] - micros[0],
        seconds[3] - seconds[2],
    ) == (1, 750_000, 7200)


def test_day_ranges():
    assert day_range("2022-10-01") == [OCT_1]
    assert day_range(parse_timestamp("2022-10-01 05:00"), OCT_2) == [OCT_1, OCT_2]
    with pytest.raises(ValueError, match="before the first"):
        day_range(OCT_2, OCT_1)
