"""Parse CSV lines into typed records, mapping columns by each file's header.

Input rows have ``line_text``, a file identifier column and a ``line_no`` that orders lines within the file.
Headers are broadcast to avoid shuffling the lines, so one very large file causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymart.functions.csv_text import contains_column_name, split_cells, unquote
from tallymart.functions.times import Days, day_of, is_in_days
from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.operators.records import (
    select_invalid_records,
    select_valid_records,
    invalid_field_names,
    text_column,
    cast_fields,
)
from tallymart.runtime import broadcast_if_small, materialize
from tallymart.schemas import Field, RecordKind

# Upper bound on the size of one layout row: a file name and its field positions.
_LAYOUT_BYTES = 400


def extract_headers(
    lines: DataFrame, file_column: str, likely: Column | bool = False
) -> DataFrame:
    """Return the first line of each file as ``header_no`` and ``header``.

    Finding the minimum line number avoids sorting the lines. The same pass captures the text of the few
    ``likely`` headers, so a second scan is needed only if a file does not start with exactly one of them.
    """
    candidate_columns = [
        when(lit(likely), col(name)).alias(f"noted_{name}")
        for name in ("line_no", "line_text")
    ]
    first_lines = materialize(
        lines.groupBy(file_column, *candidate_columns)
        .agg(F.min("line_no").alias("line_no"), count("*").alias("n_lines"))
        .withColumn("first_no", F.min("line_no").over(Window.partitionBy(file_column)))
        .filter(isnotnull(file_column) & (col("line_no") == col("first_no")))
        .select(
            file_column, "line_no", "n_lines", col("noted_line_text").alias("line_text")
        )
    )
    if not first_lines.filter(isnull("line_text") | (col("n_lines") > 1)).isEmpty():
        header_keys = first_lines.select(file_column, "line_no").distinct()
        first_lines = lines.join(
            broadcast_if_small(header_keys), [file_column, "line_no"]
        )
    return first_lines.select(
        file_column, col("line_no").alias("header_no"), col("line_text").alias("header")
    )


def validate_lines(
    lines: DataFrame,
    kind: RecordKind,
    file_column: str,
    headers: DataFrame | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Parse and validate each non-empty line using its file's header.

    Adds the fields of ``kind``, ``reason`` (``bad_encoding`` or ``bad_value``), ``bad_field`` and ``n_bad_fields``.
    A field missing from the line or header is treated as empty, which is valid for text but not for numbers or
    timestamps. Headers remain in the output as invalid lines flagged ``like_header``. Unless ``headers`` supplies
    each file's ``header``, they are extracted from the lines, which also adds ``header_no``.

    If ``days`` is given, the timestamp is cast first, and only lines on those days or with no valid timestamp are kept.
    """
    if headers is None:
        # The timestamp is required, so every usable header contains that column name.
        headers = extract_headers(
            lines,
            file_column,
            likely=contains_column_name(col("line_text"), kind.time_field),
        )
    field_positions = (
        (array_position("names", name) - 1).cast("int").alias(name)
        for name in kind.field_names
    )
    layouts = (
        headers.withColumn("names", transform(split_cells(col("header")), unquote))
        .withColumns(
            {"header_hash": xxhash64("header"), "place": struct(*field_positions)}
        )
        .drop("header", "names")
    )
    lines_with_layout = lines.filter(col("line_text") != "").join(
        broadcast_if_small(layouts, _LAYOUT_BYTES), file_column
    )

    parsed, fields = (
        with_columns_evaluated_once(
            lines_with_layout, {"cells": split_cells(col("line_text"))}
        ),
        kind.fields,
    )
    if days is not None:
        timestamped = _cast_cells(
            parsed, [field for field in fields if field.name == kind.time_field]
        )
        parsed = timestamped.filter(is_in_days(day_of(kind.time_field), [*days, None]))
        fields = [field for field in fields if field.name != kind.time_field]
    parsed = _cast_cells(parsed, fields)

    invalid_fields = invalid_field_names(kind)
    first_invalid_field = coalesce(*invalid_fields)
    return parsed.select(
        *lines.columns,
        *kind.field_names,
        when(~is_valid_utf8("line_text"), "bad_encoding")
        .when(first_invalid_field.isNotNull(), "bad_value")
        .alias("reason"),
        first_invalid_field.alias("bad_field"),
        sum(name.isNotNull().cast("int") for name in invalid_fields).alias(
            "n_bad_fields"
        ),
        *headers.drop(file_column, "header").columns,
        (xxhash64("line_text") == col("header_hash")).alias("like_header"),
    )


def validate_csv(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Run ``validate_lines`` on lines stored with ``file_no`` and ``line_no``, and drop the header rows."""
    validated = validate_lines(lines, kind, "file_no")
    return validated.filter(col("line_no") != col("header_no")).drop(
        "header_no", "like_header"
    )


def parse_csv(lines: DataFrame, kind: RecordKind, *extra_columns: str) -> DataFrame:
    """Parse stored lines and return the valid records as staging rows, with ``extra_columns`` first."""
    return select_valid_records(validate_csv(lines, kind), kind, *extra_columns)


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, excluding each file's header but not duplicates of it."""
    sanitized_text = make_valid_utf8("line_text").alias("line_text")
    rejected = select_invalid_records(validated).select(
        "file_name", "reason", "bad_field", sanitized_text, "like_header"
    )
    return rejected.exceptAll(rejected.filter("like_header").distinct()).drop(
        "like_header"
    )


def _cast_cells(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    raw_cells = {
        text_column(field.name): coalesce(get("cells", f"place.{field.name}"), lit(""))
        for field in fields
    }
    unquoted_cells = {column: unquote(col(column)) for column in raw_cells}
    return cast_fields(df.withColumns(raw_cells).withColumns(unquoted_cells), fields)
