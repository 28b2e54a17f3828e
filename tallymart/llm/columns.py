"""Column helpers for operators that add result columns to an input DataFrame."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    split,
    transform,
)

# Word delimiters, for use inside a regex character class: space, tab, LF, VT, FF and CR.
WHITESPACE = r"\x20\x09-\x0D"


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on whitespace, dropping empty strings. Null returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITESPACE}]+"), "")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing columns with the same names.

    The struct goes through ``explode`` so that a downstream filter on a field cannot make Spark evaluate it twice.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
