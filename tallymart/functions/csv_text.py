"""Helpers for parsing CSV lines when the column count and order vary between files.

Spark's CSV reader applies one schema to all files by position and reads empty strings as null. Here each
file's header determines its columns, and empty strings are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes. A cell with malformed quoting ends at the next comma."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), quoted_cells).otherwise(split(line, ",", -1))


def contains_column_name(line: Column, name: str) -> Column:
    """Check for ``name`` (not regex-escaped) as a comma-delimited cell, as in a header. Much cheaper than splitting."""
    return line.contains(name) & line.rlike(f'(^|,)"?{name}"?(,|$)')


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner_text = substring(cell, lit(2), length(cell) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)
