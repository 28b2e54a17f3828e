"""Strict, lossless JSON parsing with ``from_json``.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the first
value, and parses fractional numbers as doubles. None of this is acceptable for financial messages.
"""

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, regexp_replace, when

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}

# Used as both the wrapper key and the sentinel value. It is random so that no message can spoof either.
_SENTINEL = f"_{secrets.token_hex(12)}"

# A quote after a word character closes a string, and a following colon identifies that string as a key.
_KEY_END_PATTERN = r'"(?<=\w")\s*+:\s*+'
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"


def may_contain_escaped_ascii(text: Column) -> Column:
    """Check whether JSON text contains a Unicode escape that could encode an ASCII letter or digit."""
    return text.contains("\\u00") & text.rlike(r"\\u00[0-7]")


def may_contain_any(text: Column, *words: str) -> Column:
    """Return false only if no string in the JSON text can equal one of ``words``. Much cheaper than parsing."""
    return reduce(
        or_, (text.contains(f'"{word}"') for word in words)
    ) | may_contain_escaped_ascii(text)


def quote_floats(text: Column) -> Column:
    """Quote numbers that have a decimal point or an exponent, so they are parsed without precision loss.

    Nested values are rewritten too, so extract only scalar values from the result.
    """
    return regexp_replace(text, f"({_KEY_END_PATTERN})({_FLOAT_PATTERN})", '$1"$2"')


def may_be_reformatted_number(value: Column) -> Column:
    """Check whether a string from ``from_json`` could be a number that was round-tripped through a double."""
    return value.contains(".") | value.contains("Infinity")


def parse_with_sentinel(
    text: Column, object_schema: str, sentinel_field: str
) -> Column:
    """Parse ``text`` as the first element of an array whose second element is a sentinel.

    The parser must read past the object to reach the sentinel, so trailing content is detected. Input that
    closes the array early leaves the sentinel outside it. ``sentinel_field`` is any string field in the schema.
    Select the result as a separate column and pass that column to ``extract_parsed_object``.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['),
        text,
        lit(f',{{"{sentinel_field}":"{_SENTINEL}"}}]}}'),
    )
    return from_json(
        wrapped_json,
        f"{_SENTINEL} array<{object_schema}>, _damaged string",
        _STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(parsed: Column, sentinel_field: str) -> Column:
    """Return the object parsed by ``parse_with_sentinel``, or null if the input was not exactly one valid object."""
    is_valid = parsed["_damaged"].isNull() & (
        get(parsed[_SENTINEL], 1)[sentinel_field] == _SENTINEL
    )
    return when(is_valid, get(parsed[_SENTINEL], 0))
