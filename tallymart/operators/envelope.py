"""Parse the JSON envelope ``{"object_type": ..., "payload": {...}}`` that wraps every message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    map_contains_key,
    when,
)

from tallymart.functions.json_text import (
    extract_parsed_object,
    may_be_reformatted_number,
    parse_with_sentinel,
    quote_floats,
)
from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.operators.records import text_column
from tallymart.schemas import RATE_TYPE, TEXT_TYPE, Field

_TYPE_FIELD = "object_type"


def with_message_type(df: DataFrame, json_column: str) -> DataFrame:
    """Add ``is_json`` (true for a single, strictly valid JSON object) and ``message_type`` (top-level object_type)."""
    envelope = extract_parsed_object(col("parsed"), _TYPE_FIELD)
    parsed = df.withColumn(
        "parsed",
        parse_with_sentinel(
            col(json_column), "struct<object_type: string>", _TYPE_FIELD
        ),
    )
    columns = {"is_json": envelope.isNotNull(), "message_type": envelope["object_type"]}
    return with_columns_evaluated_once(parsed, columns).drop("parsed")


def parse_envelope(
    df: DataFrame, json_column: str, fields: Sequence[Field]
) -> DataFrame:
    """Add the same columns as ``with_message_type``, plus the message's record fields.

    ``payload_shape`` is ``object``, ``absent`` or ``other``. Each of ``fields`` is extracted as a string
    column, from the payload object if there is one and otherwise from the top level.

    Most messages are parsed once. They are parsed again only to preserve a decimal's original digits, or when
    there is no payload object, since only a map can distinguish a null payload from a missing one.
    """
    fields_ddl = ", ".join(f"{field.name}: string" for field in fields)
    envelope_ddl = f"object_type: string, payload: struct<{fields_ddl}>"
    message = col(json_column)
    nested = col("nested")
    flat = col("flat")
    has_payload = nested["payload"].isNotNull()
    field_texts = {
        field.name: coalesce(f"nested.payload.{field.name}", f"flat.{field.name}")
        for field in fields
    }
    exact_fields = [
        field.name for field in fields if field.data_type in (TEXT_TYPE, RATE_TYPE)
    ]
    needs_exact_parse = may_be_reformatted_number(
        concat_ws(" ", *(field_texts[name] for name in exact_fields))
    )
    exact = parse_with_sentinel(
        quote_floats(message), f"struct<{envelope_ddl}, {fields_ddl}>", _TYPE_FIELD
    )
    parse_exprs = {
        "nested": parse_with_sentinel(message, f"struct<{envelope_ddl}>", _TYPE_FIELD),
        "flat": when(
            ~has_payload,
            parse_with_sentinel(message, "map<string, string>", _TYPE_FIELD),
        ),
        "exact": when(needs_exact_parse, exact),
    }
    for column, parse_expr in parse_exprs.items():
        df = df.withColumn(column, parse_expr).withColumn(
            column, extract_parsed_object(col(column), _TYPE_FIELD)
        )

    def get_original_text(name: str) -> Column:
        exact_text = when(has_payload, col(f"exact.payload.{name}")).otherwise(
            col(f"exact.{name}")
        )
        return when(
            isnull("exact") | field_texts[name].rlike(r"^[\[{]"), field_texts[name]
        ).otherwise(exact_text)

    columns = {
        "is_json": has_payload | flat.isNotNull(),
        "message_type": when(has_payload, nested[_TYPE_FIELD]).otherwise(
            flat[_TYPE_FIELD]
        ),
        "payload_shape": when(has_payload, "object")
        .when(map_contains_key(flat, "payload"), "other")
        .otherwise("absent"),
        **{
            text_column(name): get_original_text(name) if name in exact_fields else text
            for name, text in field_texts.items()
        },
    }
    return with_columns_evaluated_once(df, columns).drop(*parse_exprs)
