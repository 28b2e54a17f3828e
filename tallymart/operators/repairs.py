"""Repairs for quarantined records whose errors have an unambiguous fix.

Ambiguous cases, such as a masked account or a truncated message, are left unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get_json_object,
    isnull,
    regexp_replace,
    translate,
    when,
)

from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.operators.raw_records import validate_raw
from tallymart.schemas import RecordKind


def _fix_single_quotes(text: Column, kind: RecordKind) -> Column:
    """Convert ``{'a': 1}`` to ``{"a": 1}``, unless the text already contains double quotes."""
    return when(text.contains('"'), text).otherwise(translate(text, "'", '"'))


def _fix_double_encoded_payload(text: Column, kind: RecordKind) -> Column:
    """Decode a double-encoded payload from a JSON string into an object."""
    members = (get_json_object(text, path) for path in ("$.object_type", "$.payload"))
    decoded = format_string('{"object_type":"%s","payload":%s}', *members)
    return when(text.rlike(r'"payload"\s*:\s*"\{'), decoded).otherwise(text)


def _fix_type_case(text: Column, kind: RecordKind) -> Column:
    """Normalise the case of ``object_type``, e.g. ``transaction`` to ``TRANSACTION``."""
    return regexp_replace(
        text,
        rf'("object_type"\s*:\s*")(?i:{kind.object_type})"',
        f'$1{kind.object_type}"',
    )


def _fix_day_first_date(text: Column, kind: RecordKind) -> Column:
    """Convert a day-first date to ISO format, e.g. ``28.09.2022`` to ``2022-09-28``."""
    return regexp_replace(
        text, rf'("{kind.time_field}"\s*:\s*")(\d\d)\.(\d\d)\.(\d{{4}})', "$1$4-$3-$2"
    )


def _fix_decimal_comma(text: Column, kind: RecordKind) -> Column:
    """Normalise decimal commas in rates (``0,36`` to ``0.36``) and amounts (``1500,00`` to ``1500``).

    Ambiguous values such as ``1,500`` are left unchanged.
    """
    with_fixed_rate = regexp_replace(
        text, r'("currency_with_div"\s*:\s*"-?\d+),(?!\d{3}")(\d+")', "$1.$2"
    )
    return regexp_replace(with_fixed_rate, r'("amount"\s*:\s*"-?\d+),00?"', '$1"')


REPAIRS: dict[str, Callable[[Column, RecordKind], Column]] = {
    "single_quotes": _fix_single_quotes,
    "payload_as_text": _fix_double_encoded_payload,
    "type_case": _fix_type_case,
    "day_first_time": _fix_day_first_date,
    "decimal_comma": _fix_decimal_comma,
}


def repair_raw(quarantined: DataFrame, kind: RecordKind) -> DataFrame:
    """Return ``id``, the applied ``repairs`` and the new ``raw_json`` for rows that are valid after repair."""
    df = quarantined
    text = col("raw_json")
    applied_repairs = []
    for name, repair in REPAIRS.items():
        df = with_columns_evaluated_once(df, {name: repair(text, kind)})
        applied_repairs.append(when(col(name) != text, name))
        text = col(name)
    repaired = df.select(
        "id", concat_ws(",", *applied_repairs).alias("repairs"), text.alias("raw_json")
    )
    return (
        validate_raw(repaired.filter(col("repairs") != ""), kind)
        .filter(isnull("reason"))
        .select(*repaired.columns)
    )
