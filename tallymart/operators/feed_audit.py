"""Data quality checks for the message feed: offset gaps, out-of-order events and schema drift.

A topic has few partitions and they may be heavily skewed, so nothing here sorts a whole partition.
Offsets are bucketed into blocks; rows are sorted within a block, and only one summary per block is
sorted across the partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lag,
    left,
    lit,
    max_by,
    min_by,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from tallymart.functions.times import interval_seconds
from tallymart.operators.envelope import with_message_type
from tallymart.operators.frames import with_columns_evaluated_once
from tallymart.operators.messages import (
    OBJECT_TYPES,
    POSITION_COLUMNS,
    parse_valid_messages,
)
from tallymart.operators.payments import filter_has_timestamp
from tallymart.runtime import materialize
from tallymart.schemas import RECORD_KINDS, TRANSACTIONS

OFFSETS_PER_BLOCK = 65_536
WATERMARK_DELAYS_SECONDS = (0, 10, 60, 600, 3600, 86_400, 604_800)
ENVELOPE_FIELDS = ["object_type", "payload"]

_BLOCK_KEYS = ["partition_no", "block"]


def find_offset_gaps(
    messages: DataFrame, block_offsets: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the messages before and after it."""
    message_ranges = _with_offset_block(messages, block_offsets).select(
        *_BLOCK_KEYS,
        col("offset_no").alias("first_offset"),
        col("offset_no").alias("last_offset"),
        col("received_at").alias("first_received"),
        col("received_at").alias("last_received"),
    )
    block_ranges = message_ranges.groupBy(*_BLOCK_KEYS).agg(
        min_by("first_received", "first_offset").alias("first_received"),
        max_by("last_received", "last_offset").alias("last_received"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
    return _find_gaps_between_ranges(message_ranges, _BLOCK_KEYS).unionByName(
        _find_gaps_between_ranges(block_ranges, ["partition_no"])
    )


def _find_gaps_between_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    with_previous = ranges.withColumns(
        {
            "before": lag("last_offset").over(offset_window),
            "received_before": lag("last_received").over(offset_window),
        }
    )
    return with_previous.filter(col("before") + 1 < col("first_offset")).select(
        "partition_no",
        (col("before") + 1).alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        (col("first_offset") - col("before") - 1).alias("n_missing"),
        "received_before",
        col("first_received").alias("received_after"),
    )


def count_watermark_drops(
    messages: DataFrame,
    watermark_delays: tuple[int, ...] = WATERMARK_DELAYS_SECONDS,
    block_offsets: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Count the transactions per partition that each of ``watermark_delays`` (in seconds) would drop.

    A message's delay is how far its event time lags the maximum event time seen earlier in its partition.
    """
    event_times = filter_has_timestamp(
        parse_valid_messages(messages, TRANSACTIONS, *POSITION_COLUMNS)
    ).select(*POSITION_COLUMNS, "transaction_dt")
    events = _with_offset_block(materialize(event_times), block_offsets)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy("partition_no")
        .orderBy("block")
        .rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("offset_no")
        .rowsBetween(*preceding_frame)
    )
    max_before_block = (
        events.groupBy(*_BLOCK_KEYS)
        .agg(F.max("transaction_dt").alias("latest"))
        .select(
            *_BLOCK_KEYS,
            F.max("latest").over(preceding_blocks).alias("latest_before_block"),
        )
    )
    delay = greatest("latest_in_block", "latest_before_block") - col("transaction_dt")
    drop_counts = (
        struct(
            lit(watermark_delay).alias("limit_seconds"),
            count("*").alias("n_messages"),
            count_if(col("delay") > interval_seconds(watermark_delay)).alias("n_late"),
        )
        for watermark_delay in watermark_delays
    )
    return (
        events.withColumn(
            "latest_in_block", F.max("transaction_dt").over(preceding_rows)
        )
        .join(max_before_block, _BLOCK_KEYS)
        .withColumn("delay", delay)
        .groupBy("partition_no")
        .agg(array(*drop_counts).alias("losses"))
        .select("partition_no", inline("losses"))
    )


def _with_offset_block(messages: DataFrame, block_offsets: int) -> DataFrame:
    return messages.withColumn("block", expr(f"offset_no div {block_offsets}"))


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile the field names and JSON types that producers send, at the top level and in the payload."""
    is_declared = (col("field_level") == "top") & col("field_name").isin(
        ENVELOPE_FIELDS
    )
    for kind in RECORD_KINDS:
        in_payload = (col("field_level") == "payload") & (
            col("object_type") == kind.object_type
        )
        is_declared |= in_payload & col("field_name").isin(kind.field_names)
    field_keys = ["object_type", "field_level", "field_name"]
    return (
        _explode_json_fields(messages)
        .groupBy(*field_keys, left(schema_of_variant("member"), lit(3)).alias("type"))
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
        .groupBy(*field_keys, _json_type_name(col("type")).alias("value_kind"))
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("is_declared", is_declared)
    )


def _explode_json_fields(messages: DataFrame) -> DataFrame:
    """Explode messages of known types into one row per top-level or payload field, with its variant value in ``member``."""
    known_messages = with_message_type(messages, "message").filter(
        col("message_type").isin(OBJECT_TYPES)
    )
    levels = (
        struct(
            lit(level),
            try_variant_get("value", path, "map<string, variant>").alias("members"),
        )
        for level, path in (("top", "$"), ("payload", "$.payload"))
    )
    return (
        with_columns_evaluated_once(
            known_messages, {"value": try_parse_json("message")}
        )
        .withColumnRenamed("message_type", "object_type")
        .select(
            "object_type",
            "received_at",
            inline(array(*levels)).alias("field_level", "members"),
        )
        .select(
            "object_type",
            "received_at",
            "field_level",
            explode("members").alias("field_name", "member"),
        )
    )


def _json_type_name(type_prefix: Column) -> Column:
    """Map the first three letters of a Spark type name to the JSON type name."""
    return (
        when(type_prefix.isNull() | (type_prefix == "VOI"), "null")
        .when(type_prefix == "STR", "string")
        .when(type_prefix == "BOO", "boolean")
        .when(type_prefix == "ARR", "array")
        .when(type_prefix == "OBJ", "object")
        .otherwise("number")
    )
