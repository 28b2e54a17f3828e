"""Operation lifecycle analysis. An operation emits a row (a status report) for every status it passes through."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    when,
)

from tallymart.functions.money import sum_or_zero
from tallymart.functions.times import day_of, time_bucket
from tallymart.operators.frames import (
    detect_skewed_keys,
    cumulative_histogram,
    exact_percentile,
    first_per_group,
    union_all,
)
from tallymart.operators.payments import (
    BLOCKED,
    DONE,
    RECEIVER,
    REVERSED,
    SENDER,
    filter_has_operation_id,
    is_done,
    is_payment,
    filter_has_timestamp,
)
from tallymart.runtime import materialize

# Normal lifecycle order, used to break ties between reports with the same timestamp.
STATUS_ORDER = ("queued", "processing", DONE, BLOCKED, REVERSED)

# Fields that should be identical across all reports of an operation.
IMMUTABLE_FIELDS = (SENDER, RECEIVER, "currency_code", "amount")

HISTORY_COLUMNS = ["operation_id", "version_no", "status", "valid_from", "valid_to"]
MIN_SKEW_ROWS = 100_000
SLOT_SECONDS = 300

_SLOT_KEYS = ["operation_id", "slot"]


def select_status_reports(transactions: DataFrame) -> DataFrame:
    """Select ``operation_id``, ``status`` and ``transaction_dt`` from the rows that have all three."""
    reports = filter_has_timestamp(filter_has_operation_id(transactions)).filter(
        isnotnull("status")
    )
    return reports.select("operation_id", "status", "transaction_dt")


def get_latest_reports(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each operation, breaking ties by smallest status, then smallest amount."""
    reports = filter_has_timestamp(filter_has_operation_id(transactions)).select(
        "operation_id", "status", "amount", "transaction_dt"
    )
    order = [desc("transaction_dt"), asc_nulls_last("status"), asc_nulls_last("amount")]
    return first_per_group(reports, ["operation_id"], order)


def status_history(
    transactions: DataFrame,
    skew_threshold: int = MIN_SKEW_ROWS,
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Build each operation's SCD Type 2 status history, with a version number and validity interval per change.

    An operation is normally sorted by a single task. A faulty id may account for a large share of all reports,
    so skewed ids with more than ``skew_threshold`` reports are partitioned into time slots instead.
    """
    reports = select_status_reports(transactions)
    is_skewed = detect_skewed_keys(reports, "operation_id", skew_threshold)
    if is_skewed is None:
        return _find_status_runs(reports, ["operation_id"]).select(*HISTORY_COLUMNS)
    histories = (
        _find_status_runs(reports.filter(~is_skewed), ["operation_id"]),
        _status_history_by_slot(reports.filter(is_skewed), slot_seconds),
    )
    return union_all(history.select(*HISTORY_COLUMNS) for history in histories)


def _find_status_runs(reports: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first report of each run of equal statuses per ``keys``, adding its version and validity interval."""
    status_rank = nullif(array_position(lit(list(STATUS_ORDER)), col("status")), lit(0))
    history_window = Window.partitionBy(*keys).orderBy(
        "valid_from", asc_nulls_last("course"), "status"
    )
    return (
        reports.withColumn("course", status_rank)
        .withColumnRenamed("transaction_dt", "valid_from")
        .withColumn("status_before", lag("status").over(history_window))
        .filter(~col("status").eqNullSafe(col("status_before")))
        .withColumns(
            {
                "version_no": row_number().over(history_window),
                "valid_to": lead("valid_from").over(history_window),
            }
        )
    )


def _status_history_by_slot(reports: DataFrame, slot_seconds: int) -> DataFrame:
    """Find status runs within time slots, then merge them by sorting only one summary per slot across the operation."""
    runs = _find_status_runs(
        materialize(reports.distinct()).withColumn(
            "slot", time_bucket("transaction_dt", slot_seconds)
        ),
        _SLOT_KEYS,
    )
    is_continuation = col("continues")
    version_no = (
        coalesce("versions_before", lit(0))
        + col("version_no")
        - is_continuation.cast("int")
    )
    return (
        runs.join(_link_slots(runs), _SLOT_KEYS)
        .filter((col("version_no") > 1) | ~is_continuation)
        .withColumns(
            {
                "version_no": version_no.cast("int"),
                "valid_to": coalesce("valid_to", "next_change"),
            }
        )
    )


def _link_slots(runs: DataFrame) -> DataFrame:
    """Return each slot's prior version count, next change time, and whether its first run ``continues`` an earlier one."""
    slot_window = Window.partitionBy(*_SLOT_KEYS)
    asc_window = Window.partitionBy("operation_id").orderBy("slot")
    desc_window = Window.partitionBy("operation_id").orderBy(desc("slot"))
    preceding_frame = (Window.unboundedPreceding, -1)
    is_continuation = col("continues")
    first_change = when(is_continuation, col("valid_to")).otherwise(col("valid_from"))
    return (
        runs.withColumn("n_runs", F.max("version_no").over(slot_window))
        .withColumn("last_status", max_by("status", "version_no").over(slot_window))
        .filter(isnull("status_before"))
        .withColumn(
            "continues", col("status").eqNullSafe(lag("last_status").over(asc_window))
        )
        .select(
            *_SLOT_KEYS,
            is_continuation,
            F.sum(col("n_runs") - is_continuation.cast("int"))
            .over(asc_window.rowsBetween(*preceding_frame))
            .alias("versions_before"),
            F.min(first_change)
            .over(desc_window.rowsBetween(*preceding_frame))
            .alias("next_change"),
        )
    )


def completion_funnel(transactions: DataFrame) -> DataFrame:
    """Count done, blocked and open operations per start day, with exact percentiles of time to completion."""
    is_completed = isnotnull("seconds")
    operations = (
        select_status_reports(transactions)
        .groupBy("operation_id")
        .agg(
            F.min("transaction_dt").alias("started_at"),
            F.min(when(is_done(), col("transaction_dt"))).alias("done_at"),
            bool_or(col("status") == BLOCKED).alias("was_blocked"),
        )
        .select(
            day_of("started_at").alias("start_day"),
            (col("done_at") - col("started_at")).cast("bigint").alias("seconds"),
            "was_blocked",
        )
    )
    outcomes = {
        "n_done": is_completed,
        "n_blocked": ~is_completed & col("was_blocked"),
        "n_open": ~is_completed & ~col("was_blocked"),
    }
    return (
        cumulative_histogram(operations, ["start_day"], "seconds")
        .groupBy("start_day")
        .agg(
            F.sum("n").alias("n_operations"),
            *(
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            ),
            *(
                exact_percentile("seconds", percent).alias(f"seconds_p{percent}")
                for percent in (50, 95)
            ),
        )
    )


def net_of_reversals(transactions: DataFrame) -> DataFrame:
    """Compute unconverted turnover per day and currency, both gross and net of reversed operations.

    The mart still counts reversed payments. Here each operation counts once, on the day of its first
    completion, and is treated as reversed if it has a reversal report at or after that time.
    """
    event_time = col("transaction_dt")
    is_reversal = col("status") == REVERSED
    was_reversed = coalesce(col("reversed_at") >= event_time, lit(False))
    return (
        filter_has_timestamp(filter_has_operation_id(transactions))
        .filter(is_payment() | is_reversal)
        .groupBy("operation_id")
        .agg(
            F.min(
                when(~is_reversal, struct(event_time, "currency_code", "amount"))
            ).alias("completion"),
            F.max(when(is_reversal, event_time)).alias("reversed_at"),
        )
        .filter(isnotnull("completion"))
        .select("completion.*", "reversed_at")
        .groupBy(day_of("transaction_dt").alias("business_day"), "currency_code")
        .agg(
            count("*").alias("n_operations"),
            count_if(was_reversed).alias("n_reversed"),
            sum_or_zero("amount").alias("amount_gross"),
            sum_or_zero(when(~was_reversed, col("amount"))).alias("amount_net"),
        )
    )


def find_conflicting_reports(transactions: DataFrame) -> DataFrame:
    """Find operations whose reports conflict on accounts, currency or amount. Nulls are ignored."""
    conflicting_fields = (
        when(F.min(name) != F.max(name), name) for name in IMMUTABLE_FIELDS
    )
    return (
        filter_has_operation_id(transactions)
        .groupBy("operation_id")
        .agg(
            concat_ws(",", *conflicting_fields).alias("disputed_fields"),
            count("*").alias("n_rows"),
            count_if(is_done()).alias("n_done"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("disputed_fields") != "")
    )
