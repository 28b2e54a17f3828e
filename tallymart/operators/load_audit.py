"""Load audits: row counts, volume anomalies, ingestion lag, late arrivals and duplicates."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    hour,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    sha2,
    sort_array,
    timestamp_add,
    unhex,
    when,
)

from tallymart.functions.json_text import may_contain_any
from tallymart.functions.money import sum_or_zero
from tallymart.functions.times import (
    Day,
    as_date,
    date_literal,
    day_of,
    day_range,
    explode_date_range,
    to_whole_seconds,
)
from tallymart.operators.csv_records import parse_csv
from tallymart.operators.frames import (
    cumulative_histogram,
    exact_percentile,
    union_with_label,
    union_all,
)
from tallymart.operators.payments import (
    DONE,
    SENDER,
    filter_dated_payments,
    filter_payments,
)
from tallymart.operators.raw_records import validate_raw, parse_raw
from tallymart.operators.records import filter_days
from tallymart.schemas import TRANSACTIONS, RecordKind

BASELINE_DAYS = 7


def file_load_counts(lines: DataFrame, start_date: Day, end_date: Day) -> DataFrame:
    """Count valid transactions per run date and CSV file, including zero counts, with a running total over files."""
    valid_records = filter_days(
        parse_csv(lines, TRANSACTIONS, "file_no"),
        TRANSACTIONS,
        day_range(start_date, end_date),
    )
    loaded_rows = valid_records.select(
        col("date_update").alias("run_date"), "file_no", lit(1).alias("n")
    )
    date_file_spine = (
        lines.select("file_no")
        .distinct()
        .select(explode_date_range(start_date, end_date).alias("run_date"), "file_no")
    )
    counts = (
        union_all([loaded_rows, date_file_spine])
        .groupBy("run_date", "file_no")
        .agg(count("n").alias("n_loaded"))
    )
    return with_running_total(counts)


def with_running_total(counts: DataFrame) -> DataFrame:
    """Add ``running_loaded``, the cumulative sum of ``n_loaded`` per run date, ordered by file number."""
    file_window = Window.partitionBy("run_date").orderBy("file_no")
    return counts.withColumn("running_loaded", F.sum("n_loaded").over(file_window))


def load_counts(
    raw: Mapping[RecordKind, DataFrame], staging: Mapping[RecordKind, DataFrame]
) -> DataFrame:
    """Count rows per table and business day in the raw, staging and mart layers. Invalid raw rows get a null day."""
    days_by_table = {}
    for kind, df in raw.items():
        business_day = when(isnull("reason"), day_of(kind.time_field))
        days_by_table[f"raw_{kind.name}"] = validate_raw(df, kind).select(
            business_day.alias("business_day")
        )
    for kind, df in staging.items():
        days_by_table[f"staging_{kind.name}"] = df.select(
            day_of("date_update").alias("business_day")
        )
    mart_keys = (
        filter_dated_payments(staging[TRANSACTIONS])
        .select("date_update", "currency_code")
        .distinct()
    )
    days_by_table["global_metrics"] = mart_keys.select(
        col("date_update").alias("business_day")
    )
    return (
        union_with_label("table_name", days_by_table)
        .groupBy("table_name", "business_day")
        .agg(count("*").alias("n_rows"))
    )


def volume_alerts(
    raw_transactions: DataFrame, start_date: Day, end_date: Day
) -> DataFrame:
    """Compare each run date's raw volume with the median of the preceding week.

    ``alert`` is ``empty``, ``low`` (under half), ``high`` (over double) or ``none``.
    """
    baseline_start = as_date(start_date) - timedelta(days=BASELINE_DAYS)
    records = parse_raw(raw_transactions, TRANSACTIONS).select(
        "date_update", lit(1).alias("record")
    )
    date_spine = raw_transactions.sparkSession.range(1).select(
        explode_date_range(baseline_start, end_date).alias("date_update")
    )
    volumes = (
        union_all([records, date_spine])
        .groupBy("date_update")
        .agg(count("record").alias("volume"))
    )

    is_run_date = col("date_update") == col("run_date")
    baseline_volumes = sort_array(collect_list(when(~is_run_date, col("volume"))))
    n_records = col("n_records")
    baseline = col("baseline")
    alert = (
        when(n_records == 0, "empty")
        .when(n_records * 2 < baseline, "low")
        .when(n_records > baseline * 2, "high")
        .otherwise("none")
    )
    return (
        volumes.withColumn(
            "run_date",
            explode(sequence("date_update", date_add("date_update", BASELINE_DAYS))),
        )
        .filter(
            col("run_date").between(date_literal(start_date), date_literal(end_date))
        )
        .groupBy("run_date")
        .agg(
            F.max(when(is_run_date, col("volume"))).alias("n_records"),
            baseline_volumes[BASELINE_DAYS // 2].alias("baseline"),
        )
        .withColumn("alert", alert)
    )


def ingest_lag(raw: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Compute exact percentiles of the lag in seconds from event time to load time, per table and load day."""
    lags = {
        f"raw_{kind.name}": parse_raw(
            df.filter(isnotnull("loaded_at")), kind, "loaded_at"
        ).select(
            day_of("loaded_at").alias("load_day"),
            (to_whole_seconds("loaded_at") - to_whole_seconds(kind.time_field)).alias(
                "lag"
            ),
        )
        for kind, df in raw.items()
    }
    keys = ["source_table", "load_day"]
    lag = col("lag")
    return (
        cumulative_histogram(union_with_label("source_table", lags), keys, "lag")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_records"),
            *(
                exact_percentile("lag", percent).alias(f"lag_p{percent}")
                for percent in (50, 95, 99)
            ),
            F.max(lag).alias("lag_max"),
            F.sum(when(lag < 0, col("n")).otherwise(0)).alias("n_negative"),
            F.sum(when(lag > 3600, col("n")).otherwise(0)).alias("n_over_hour"),
        )
    )


def late_arrivals(raw_transactions: DataFrame) -> DataFrame:
    """Report which mart rows are affected by payments loaded after their business day, and by how much."""
    is_late = col("is_late")
    candidates = raw_transactions.filter(may_contain_any(col("raw_json"), DONE))
    return (
        filter_payments(parse_raw(candidates, TRANSACTIONS, "loaded_at"))
        .withColumn(
            "is_late", coalesce(day_of("loaded_at") > col("date_update"), lit(False))
        )
        .groupBy("date_update", "currency_code", SENDER)
        .agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            sum_or_zero(when(~is_late, col("amount"))).alias("amount_on_time"),
            sum_or_zero(when(is_late, col("amount"))).alias("amount_late"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .groupBy("date_update", "currency_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_on_time", "n_late", "amount_on_time", "amount_late")
            ),
            count_if(col("n_on_time") > 0).alias("senders_on_time"),
            count("*").alias("senders_final"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .filter(col("n_late") > 0)
    )


def duplicates_per_load_hour(raw: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Count total rows and duplicates of previously loaded ``raw_json``, per raw table and load hour.

    A few duplicates indicate producer retries; an hour full of them indicates a topic replay. Rows are
    compared by SHA-256 digest, so the JSON itself is never shuffled. Rows with a null ``loaded_at`` form a
    separate group that sorts last, and a null ``raw_json`` is never a duplicate.
    """
    raw_records = union_with_label(
        "source_table", {f"raw_{kind.name}": df for kind, df in raw.items()}
    )
    load_hour = timestamp_add(
        "HOUR", hour("loaded_at"), day_of("loaded_at").cast("timestamp_ntz")
    )
    digest_window = Window.partitionBy("source_table", "digest").orderBy(
        asc_nulls_last("load_hour")
    )
    n_duplicates = col("n") - (row_number().over(digest_window) == 1).cast("int")
    return (
        raw_records.groupBy(
            "source_table",
            unhex(sha2("raw_json", 256)).alias("digest"),
            load_hour.alias("load_hour"),
        )
        .agg(count("*").alias("n"))
        .withColumn("n_repeats", when(isnotnull("digest"), n_duplicates).otherwise(0))
        .groupBy("source_table", "load_hour")
        .agg(F.sum("n").alias("n_rows"), F.sum("n_repeats").alias("n_repeats"))
    )
