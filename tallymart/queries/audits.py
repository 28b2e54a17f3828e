"""Reports on the completeness, timeliness and quality of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import feed_audit, load_audit, reconciliation, staging_audit
from tallymart.operators.csv_records import parse_csv
from tallymart.operators.frames import union_with_label
from tallymart.operators.messages import parse_valid_messages, prefilter_messages
from tallymart.operators.payments import DONE
from tallymart.operators.raw_records import parse_raw
from tallymart.queries.rehearsal import FIRST_RUN_DATE, LAST_RUN_DATE
from tallymart.schemas import RECORD_KINDS, TRANSACTIONS
from tallymart.sources.dataset import Dataset


def csv_file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per CSV file for each day of October, with a running total."""
    return load_audit.file_load_counts(
        Dataset(spark, data_dir).transaction_lines, FIRST_RUN_DATE, LAST_RUN_DATE
    )


def layer_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table and business date across the raw layer, staging and the mart."""
    dataset = Dataset(spark, data_dir)
    return load_audit.load_counts(
        dataset.raw_layer, {kind: dataset.read_staging(kind) for kind in RECORD_KINDS}
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw volume for each day of October with the preceding week's median and flag anomalies."""
    return load_audit.volume_alerts(
        Dataset(spark, data_dir).raw(TRANSACTIONS), FIRST_RUN_DATE, LAST_RUN_DATE
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to ingestion per raw table and load day."""
    return load_audit.ingest_lag(Dataset(spark, data_dir).raw_layer)


def raw_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate messages per raw table and load hour to detect replays."""
    return load_audit.duplicates_per_load_hour(Dataset(spark, data_dir).raw_layer)


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart rows that need restating because of late-arriving records, with the change in their metrics."""
    return load_audit.late_arrivals(Dataset(spark, data_dir).raw(TRANSACTIONS))


def reconcile_raw_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched transactions between the raw layer and staging per day."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.compare_by_day(
        parse_raw(dataset.raw(TRANSACTIONS), TRANSACTIONS), dataset.transactions
    )


def reconcile_stream_with_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed operations that differ between the topic and the CSV export."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.disagreeing_operations(
        parse_valid_messages(prefilter_messages(dataset.messages, DONE), TRANSACTIONS),
        parse_csv(dataset.transaction_lines, TRANSACTIONS),
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the archived mart differs from a recomputation from the archived staging tables."""
    table_names = (
        "archive_global_metrics",
        "archive_transactions",
        "archive_currencies",
    )
    return reconciliation.mart_drift(*map(Dataset(spark, data_dir).read, table_names))


def mart_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows included in or excluded from the mart, by day, currency and exclusion reason."""
    return staging_audit.exclusion_funnel(Dataset(spark, data_dir).transactions)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of every staging column."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        f"staging_{kind.name}": staging_audit.column_profile(dataset.read_staging(kind))
        for kind in RECORD_KINDS
    }
    return union_with_label("table_name", profiles)


def text_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of countries, statuses and types, each with its most common spelling."""
    return staging_audit.spelling_variants(Dataset(spark, data_dir).transactions)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 operations for each mart row."""
    return staging_audit.sample_operations(Dataset(spark, data_dir).transactions)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and value types seen on the topic and whether the schema declares them."""
    return feed_audit.profile_schema_drift(Dataset(spark, data_dir).messages)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return feed_audit.find_offset_gaps(Dataset(spark, data_dir).read("topic_messages"))


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions per partition that a stream would drop under several watermark delays."""
    return feed_audit.count_watermark_drops(Dataset(spark, data_dir).messages)
