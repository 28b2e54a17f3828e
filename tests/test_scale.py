"""Scalability tests for running on a cluster: physical plans, broadcast size limits and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from tallymart import runtime
from tallymart.operators import asof, feed_audit, operations, payment_patterns
from tallymart.operators.messages import parse_valid_messages
from tallymart.operators.payments import filter_payments
from tallymart.operators.rates import attach_rates
from tallymart.queries import activity, audits, rates, steps, turnover
from tallymart.queries.catalog import all_queries
from tallymart.schemas import TRANSACTIONS
from tallymart.sources.dataset import Dataset
from tallymart.sources.files import Folder
from tests.builders import (
    OCT_1,
    assert_matches_sql,
    get_physical_plan,
    transaction,
    transactions,
)

QUERIES = all_queries()
REPORT_MODULES = {
    module.__name__ for module in (activity, audits, rates, steps, turnover)
}


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in REPORT_MODULES],
)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.findall(r"Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_mart_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with runtime.session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(turnover.global_metrics(spark, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "staging_transactions" in line)
    assert (
        "EqualTo(status,done)" in scan and "GreaterThan(account_number_from,0)" in scan
    )
    assert not re.findall("country|transaction_type|transaction_dt", scan)


def test_single_day_read_uses_partition_pruning(spark, warehouse):
    assert re.search(
        r"PartitionFilters: \[[^\]]*2022-10-01",
        get_physical_plan(warehouse.read_staging(TRANSACTIONS, [OCT_1])),
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    parsed_df = parse_valid_messages(Dataset(spark, sample_dir).messages, TRANSACTIONS)
    plan = get_physical_plan(filter_payments(parsed_df))
    assert plan.count("from_json(") == 3
    assert plan.count("THEN from_json(") == 2


@pytest.mark.parametrize(
    "name", ["top_senders", "audit_sample", "global_metrics_deduplicated"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "convert_transactions",
        "global_metrics_asof_rates",
        "round_trip_turnover",
        "cast_csv_rows",
    ],
)
def test_shuffle_join_fallback_for_large_lookups_preserves_results(
    spark, awkward_dir, nothing_fits_a_broadcast, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, name, awkward_dir)


def test_shuffle_join_splits_skewed_partition(
    spark, sample_dir, nothing_fits_a_broadcast
):
    skewed_df = spark.range(200_000, numPartitions=8).withColumns(
        {
            "currency_code": when(col("id") > 10, 410).otherwise(430),
            "date_update": date_add(lit(OCT_1), (col("id") < 5).cast("int")),
        }
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with runtime.session_settings(spark, thresholds):
        joined_df = attach_rates(skewed_df, Dataset(spark, sample_dir).rates).agg(
            F.sum("id"), F.max("rate_dt")
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("block_offsets", [1, 7])
def test_offset_block_size_does_not_affect_reports(spark, awkward_dir, block_offsets):
    messages_df = Dataset(spark, awkward_dir).messages
    assert_matches_sql(
        feed_audit.find_offset_gaps(messages_df, block_offsets),
        "topic_offset_gaps",
        awkward_dir,
    )
    watermark_drops_df = feed_audit.count_watermark_drops(
        messages_df, block_offsets=block_offsets
    )
    assert_matches_sql(watermark_drops_df, "out_of_order_report", awkward_dir)


@pytest.mark.parametrize(
    "crowd, slot_seconds", [(0, 1), (0, 60), (0, 86_400), (100, 300)]
)
def test_time_bucket_size_does_not_affect_status_history(
    spark, awkward_dir, crowd, slot_seconds
):
    history_df = operations.status_history(
        Dataset(spark, awkward_dir).transactions, crowd, slot_seconds
    )
    assert "slot" in get_physical_plan(history_df)
    assert_matches_sql(history_df, "operation_status_history", awkward_dir)


def test_one_quote_per_time_bucket_preserves_asof_rates(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(asof, "QUOTES_PER_SLOT", 1)
    assert_matches_sql(
        turnover.global_metrics_asof_rates(spark, awkward_dir),
        "global_metrics_asof_rates",
        awkward_dir,
    )


def test_many_duplicate_payments_are_counted_without_pairwise_join(spark):
    n = 200_000
    payments_df = transactions(spark, transaction()).withColumn(
        "nth", explode(sequence(lit(0), lit(n - 1)))
    )
    payments_df = payments_df.withColumns(
        {
            "operation_id": col("nth").cast("string"),
            "transaction_dt": col("transaction_dt")
            + col("nth") * expr("INTERVAL 10 MILLISECONDS"),
        }
    )
    duplicates_df = payment_patterns.find_duplicate_payments(payments_df).withColumn(
        "nth", col("operation_id").cast("int")
    )
    matches_expected = (col("n_twins") == least("nth", lit(6000))) & (
        col("first_twin_id") == (col("nth") - col("n_twins")).cast("string")
    )
    assert tuple(duplicates_df.agg(count("*"), count_if(matches_expected)).first()) == (
        n - 1,
        n - 1,
    )


def test_asof_join_avoids_row_explosion_with_per_second_rates(spark):
    def make_time_series(n_rows: int, interval: str, time_col: str):
        timestamp = expr(
            f"TIMESTAMP_NTZ '2022-10-01' + id * INTERVAL {interval}"
        ).alias(time_col)
        return spark.range(n_rows).select(
            timestamp, (col("id") * 0 + 410).alias("currency_code"), "id"
        )

    quotes_df = make_time_series(200_000, "1 SECOND", "quoted_at").withColumnRenamed(
        "id", "rate"
    )
    joined_df = asof.join_rate_asof(
        make_time_series(1_200_000, "400 MILLISECONDS", "paid_at"), quotes_df, "paid_at"
    )
    matches_expected = col("rate") == least(expr("id * 2 div 5"), lit(199_999))
    assert tuple(joined_df.agg(count("*"), count_if(matches_expected)).first()) == (
        1_200_000,
        1_200_000,
    )


def test_intermediates_are_written_to_shared_dir(spark):
    stored_df = runtime.Workspace(spark).store(spark.range(3))
    assert all(
        runtime.get_shared_dir(spark).removeprefix("file:") in file
        for file in stored_df.inputFiles()
    )


def test_workspace_releases_only_its_own_superseded_tables(spark):
    workspace = runtime.Workspace(spark)
    other_workspace_df = runtime.Workspace(spark).store(spark.range(3))
    original_df = workspace.store(other_workspace_df)
    replacement_df = workspace.supersede(original_df, original_df.where("id > 0"))
    assert not any(Folder(spark, file).exists() for file in original_df.inputFiles())
    with pytest.raises(KeyError):
        workspace.release(other_workspace_df)
    assert (other_workspace_df.count(), replacement_df.count()) == (3, 2)


def test_bucketed_intermediate_is_grouped_without_shuffle(spark):
    tables_before = spark.catalog.listTables()
    counts_df = (
        runtime.Workspace(spark)
        .store(spark.range(100), bucket_by="id")
        .groupBy("id")
        .count()
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert (counts_df.count(), spark.catalog.listTables()) == (100, tables_before)


def test_broadcast_row_limit_is_lower_for_wide_lookups(spark):
    assert runtime.fits_broadcast(spark.range(1), 1_000_000)
    assert not runtime.fits_broadcast(spark.range(1).select(*["id"] * 8), 1_000_000)
    assert not runtime.fits_broadcast(spark.range(1), 1_000_000, row_bytes=200)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
