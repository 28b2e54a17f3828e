"""Reconciliation of two copies of the same transactions, or of the mart.

The sources are unioned and grouped instead of joined, so nulls compare equal and map-side aggregation
reduces heavily duplicated rows to counts before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallymart.functions.times import day_of
from tallymart.operators.frames import union_with_label
from tallymart.operators.metrics import global_metrics
from tallymart.operators.payments import (
    RECEIVER,
    SENDER,
    completed_transactions,
    filter_has_operation_id,
)
from tallymart.schemas import MART_COLUMNS, REPORTING_CURRENCY, TRANSACTIONS

VERSION_FIELDS = [SENDER, RECEIVER, "currency_code", "amount", "transaction_dt"]


def _count_by_source(sources: dict[str, DataFrame], fields: list[str]) -> DataFrame:
    """Count the rows for each combination of ``fields``, with one count column per source."""
    combined = union_with_label(
        "side", {source: df.select(*fields) for source, df in sources.items()}
    )
    return combined.groupBy(*fields).agg(
        *(count_if(col("side") == source).alias(source) for source in sources)
    )


def compare_by_day(raw_records: DataFrame, staged: DataFrame) -> DataFrame:
    """Count total, matched and unmatched rows in raw and staging per business day. Rows match one to one."""
    n_matched = least("raw", "staging")
    return (
        _count_by_source(
            {"raw": raw_records, "staging": staged}, TRANSACTIONS.field_names
        )
        .groupBy(day_of("transaction_dt").alias("business_day"))
        .agg(
            F.sum("raw").alias("n_raw"),
            F.sum("staging").alias("n_staging"),
            F.sum(n_matched).alias("n_matched"),
            F.sum(col("raw") - n_matched).alias("n_only_raw"),
            F.sum(col("staging") - n_matched).alias("n_only_staging"),
        )
    )


def disagreeing_operations(
    stream_records: DataFrame, csv_records: DataFrame
) -> DataFrame:
    """Find completed operations whose sets of versions (accounts, currency, amount, time) differ by source."""
    sources = {"stream": stream_records, "csv": csv_records}
    completed = {
        source: filter_has_operation_id(completed_transactions(df))
        for source, df in sources.items()
    }
    in_stream = col("stream") > 0
    in_csv = col("csv") > 0
    finding = (
        when(col("n_csv_versions") == 0, "only_stream")
        .when(col("n_stream_versions") == 0, "only_csv")
        .otherwise("differs")
    )
    return (
        _count_by_source(completed, ["operation_id", *VERSION_FIELDS])
        .groupBy("operation_id")
        .agg(
            count_if(in_stream).alias("n_stream_versions"),
            count_if(in_csv).alias("n_csv_versions"),
            count_if(in_stream & in_csv).alias("n_shared_versions"),
        )
        .filter(
            greatest("n_stream_versions", "n_csv_versions") > col("n_shared_versions")
        )
        .select(
            "operation_id",
            finding.alias("finding"),
            "n_stream_versions",
            "n_csv_versions",
            "n_shared_versions",
        )
    )


def mart_drift(
    stored: DataFrame,
    transactions: DataFrame,
    rates: DataFrame,
    target: int = REPORTING_CURRENCY,
) -> DataFrame:
    """Find the days on which the ``stored`` mart differs, as a multiset, from one recomputed from staging.

    A day is ``missing`` if it has no stored rows, ``orphaned`` if it has no recomputed rows, and otherwise
    ``stale``. ``n_matched`` counts the recomputed rows with an exact match in the stored mart.
    """
    sources = {
        "stored": stored.select(*MART_COLUMNS),
        "fresh": global_metrics(transactions, rates, target),
    }
    n_stored = col("n_stored")
    n_fresh = col("n_fresh")
    totals = {
        source: coalesce(F.sum(col("amount_total") * col(f"n_{source}")), lit(0))
        for source in sources
    }
    finding = (
        when(n_stored == 0, "missing").when(n_fresh == 0, "orphaned").otherwise("stale")
    )
    return (
        union_with_label("side", sources)
        .groupBy(*MART_COLUMNS)
        .agg(
            *(
                count_if(col("side") == source).alias(f"n_{source}")
                for source in sources
            )
        )
        .groupBy("date_update")
        .agg(
            bool_or(n_stored != n_fresh).alias("differs"),
            F.sum(least(n_stored, n_fresh)).alias("n_matched"),
            *(
                total.cast("decimal(38,2)").alias(f"{source}_total")
                for source, total in totals.items()
            ),
            *(F.sum(f"n_{source}").alias(f"n_{source}") for source in sources),
        )
        .filter("differs")
        .select(
            "date_update",
            finding.alias("finding"),
            n_stored,
            n_fresh,
            "n_matched",
            "stored_total",
            "fresh_total",
        )
    )
