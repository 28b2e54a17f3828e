"""Merge the topic, the raw layer and the CSV export, which all have gaps, into one complete staging table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, nullif

from tallymart.operators.csv_records import validate_csv
from tallymart.operators.frames import union_with_label
from tallymart.operators.messages import validate_messages, dead_letters, filter_by_type
from tallymart.operators.records import select_valid_records, clear_valid_source_text
from tallymart.plans.csv_load import set_aside_lines
from tallymart.plans.raw_load import validate_for_load, set_aside
from tallymart.runtime import Workspace, cached, run_concurrently
from tallymart.schemas import TEXT_TYPE, TRANSACTION_COLUMNS, TRANSACTIONS
from tallymart.sources.warehouse import DEAD_LETTERS, Warehouse

log = logging.getLogger(__name__)

FEEDS = ("topic", "raw", "csv")


def merge_feeds(
    warehouse: Warehouse, messages: DataFrame, raw: DataFrame, csv_lines: DataFrame
) -> DataFrame:
    """Stage the deduplicated transactions from all feeds and return them with ``n_topic``, ``n_raw`` and ``n_csv``.

    Records are duplicates if all their typed fields are equal. CSV cannot distinguish empty strings from nulls,
    so empty strings are normalized to null in every feed. The job is idempotent: it overwrites the partitions
    present in the feeds and quarantines each feed's invalid records.
    """
    with (
        cached(
            clear_valid_source_text(validate_messages(messages), "message")
        ) as topic_df,
        cached(validate_for_load(raw, TRANSACTIONS)) as raw_df,
        cached(
            clear_valid_source_text(validate_csv(csv_lines, TRANSACTIONS), "line_text")
        ) as csv_df,
    ):
        validated_feeds = zip(
            FEEDS, (filter_by_type(topic_df, TRANSACTIONS), raw_df, csv_df)
        )
        string_columns = (
            field.name for field in TRANSACTIONS.fields if field.data_type == TEXT_TYPE
        )
        merged_df = Workspace(warehouse.spark).store(
            union_with_label(
                "feed",
                {
                    feed: select_valid_records(df, TRANSACTIONS)
                    for feed, df in validated_feeds
                },
            )
            .withColumns({name: nullif(name, lit("")) for name in string_columns})
            .groupBy(*TRANSACTION_COLUMNS)
            .agg(*(count_if(col("feed") == feed).alias(f"n_{feed}") for feed in FEEDS))
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.staging(TRANSACTIONS).overwrite_days, merged_df),
            partial(
                warehouse.table(DEAD_LETTERS).append_absent, dead_letters(topic_df)
            ),
            partial(set_aside, warehouse, {TRANSACTIONS: raw_df}),
            partial(set_aside_lines, warehouse, {TRANSACTIONS: csv_df}),
        )
    if log.isEnabledFor(logging.INFO):
        for row in (
            count_single_feed_records(merged_df)
            .orderBy("date_update")
            .toLocalIterator()
        ):
            log.info(
                "%s: %d records came from the topic only, %d from the raw layer only, %d from CSV only",
                *row,
            )
    return merged_df


def count_single_feed_records(merged_df: DataFrame) -> DataFrame:
    """Count the records in the ``merge_feeds`` output that came from only one feed, per day with a column per feed."""
    n_copies = sum(col(f"n_{feed}") for feed in FEEDS)
    single_feed_counts = (
        count_if(col(f"n_{feed}") == n_copies).alias(f"only_{feed}") for feed in FEEDS
    )
    return merged_df.groupBy("date_update").agg(*single_feed_counts)
