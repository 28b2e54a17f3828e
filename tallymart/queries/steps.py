"""Individual load steps, for previewing a load's output on a dataset without running the load."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import rates
from tallymart.operators.csv_records import parse_csv
from tallymart.operators.messages import POSITION_COLUMNS, parse_valid_messages
from tallymart.operators.raw_records import parse_raw
from tallymart.schemas import RATES, TRANSACTIONS
from tallymart.sources.dataset import Dataset


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that the direct load accepts from the topic, with their partitions and offsets."""
    return parse_valid_messages(
        Dataset(spark, data_dir).messages, TRANSACTIONS, *POSITION_COLUMNS
    )


def valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that the direct load accepts from the topic, with their partitions and offsets."""
    return parse_valid_messages(
        Dataset(spark, data_dir).messages, RATES, *POSITION_COLUMNS
    )


def parse_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that daily loads accept from the raw layer, with their raw row IDs."""
    return parse_raw(Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS, "id")


def parse_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that daily loads accept from the raw layer, with their raw row IDs."""
    return parse_raw(Dataset(spark, data_dir).raw(RATES), RATES, "id")


def cast_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that daily loads accept from the CSV export, with their file and line numbers."""
    return parse_csv(
        Dataset(spark, data_dir).transaction_lines, TRANSACTIONS, "file_no", "line_no"
    )


def new_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates from the history file that a load would insert into the stored rates."""
    dataset = Dataset(spark, data_dir)
    return rates.new_rates(
        parse_csv(dataset.rate_lines, RATES, "line_no"), dataset.rates
    )
