"""Graph analytics on a dataset's payment network."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.network import communities, flow, groups
from tallymart.sources.dataset import Dataset


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts in the payment graph."""
    return groups.find_account_components(Dataset(spark, data_dir).transactions)


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other."""
    return communities.find_communities(Dataset(spark, data_dir).transactions)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return flow.compute_pagerank(Dataset(spark, data_dir).transactions)


def trace_test_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the real accounts reachable by funds from test accounts, with the earliest possible arrival."""
    return flow.reach_of_test_money(Dataset(spark, data_dir).transactions)
