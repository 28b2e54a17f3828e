"""Connected components of accounts using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, when, xxhash64

from tallymart.network.edges import to_edges, symmetrize_edges, canonicalize_edges
from tallymart.network.merging import MergeStep, resolve_final_labels
from tallymart.operators.payments import filter_payments
from tallymart.runtime import Workspace, broadcast_if_small, materialize

STEPS_PER_RANKING = 3


def find_account_components(transactions: DataFrame) -> DataFrame:
    """Return each sender and receiver with its component's ID (the smallest account number) and size."""
    labels = materialize(connected_components(to_edges(filter_payments(transactions))))
    return (
        with_component_stats(labels)
        .select("node", "smallest", "size")
        .toDF("account_number", "group_id", "group_size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of ``edges`` a ``label`` that identifies its connected component.

    Each step merges every node into the top-ranked node, by hash, among itself and its neighbours. A new ranking
    shrinks the graph by a constant factor regardless of topology, so even a long chain needs only a logarithmic
    number of progressively cheaper steps. Reusing a ranking for a few steps lets a large merged node, which
    necessarily holds a top rank, absorb all its neighbours at once.
    """
    workspace = Workspace(edges.sparkSession)
    remaining_edges = workspace.store(canonicalize_edges(edges).distinct())
    merges = []
    while not merges or not remaining_edges.isEmpty():
        labels = materialize(
            _find_top_ranked_neighbours(
                remaining_edges, ranking=len(merges) // STEPS_PER_RANKING
            )
        )
        merges.append(MergeStep(labels, labels.count()))
        remaining_edges = workspace.supersede(
            remaining_edges,
            canonicalize_edges(merges[-1].contract(remaining_edges)).distinct(),
        )
    return resolve_final_labels(merges)


def with_component_stats(labels: DataFrame) -> DataFrame:
    """Add the minimum node ID (``smallest``) and node count (``size``) for each ``label``."""
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return labels.join(broadcast_if_small(component_stats), "label")


def _find_top_ranked_neighbours(edges: DataFrame, ranking: int) -> DataFrame:
    # For a given ranking, xxhash64 is a bijection on 64-bit integers, so there are no ties.
    src_rank, dst_rank = (
        xxhash64(lit(f"ranking {ranking}"), endpoint) for endpoint in ("src", "dst")
    )
    best_endpoint = when(dst_rank < src_rank, col("dst")).otherwise(col("src"))
    top_ranked = min_by(best_endpoint, least(src_rank, dst_rank))
    return (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(top_ranked.alias("label"))
    )
