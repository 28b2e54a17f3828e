"""Community detection on the payment graph using a parallel variant of the Louvain method.

The method (Blondel et al., 2008) maximizes modularity: the fraction of payments within communities minus
the fraction expected in a random graph. Nodes move to the neighbouring community with the highest gain,
then each community is contracted into one node of a smaller graph, and the process repeats.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymart.network.edges import (
    Edges,
    to_edges,
    symmetrize_edges,
    reusing,
    canonicalize_edges,
)
from tallymart.network.groups import with_component_stats
from tallymart.network.merging import MergeStep, resolve_final_labels
from tallymart.operators.frames import union_all
from tallymart.operators.payments import filter_payments
from tallymart.runtime import Workspace, broadcast_if_fits, fits_broadcast, materialize

# Convergence threshold for the modularity gain per step. Modularity is at most 1.
TOLERANCE = 0.001
# Edges of nodes above this degree are aggregated map-side to avoid skewing a single task.
HUB_DEGREE = 500_000
# State values are nearly all distinct, so dictionary encoding is wasted work.
_NO_DICTIONARY_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def find_communities(transactions: DataFrame) -> DataFrame:
    """Assign each sender and receiver to a community, identified by its smallest account number.

    All payments between two accounts are included; an account that only pays itself forms a singleton.
    ``internal_share`` is the fraction of an account's payments with other accounts that are within its community.
    """
    edges = materialize(
        _sum_edge_weights(
            canonicalize_edges(to_edges(filter_payments(transactions))).withColumn(
                "weight", lit(1)
            )
        )
    )
    communities = louvain(edges.filter(col("src") != col("dst")))
    nodes = symmetrize_edges(edges).select(col("src").alias("node")).distinct()
    labels = materialize(
        nodes.join(communities, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    return (
        with_component_stats(labels)
        .join(
            _internal_shares(edges, MergeStep(labels, labels.count())), "node", "left"
        )
        .select(
            col("node").alias("account_number"),
            col("smallest").alias("community_id"),
            col("size").alias("community_size"),
            "internal_share",
        )
    )


def louvain(edges: DataFrame) -> DataFrame:
    """Return a community ``label`` for each ``node`` of undirected ``edges`` (``src``, ``dst``, ``weight``).

    Moves nodes and adds levels until modularity converges. Hashing replaces randomness, so the result is
    deterministic.
    """
    workspace = Workspace(edges.sparkSession)
    edges = workspace.store(symmetrize_edges(edges))
    nodes = workspace.store(
        edges.groupBy(col("src").alias("node")).agg(F.sum("weight").alias("degree"))
    )
    n_nodes, max_degree, total_degree = nodes.agg(
        count("*"), F.max("degree"), F.sum("degree")
    ).first()
    if not n_nodes:
        return nodes.select("node", col("node").alias("label"))

    merges = []
    while n_nodes:
        degrees = broadcast_if_fits(nodes.withColumnRenamed("node", "dst"), n_nodes)
        edges_with_degree = workspace.supersede(edges, edges.join(degrees, "dst"))
        with reusing(edges_with_degree) as cached_edges:
            labels, gain = _LouvainLevel(
                workspace, cached_edges, n_nodes, max_degree, total_degree, len(merges)
            ).settle(nodes)
        merges.append(MergeStep(labels, n_nodes))
        if gain < TOLERANCE:
            break
        edges = workspace.supersede(
            edges_with_degree, _sum_edge_weights(merges[-1].contract(edges_with_degree))
        )
        merged_nodes = labels.groupBy(col("label").alias("node")).agg(
            F.sum("degree").alias("degree")
        )
        nodes = workspace.supersede(
            nodes, merged_nodes.join(edges, col("node") == col("src"), "left_semi")
        )
        n_nodes, max_degree = nodes.agg(count("*"), F.max("degree")).first()
    return resolve_final_labels(merges)


@dataclass(frozen=True)
class _LouvainLevel:
    """The local moving phase of one Louvain level.

    The state has one row per ``node`` with its ``degree``, its ``label``, the ``volume`` (total degree) of that
    community, and its label ``before`` the current iteration.
    """

    workspace: Workspace
    edges: Edges
    n_nodes: int
    max_degree: int
    total_degree: int
    number: int

    def settle(self, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Iterate from singleton communities to convergence, and return the final state and modularity gain.

        Simultaneous moves can cancel each other's gains, so an iteration that lowers modularity is rolled back.
        """
        state = self.workspace.store(
            nodes.withColumns({"label": col("node"), "volume": col("degree")})
        )
        initial_modularity = best_modularity = self._modularity(
            0, state.agg(F.sum(self._by_chance)).first()[0]
        )
        internal_weight = 0
        for iteration in itertools.count():
            partial_state = self._sweep(
                state.withColumn("before", col("label")), iteration, half=0
            )
            next_state = self._sweep(partial_state, iteration, half=1)
            weight_delta, expected_weight = self._outcome(next_state)
            internal_weight += weight_delta
            gain = self._modularity(internal_weight, expected_weight) - best_modularity
            state, discarded_state = (
                (next_state, state) if gain > 0 else (state, next_state)
            )
            self.workspace.release(partial_state, discarded_state)
            best_modularity += max(gain, 0)
            if gain < TOLERANCE:
                return state, best_modularity - initial_modularity

    def _sweep(self, state: DataFrame, iteration: int, half: int) -> DataFrame:
        """Move one half of the nodes to their best community.

        Moving all nodes at once would make neighbours swap labels indefinitely. For the same reason, a node
        joins a singleton that is active in the same sweep only if the singleton has the smaller ID.
        """

        def is_active(node_column: str) -> Column:
            # Unlike a numeric literal, an array is not inlined by codegen, so all sweeps reuse the generated code.
            return array_contains(
                lit([half]),
                pmod(xxhash64(lit(f"{self.number}.{iteration}"), node_column), lit(2)),
            )

        is_active_singleton = (col("volume") == col("degree")) & is_active("node")
        neighbours = state.select(
            col("node").alias("src"),
            "label",
            "volume",
            is_active_singleton.alias("may_leave"),
        )
        neighbour_labels = (
            self.edges.leaving(neighbours, self.n_nodes)
            .filter(is_active("dst") & ~(col("may_leave") & (col("src") > col("dst"))))
            .select(col("dst").alias("node"), "degree", "label", "volume", "weight")
        )
        current_labels = state.filter(is_active("node")).withColumn("home", lit(1))
        options = union_all([neighbour_labels, current_labels])
        is_hub = col("degree") > HUB_DEGREE
        # A non-hub node's few candidates are spread across partitions, so map-side aggregation would save nothing.
        best_labels = [self._best(options.filter(~is_hub).repartition("node"))]
        if self.max_degree > HUB_DEGREE:
            best_labels.append(self._best(options.filter(is_hub)))
        return self._with_volumes(
            union_all([*best_labels, state.filter(~is_active("node")).drop("volume")])
        )

    def _best(self, options: DataFrame) -> DataFrame:
        """Select the label with the highest gain per node. Ties prefer the current label, then the smallest."""
        others_volume = col("volume") - when(col("is_home"), col("degree")).otherwise(0)
        gain = (
            coalesce("weight", lit(0))
            - col("degree") / self.total_degree * others_volume
        )
        previous_label = F.max("before").alias("before")
        return (
            options.groupBy("node", "degree", "label", "volume")
            .agg(
                F.sum("weight").alias("weight"),
                (count("home") > 0).alias("is_home"),
                previous_label,
            )
            .groupBy("node", "degree")
            .agg(
                max_by("label", struct(gain, "is_home", -col("label"))).alias("label"),
                previous_label,
            )
        )

    def _with_volumes(self, labels: DataFrame) -> DataFrame:
        stored_labels = self.workspace.store(
            labels, options=_NO_DICTIONARY_WRITE_OPTIONS
        )
        volumes = stored_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
        n_labels = self.n_nodes
        to_release = [stored_labels]
        if not fits_broadcast(volumes, n_labels):
            # Read both sides from tables so that AQE can split a join skewed by a very large community.
            volumes = self.workspace.store(
                volumes, options=_NO_DICTIONARY_WRITE_OPTIONS
            )
            n_labels = volumes.count()
            to_release = [stored_labels, volumes]
        state = stored_labels.join(broadcast_if_fits(volumes, n_labels), "label")
        state = self.workspace.store(state, options=_NO_DICTIONARY_WRITE_OPTIONS)
        self.workspace.release(*to_release)
        return state

    def _outcome(self, state: DataFrame) -> tuple[int, float]:
        """Return an iteration's change in intra-community weight, and the weight now expected under the null model.

        Only edges of nodes whose label changed can have entered or left a community.
        """

        def select_endpoint_labels(endpoint: str) -> DataFrame:
            return state.select("node", "label", "before").toDF(
                endpoint, f"{endpoint}_label", f"{endpoint}_before"
            )

        def equal_as_int(left: str, right: str) -> Column:
            return (col(left) == col(right)).cast("int")

        changed_nodes = select_endpoint_labels("src").filter(
            col("src_label") != col("src_before")
        )
        edges = self.edges.leaving(changed_nodes, self.n_nodes)
        edges = edges.join(
            broadcast_if_fits(select_endpoint_labels("dst"), self.n_nodes), "dst"
        )
        # An edge counts in both directions but is only visited from changed endpoints, so double it if dst is unchanged.
        n_directions = 1 + equal_as_int("dst_label", "dst_before")
        weight_delta = (
            col("weight")
            * n_directions
            * (
                equal_as_int("src_label", "dst_label")
                - equal_as_int("src_before", "dst_before")
            )
        )
        terms = union_all(
            [
                edges.select(weight_delta.alias("drawn_in")),
                state.select(self._by_chance.alias("by_chance")),
            ]
        )
        return terms.agg(
            coalesce(F.sum("drawn_in"), lit(0)), F.sum("by_chance")
        ).first()

    @property
    def _by_chance(self) -> Column:
        return col("degree") / self.total_degree * col("volume")

    def _modularity(self, internal_weight: int, expected_weight: float) -> float:
        """Compute modularity, excluding the constant contribution of weight internal to single nodes."""
        return round((internal_weight - expected_weight) / self.total_degree, 9)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _internal_shares(edges: DataFrame, communities: MergeStep) -> DataFrame:
    labelled_edges = (
        edges.filter(col("src") != col("dst"))
        .join(communities.lookup("src", "src_label"), "src")
        .join(communities.lookup("dst", "dst_label"), "dst")
    )
    internal_weight = when(
        col("src_label") == col("dst_label"), col("weight")
    ).otherwise(0)
    share = F.sum(internal_weight) / F.sum("weight")
    return (
        symmetrize_edges(labelled_edges)
        .groupBy(col("src").alias("node"))
        .agg(share.alias("internal_share"))
    )
