"""Money flow analysis on the payment graph: PageRank and temporal reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, max_by

from tallymart.network.edges import Edges, to_edges, reusing
from tallymart.operators.frames import union_all
from tallymart.operators.payments import (
    RECEIVER,
    completed_transactions,
    filter_payments,
    filter_has_timestamp,
)
from tallymart.runtime import Workspace, broadcast_if_fits, materialize

# Number of steps before payments are first pruned. The interval doubles after each pruning.
STEPS_BEFORE_PRUNING = 4


def compute_pagerank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighted by payment count. The scores sum to 1.

    Rank that is not propagated, because of damping or dangling nodes (accounts that never send), is
    redistributed uniformly. It equals 1 minus the propagated total, so it need not be tracked separately.
    """
    payment_edges = to_edges(filter_payments(transactions)).filter(
        col("src") != col("dst")
    )
    weights = materialize(
        payment_edges.groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    endpoints = union_all(
        [weights.select("src", "weight"), weights.select(col("dst").alias("src"))]
    )
    accounts = materialize(
        endpoints.groupBy("src").agg(
            F.sum("weight").alias("n_sent"), lit(0.0).alias("received")
        )
    )
    n_accounts = accounts.count()

    def with_scores(state: DataFrame) -> DataFrame:
        base_score = state.agg((1 - F.sum("received")) / count("*")).scalar()
        return state.withColumn("score", col("received") + base_score)

    state = accounts
    with reusing(weights) as edges:
        for _ in range(iterations):
            rank_per_payment = with_scores(state).select(
                "src", (damping * col("score") / col("n_sent")).alias("offer")
            )
            contributions = edges.leaving(rank_per_payment, n_accounts).select(
                col("dst").alias("src"),
                (col("offer") * col("weight")).alias("received"),
            )
            by_account = union_all([accounts, contributions]).groupBy("src")
            state = materialize(
                by_account.agg(
                    F.max("n_sent").alias("n_sent"), F.sum("received").alias("received")
                )
            )
    return with_scores(state).select(col("src").alias("account_number"), "score")


def reach_of_test_money(transactions: DataFrame) -> DataFrame:
    """Find the real accounts that money from test accounts could have reached, with the earliest arrival time.

    Money propagates only through payments made at or after its arrival. Each step expands the frontier (accounts
    whose arrival time improved in the previous step) until it is empty. Payments that can no longer improve their
    receiver's arrival time are pruned, and pointer jumping traverses long chains in few steps.
    """
    eligible_transactions = filter_has_timestamp(
        completed_transactions(transactions)
    ).filter((col("amount") > 0) & (col(RECEIVER) > 0))
    payments = to_edges(eligible_transactions, "transaction_dt")
    workspace = Workspace(transactions.sparkSession)
    direct_by_receiver = payments.filter(col("src") <= 0).groupBy(
        col("dst").alias("src")
    )
    reached = workspace.store(
        direct_by_receiver.agg(
            F.min("transaction_dt").alias("reached_at"),
            F.min("transaction_dt").alias("first_direct_at"),
            lit(True).alias("improved"),
        )
    )
    payments = workspace.store(
        payments.filter((col("src") > 0) & (col("src") != col("dst"))).distinct()
    )
    traversal = _TemporalReachability(workspace, reached, _last_payments(payments))
    n_steps = STEPS_BEFORE_PRUNING
    while True:
        with reusing(payments) as edges:
            for _ in range(n_steps):
                if not traversal.step(edges):
                    return traversal.reached.select(
                        col("src").alias("account_number"),
                        "reached_at",
                        "first_direct_at",
                    )
        payments = workspace.supersede(payments, traversal.still_useful(payments))
        n_steps = 2 * n_steps


class _TemporalReachability:
    """Traversal state: the accounts ``reached`` so far and at most one shortcut (outgoing path) per account."""

    def __init__(self, workspace: Workspace, reached: DataFrame, shortcuts: DataFrame):
        self._workspace = workspace
        self.reached = reached
        self._shortcuts = workspace.store(shortcuts)
        self._n_reached = self._n_improved = reached.count()
        self._n_shortcuts = self._shortcuts.count()

    def step(self, edges: Edges) -> bool:
        """Advance by one payment and one shortcut, and return whether any arrival time improved."""
        frontier_edges = edges.leaving(
            self.reached.filter("improved").select("src", "reached_at"),
            self._n_improved,
        )
        candidates = frontier_edges.filter(
            col("transaction_dt") >= col("reached_at")
        ).select("dst", "transaction_dt")
        if self._n_shortcuts:
            shortcut_edges = self.reached.join(
                broadcast_if_fits(self._shortcuts, self._n_shortcuts), "src"
            )
            candidates = candidates.union(
                shortcut_edges.filter(col("starts_at") >= col("reached_at")).select(
                    "dst", "ends_at"
                )
            )

        current_arrival = F.min("reached_at")
        candidate_arrival = F.min("offered_at")
        by_account = union_all(
            [self.reached, candidates.toDF("src", "offered_at")]
        ).groupBy("src")
        self.reached = self._workspace.supersede(
            self.reached,
            by_account.agg(
                least(current_arrival, candidate_arrival).alias("reached_at"),
                F.min("first_direct_at").alias("first_direct_at"),
                (
                    current_arrival.isNull() | (candidate_arrival < current_arrival)
                ).alias("improved"),
            ),
        )
        self._n_reached, self._n_improved = self.reached.agg(
            count("*"), count_if("improved")
        ).first()
        if self._n_improved and self._n_shortcuts:
            self._double_shortcuts()
        return self._n_improved > 0

    def still_useful(self, payments: DataFrame) -> DataFrame:
        """Drop payments made at or after the earliest known arrival time at their receiver."""
        arrivals = self.reached.select(col("src").alias("receiver"), "reached_at")
        is_too_late = (col("dst") == col("receiver")) & (
            col("transaction_dt") >= col("reached_at")
        )
        return payments.join(
            broadcast_if_fits(arrivals, self._n_reached), is_too_late, "left_anti"
        )

    def _double_shortcuts(self) -> None:
        next_shortcuts = self._shortcuts.toDF(
            "dst", "next_dst", "next_starts_at", "next_ends_at"
        )
        doubled = (
            self._shortcuts.join(
                broadcast_if_fits(next_shortcuts, self._n_shortcuts), "dst"
            )
            .filter(col("next_starts_at") >= col("ends_at"))
            .select(
                "src",
                col("next_dst").alias("dst"),
                "starts_at",
                col("next_ends_at").alias("ends_at"),
            )
        )
        self._shortcuts = self._workspace.supersede(self._shortcuts, doubled)
        self._n_shortcuts = self._shortcuts.count()


def _last_payments(payments: DataFrame) -> DataFrame:
    """Return each account's latest payment as a one-hop shortcut, as it is the most likely to follow an arrival."""
    latest = payments.groupBy("src").agg(
        max_by("dst", "transaction_dt").alias("dst"),
        F.max("transaction_dt").alias("at"),
    )
    return latest.select(
        "src", "dst", col("at").alias("starts_at"), col("at").alias("ends_at")
    )
