"""Edge helpers, including caching for repeated joins with per-account values without reshuffling the edges."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallymart import runtime
from tallymart.operators.payments import RECEIVER, SENDER

SHARD_EDGES = 500_000


def to_edges(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the sender as ``src`` and the receiver as ``dst``, followed by ``extra_columns``."""
    return payments.select(
        col(SENDER).alias("src"), col(RECEIVER).alias("dst"), *extra_columns
    )


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src`` is the smaller endpoint."""
    return edges.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass."""
    directions = (
        struct("src", "dst"),
        struct(col("dst").alias("src"), col("src").alias("dst")),
    )
    return edges.select(inline(array(*directions)), *edges.drop("src", "dst").columns)


class Edges:
    """Materialized edges from ``src`` to ``dst``. Create instances with ``reusing``."""

    def __init__(self, edges: DataFrame, cleanup: ExitStack):
        self._edges = edges
        self._cleanup = cleanup

    def leaving(self, accounts: DataFrame, n_accounts: int) -> DataFrame:
        """Join ``accounts`` (one row per ``src``) to their outgoing edges.

        ``accounts`` is broadcast if it fits, and otherwise shuffled to join a pre-partitioned copy of the edges.
        That copy is salted to handle skew: a hub's edges are split into shards and its row is replicated to each.
        """
        if runtime.fits_broadcast(accounts, n_accounts):
            return self._in_place.join(broadcast(accounts), "src")
        shards = explode(sequence(lit(0), coalesce("n_shards", lit(1)) - 1))
        replicated_accounts = (
            accounts.join(self._hubs, "src", "left")
            .withColumn("shard", shards)
            .drop("n_shards")
        )
        return self._sharded.join(replicated_accounts, ["src", "shard"]).drop("shard")

    @cached_property
    def _in_place(self) -> DataFrame:
        return self._cleanup.enter_context(runtime.cached(self._edges))

    @cached_property
    def _hubs(self) -> DataFrame:
        n_shards = ceil(count("*") / SHARD_EDGES).alias("n_shards")
        return runtime.broadcast_if_small(
            self._edges.groupBy("src").agg(n_shards).filter(col("n_shards") > 1)
        )

    @cached_property
    def _sharded(self) -> DataFrame:
        shard = pmod(xxhash64(*self._edges.columns), coalesce("n_shards", lit(1)))
        sharded = (
            self._edges.join(self._hubs, "src", "left")
            .withColumn("shard", shard)
            .drop("n_shards")
        )
        partitioned = sharded.repartition("src", "shard").sortWithinPartitions(
            "src", "shard"
        )
        return self._cleanup.enter_context(runtime.cached(partitioned))


@contextmanager
def reusing(edges: DataFrame) -> Iterator[Edges]:
    """Cache materialized ``edges`` for the duration of the ``with`` block."""
    with ExitStack() as cleanup:
        yield Edges(edges, cleanup)
