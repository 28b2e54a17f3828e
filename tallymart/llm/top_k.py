"""Exact top-k inner-product search over vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the two norms times the cosine similarity. Once a query has k scores, each bucket therefore
has a local cosine threshold. If it exceeds 1, the bucket is skipped. Otherwise the bucket is pruned by norm or
by coordinates, whichever is cheaper, and exact inner products are computed for the remaining candidates.
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallymart.llm.arrays import list_sizes, run_indices, positions_in_runs
from tallymart.runtime import Workspace

# Buckets fit in the CPU cache and contain vectors with similar norms.
_BUCKET_ROWS = 1024
_MIN_BUCKET_ROWS = 32
_BUCKET_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
# Approximate cost of an inner product of gathered vectors, relative to one inside a matrix multiplication.
_GATHER_COST = 8
# Relative tolerance on bounds, so that rounding errors cannot prune a true result.
_EPSILON = 1e-7
# Each task pairs about this many query blocks with the same number of item blocks.
_BLOCKS_PER_TILE_SIDE = 4


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product as ``query_id``, ``rank``, ``item_id``, ``score``.

    Ties are broken by ascending item id. Queries with fewer than ``k`` candidates return all of them. With
    ``exclude_self``, the item with the same id as the query is excluded. If both inputs have integer vectors,
    scores are exact longs; otherwise they are doubles.

    Neither input is broadcast in full. Both are sorted by norm and split into blocks of ``block_rows``. The
    highest-norm item block sets each query's initial threshold, and only block pairs that can reach a threshold
    are searched.

    Rows are dropped if the id or vector is null, the vector has a null or non-finite component, or its squared
    norm overflows. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = items.sparkSession
    search_k = k + exclude_self
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    element_type = "long" if is_integral else "double"
    workspace = Workspace(spark)

    item_blocks = workspace.store(
        _build_vector_blocks(items, id_col, vector_col, element_type, block_rows)
    )
    has_max_norm = col("max_length") == item_blocks.agg(F.max("max_length")).scalar()
    seed_blocks = [bytes(row.block) for row in item_blocks.filter(has_max_norm).take(1)]
    query_blocks = _build_vector_blocks(
        queries, id_col, vector_col, element_type, block_rows
    )
    query_blocks = workspace.store(
        _with_initial_thresholds(query_blocks, seed_blocks, search_k)
    )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, thresholds, item_block in zip(*batch.columns):
                top_k = _TopKBuffer(
                    _Vectors.load(query_block.as_py()),
                    search_k,
                    thresholds.values.to_numpy(),
                )
                top_k.search(_Vectors.load(item_block.as_py()))
                yield top_k.rows()

    candidates = _join_candidate_blocks(query_blocks, item_blocks).mapInArrow(
        search_block_pairs, f"query_id long, item_id long, score {element_type}"
    )
    if exclude_self:
        candidates = candidates.filter(col("query_id") != col("item_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "item_id", "score").filter(
        col("rank") <= k
    )


def _build_vector_blocks(
    df: DataFrame, id_col: str, vector_col: str, element_type: str, block_rows: int
) -> DataFrame:
    """Serialize valid vectors by descending norm into blocks of up to ``block_rows``, each with its ``max_length``."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    sort_keys = (desc("squares"), "id")

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                vectors = _Vectors.of(batch.slice(start, block_rows))
                yield pa.record_batch(
                    {"max_length": [vectors.lengths[0]], "block": [vectors.dump()]}
                )

    return (
        df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{element_type}>").alias("vector"),
        )
        .filter(
            col("id").isNotNull()
            & (
                squared_norm
                < (2.0**63 * (1 - _EPSILON) if element_type == "long" else math.inf)
            )
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("squares", squared_norm)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(serialize_blocks, "max_length double, block binary")
    )


def _with_initial_thresholds(
    query_blocks: DataFrame, seed_blocks: list[bytes], k: int
) -> DataFrame:
    """Add each query's initial score threshold and ``min_length``, the minimum item norm that can reach any of them."""
    seed_broadcast = query_blocks.sparkSession.sparkContext.broadcast(seed_blocks)

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block.as_py() for batch in batches for block in batch["block"]):
            queries = _Vectors.load(block)
            top_k = _TopKBuffer(queries, k, np.full(len(queries.ids), -np.inf))
            for seed_block in seed_broadcast.value:
                top_k.search(_Vectors.load(seed_block))
            yield pa.record_batch(
                {
                    "queries": [block],
                    "floors": [top_k.floors],
                    "min_length": [top_k.reach().min()],
                }
            )

    return query_blocks.mapInArrow(
        compute_thresholds, "queries binary, floors array<double>, min_length double"
    )


def _join_candidate_blocks(
    query_blocks: DataFrame, item_blocks: DataFrame
) -> DataFrame:
    """Join query blocks to candidate item blocks, using a grid of tiles to balance the load."""
    n_rows, n_columns = (
        df.count() // _BLOCKS_PER_TILE_SIDE + 1 for df in (query_blocks, item_blocks)
    )

    def assign_tiles(
        blocks: DataFrame,
        block_col: str,
        hash_axis: str,
        n_buckets: int,
        replica_axis: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = blocks.withColumn(
            hash_axis, pmod(xxhash64(block_col), lit(n_buckets)).cast("int")
        )
        return bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    candidate_blocks = item_blocks.filter(
        col("max_length") >= query_blocks.agg(F.min("min_length")).scalar()
    )
    return (
        assign_tiles(query_blocks, "queries", "row", n_rows, "column", n_columns)
        .hint("merge")
        .join(
            assign_tiles(candidate_blocks, "block", "column", n_columns, "row", n_rows),
            ["row", "column"],
        )
        .filter(col("max_length") >= col("min_length"))
        .select("queries", "floors", "block")
    )


class _Vectors:
    """Vectors and their ids, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        norms = np.linalg.norm(matrix, axis=1)
        order = np.argsort(-norms, kind="stable")
        self.ids = ids[order]
        self.matrix = matrix[order]
        self.lengths = norms[order]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Vectors":
        sizes = list_sizes(batch["vector"])
        components = batch["vector"].flatten().to_numpy()
        matrix = np.zeros((len(sizes), max(sizes.max(), 1)), components.dtype)
        matrix[run_indices(sizes), positions_in_runs(sizes)] = components
        return cls(batch["id"].to_numpy(), matrix)

    @classmethod
    def load(cls, block: bytes) -> "_Vectors":
        source = io.BytesIO(block)
        return cls(np.load(source), np.load(source))

    def dump(self) -> bytes:
        sink = io.BytesIO()
        np.save(sink, self.ids)
        np.save(sink, self.matrix)
        return sink.getvalue()

    def directions(self) -> np.ndarray:
        return self.matrix / np.where(self.lengths > 0, self.lengths, 1.0)[:, None]

    def buckets(self, width: int) -> Iterator["_Vectors"]:
        """Yield buckets of vectors with similar norms, zero-padded to at least ``width`` dimensions."""
        matrix = np.pad(
            self.matrix, ((0, 0), (0, max(width - self.matrix.shape[1], 0)))
        )
        start = 0
        while start < len(self.ids):
            cutoff = np.searchsorted(
                -self.lengths, -_BUCKET_LENGTH_RATIO * self.lengths[start], side="right"
            )
            end = np.clip(cutoff, start + _MIN_BUCKET_ROWS, start + _BUCKET_ROWS)
            yield _Vectors(self.ids[start:end], matrix[start:end])
            start = end


class _TopKBuffer:
    """Tracks the running top ``k`` items per query. ``floors`` holds each query's minimum score threshold."""

    def __init__(self, queries: _Vectors, k: int, floors: np.ndarray):
        self._queries = queries
        self._depth = k
        self._width = queries.matrix.shape[1]
        unit_vectors = queries.directions()
        self._focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :_FOCUS_COORDINATES]
        self._focus_angles = np.arccos(
            np.take_along_axis(unit_vectors, self._focus, axis=1).clip(-1, 1)
        )
        self._found = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.matrix.dtype),
        )
        self.floors = floors.copy()

    def reach(self) -> np.ndarray:
        """Return the minimum projection (item norm times cosine) to reach each query's threshold, less a tolerance."""
        norms = self._queries.lengths
        min_projections = np.divide(
            self.floors, norms, out=np.full(len(norms), -np.inf), where=norms > 0
        )
        return min_projections - _EPSILON * np.abs(min_projections)

    def search(self, items: _Vectors) -> None:
        for bucket in items.buckets(self._width):
            min_projections = self.reach() - _EPSILON * bucket.lengths[0]
            candidate_counts = np.searchsorted(
                -bucket.lengths, -min_projections, side="right"
            )
            if not candidate_counts.any():
                return
            use_norm_search = candidate_counts > 0
            if len(
                prunable_queries := np.flatnonzero(
                    use_norm_search & (min_projections > 0)
                )
            ):
                min_cosines = min_projections[prunable_queries] / bucket.lengths[0]
                use_norm_search[
                    self._search_by_coordinates(
                        bucket, prunable_queries, min_cosines, candidate_counts
                    )
                ] = False
            if use_norm_search.any():
                self._search_by_length(
                    bucket,
                    np.flatnonzero(use_norm_search),
                    candidate_counts[use_norm_search].max(),
                    min_projections,
                )

    def rows(self) -> pa.RecordBatch:
        query_indices, item_ids, scores = self._found
        return pa.record_batch(
            {
                "query_id": self._queries.ids[query_indices],
                "item_id": item_ids,
                "score": scores,
            }
        )

    def _search_by_length(
        self,
        bucket: _Vectors,
        queries: np.ndarray,
        n_items: int,
        min_projections: np.ndarray,
    ) -> None:
        query_matrix = self._queries.matrix[queries]
        item_matrix = bucket.matrix[:n_items, : self._width]
        if self._queries.lengths[0] * bucket.lengths[0] < 2**52:
            # Double-precision matrix multiplication is exact for integers in this range, and much faster.
            scores = (query_matrix.astype(float) @ item_matrix.astype(float).T).astype(
                query_matrix.dtype
            )
        else:
            scores = query_matrix @ item_matrix.T
        norms = self._queries.lengths[queries]
        is_candidate = (
            scores
            >= (min_projections[queries] * np.where(norms > 0, norms, 1.0))[:, None]
        )
        if n_items > self._depth:
            is_candidate &= (
                scores >= np.partition(scores, -self._depth, axis=1)[:, [-self._depth]]
            )
        rows, item_indices = np.nonzero(is_candidate)
        self._offer(queries[rows], bucket.ids[item_indices], scores[is_candidate])

    def _search_by_coordinates(
        self,
        bucket: _Vectors,
        queries: np.ndarray,
        min_cosines: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> np.ndarray:
        """Process the ``queries`` for which coordinate pruning is cheaper than norm pruning, and return them.

        If an item is within a given angle of the query, their angles to any axis differ by at most that
        angle. ``min_cosines`` therefore bounds each normalized item coordinate to an interval.
        """
        max_angles = np.arccos(min_cosines.clip(0, 1))[:, None]
        lower_bounds = (
            np.cos(np.minimum(self._focus_angles[queries] + max_angles, np.pi))
            - _EPSILON
        )
        upper_bounds = (
            np.cos(np.maximum(self._focus_angles[queries] - max_angles, 0)) + _EPSILON
        )

        # Build one sorted list per coordinate, offsetting the values so that the flattened array stays sorted.
        unit_vectors = bucket.directions()
        focus_axes = self._focus[queries]
        coord_order = np.argsort(unit_vectors.T, axis=1)
        sorted_coords = (
            np.take_along_axis(unit_vectors.T, coord_order, axis=1)
            + 4 * np.arange(unit_vectors.shape[1])[:, None]
        )
        starts, ends = (
            np.searchsorted(sorted_coords.ravel(), bound[:, 0] + 4 * focus_axes[:, 0])
            for bound in (lower_bounds, upper_bounds)
        )
        use_coord_search = (ends - starts) * _GATHER_COST < candidate_counts[queries]

        sizes = np.where(use_coord_search, ends - starts, 0)
        rows = run_indices(sizes)
        item_indices = coord_order.ravel()[starts[rows] + positions_in_runs(sizes)]
        coords = unit_vectors[item_indices[:, None], focus_axes[rows]]
        in_bounds = (
            (lower_bounds[rows] <= coords) & (coords <= upper_bounds[rows])
        ).all(axis=1)
        in_bounds &= item_indices < candidate_counts[queries[rows]]
        query_indices = queries[rows[in_bounds]]
        item_indices = item_indices[in_bounds]
        scores = np.zeros(len(item_indices), bucket.matrix.dtype)
        for axis in range(self._width):
            scores += (
                self._queries.matrix[query_indices, axis]
                * bucket.matrix[item_indices, axis]
            )
        self._offer(query_indices, bucket.ids[item_indices], scores)
        return queries[use_coord_search]

    def _offer(self, *candidates: np.ndarray) -> None:
        query_indices, item_ids, scores = (
            np.concatenate(pair) for pair in zip(self._found, candidates)
        )
        order = np.lexsort((item_ids, -scores, query_indices))
        ranks = positions_in_runs(np.bincount(query_indices))
        kth_indices = order[ranks == self._depth - 1]
        top_k_indices = order[ranks < self._depth]
        self.floors[query_indices[kth_indices]] = np.maximum(
            self.floors[query_indices[kth_indices]], scores[kth_indices]
        )
        self._found = (
            query_indices[top_k_indices],
            item_ids[top_k_indices],
            scores[top_k_indices],
        )
