"""Counts and lookups for high-cardinality integer keys, on the scale of one key per word in a corpus.

Keys are deduplicated within each block, so even the most frequent key produces only one row per block.
These are ordinary rows with key columns ``k0``, ``k1``, etc., which Spark can group, join and spill.
Within a block, composite keys are compared by their 64-bit hash.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.llm.arrays import find_sorted, hash_columns, run_start_mask, sort_hashes
from tallymart.llm.packed import row_to_dict
from tallymart.runtime import Workspace, shuffle_partitions

# Approximate maximum number of keys in a task's hash table, when the total has a known upper bound.
KEYS_PER_TASK = 2**20

_BATCH_ROWS = 2**16
# Small row groups let Spark split a file of millions of rows among tasks.
_NARROW_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**23),
}

KeyExtractor = Callable[[dict], np.ndarray]


def key_columns(n_keys: int) -> list[str]:
    return [f"k{i}" for i in range(n_keys)]


def store_rows(workspace: Workspace, rows: DataFrame) -> DataFrame:
    return workspace.store(rows, options=_NARROW_ROW_WRITE_OPTIONS)


def count_keys_per_block(
    blocks: DataFrame, keys_of: KeyExtractor, n_keys: int
) -> DataFrame:
    """Return the distinct rows of each ``keys_of(block)`` matrix, with their ``count`` and the block's ``part``."""
    key_cols = key_columns(n_keys)

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row_to_dict(batch, i) for batch in batches for i in range(len(batch))
        ):
            keys = keys_of(block)
            hashes, order = sort_hashes(hash_columns(keys.T))
            starts = np.flatnonzero(run_start_mask(hashes))
            columns = {
                name: column[order[starts]].view(np.int64)
                for name, column in zip(key_cols, keys.T)
            }
            counts = np.diff(starts, append=len(order))
            rows = pa.table(
                {
                    "part": np.full(len(starts), block["part"]),
                    **columns,
                    "count": counts,
                }
            )
            yield from rows.to_batches(_BATCH_ROWS)

    return blocks.mapInArrow(
        count_block_keys,
        ", ".join(f"{name} long" for name in ("part", *key_cols, "count")),
    )


def count_keys(
    blocks: DataFrame, keys_of: KeyExtractor, n_keys: int, max_rows: int | None = None
) -> DataFrame:
    """Return one row per key with its total ``count`` across ``blocks``.

    When few keys repeat across blocks, map-side aggregation buffers them all and barely reduces the shuffle.
    Pass ``max_rows``, an upper bound on the result size, to aggregate only after the shuffle, in bounded tasks.
    """
    keys = count_keys_per_block(blocks, keys_of, n_keys)
    key_cols = key_columns(n_keys)
    if max_rows is not None:
        keys = _repartition_by_keys(keys, key_cols, max_rows)
    return keys.groupBy(*key_cols).agg(F.sum("count").alias("count"))


def look_up(
    blocks: DataFrame,
    keys_of: KeyExtractor,
    n_keys: int,
    table: DataFrame,
    max_rows: int | None = None,
) -> DataFrame:
    """Return the rows of ``table`` that match each block's keys, tagged with the block's ``part``.

    Pass ``max_rows``, an upper bound on the size of a ``table`` with unique keys, to use a shuffle hash join
    with a bounded build side per task. Otherwise, a sort-merge join is used.
    """
    keys = count_keys_per_block(blocks, keys_of, n_keys).drop("count")
    key_cols = key_columns(n_keys)
    # Spark estimates the keys' size from the source blocks and might broadcast them without a join hint.
    if max_rows is None:
        return keys.hint("merge").join(table, key_cols)
    return _repartition_by_keys(keys, key_cols, max_rows).join(
        _repartition_by_keys(table, key_cols, max_rows).hint("shuffle_hash"), key_cols
    )


def cogroup_with_blocks(
    matches: DataFrame, blocks: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Cogroup ``blocks`` and ``matches`` by ``part`` and apply ``func(block, rows)`` to each group."""
    return (
        blocks.groupBy("part")
        .cogroup(matches.groupBy("part"))
        .applyInArrow(func, schema)
    )


def lookup_values(
    keys: np.ndarray, rows: pa.Table, names: Sequence[str], missing: int = 0
) -> np.ndarray:
    """Look up each row of ``keys`` in ``rows`` and return the ``names`` columns, or ``missing`` if unmatched."""
    row_hashes, row_order = sort_hashes(
        hash_columns(rows[name].to_numpy() for name in key_columns(keys.shape[1]))
    )
    key_hashes, key_order = sort_hashes(hash_columns(keys.T))
    matched, positions = find_sorted(row_hashes, key_hashes)
    row_indices = np.full(len(keys), len(rows))
    row_indices[key_order[matched]] = row_order[positions]
    return np.column_stack(
        [np.append(rows[name].to_numpy(), missing) for name in names]
    ).take(row_indices, axis=0)


def _repartition_by_keys(rows: DataFrame, names: list[str], max_keys: int) -> DataFrame:
    """Repartition ``rows`` by the key columns ``names``, with enough partitions for ``max_keys`` distinct keys."""
    return rows.repartition(
        max(shuffle_partitions(rows.sparkSession), max_keys // KEYS_PER_TASK + 1),
        *names,
    )
