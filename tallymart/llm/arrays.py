"""Executor-side array helpers for word splitting, hashing and ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process text in chunks of this size, which bounds memory use regardless of Spark's batch size.
CHUNK_BYTES = 4 * 1024 * 1024
# Smaller chunk size for operations that need tens of bytes of memory per byte of text.
SMALL_CHUNK_BYTES = 1024 * 1024
# Operators that trigger their own jobs can also limit Spark's Arrow batches to about one chunk.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, flattened in input order."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace. ``codes`` holds each word's index in ``distinct``; a null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int | None = None
) -> Iterator[slice]:
    """Yield slices of whole texts of about ``chunk_bytes`` (default ``CHUNK_BYTES``), then release unused memory."""
    yield from slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes or CHUNK_BYTES
    )
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into contiguous slices, each exceeding ``limit`` by at most the size of its last item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def python_values(strings: pa.Array) -> list:
    """Convert to a Python list. Equivalent to ``strings.to_pylist()``, but ten times as fast."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, python_values(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def hash_columns(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash per row of equal-length integer ``columns``. Collision-free for a single column."""
    # The increment and the multipliers of the SplitMix64 generator.
    increment = 0x9E3779B97F4A7C15
    multiplier_1 = 0xBF58476D1CE4E5B9
    multiplier_2 = 0x94D049BB133111EB
    hashes = np.uint64((seed + 1) * multiplier_1 % 2**64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= increment
    hashes ^= hashes >> 30
    hashes *= multiplier_1
    hashes ^= hashes >> 27
    hashes *= multiplier_2
    return hashes


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and their original indices. Packing indices into the low bits is faster than ``argsort``."""
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        corrected_order = np.argsort(hashes, kind="stable")
        return hashes[corrected_order], order[corrected_order]
    return hashes, order


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Much faster than ``np.unique`` on large integer arrays."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` in ``sorted_values``, returning a mask of the keys found and the indices of their matches."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the ``sizes`` of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the ``sizes`` of consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups of the given ``sizes``, without copying their values."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(sizes_to_offsets(sizes)), lists.values
    )


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
