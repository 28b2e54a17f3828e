"""Group corpus tokens by their preceding word (the "stripes" pattern; Lin and Dyer, 2010).

All n-grams ending in a token, and all their contexts, contain the preceding word. A single shuffle on that
word therefore co-locates the data needed to count n-grams of every order and to score the token.

To limit skew, a frequent word's stripe is split into pieces by the following word. Each n-gram still falls in a
single piece, but per-context sums must be aggregated across pieces.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymart.llm.arrays import (
    hash_columns,
    release_unused_memory,
    run_start_mask,
    sort_hashes,
)
from tallymart.llm.packed import row_to_dict, materialize_by_part
from tallymart.runtime import Workspace

# Approximate token limits for one piece of a stripe and for the group a task processes at a time.
PIECE_TOKENS = 2**17
GROUP_TOKENS = 2**18
# Process the vocabulary in multiple passes, so shuffle files hold only a fraction of the corpus at any time.
_TURNS = 3
_BATCH_ROWS = 2**16

_STRIPE_SCHEMA = "word long, piece long, tokens binary"
_GROUP_SCHEMA = "part long, dtype string, words binary, doc binary, marked binary"


class Tokens(NamedTuple):
    """Per-token arrays: word ids of the n-gram ending at the token, ``doc`` index, and the document's ``marked`` flag.

    Id 0 represents both out-of-vocabulary words and padding before the start of the text.
    """

    words: np.ndarray
    doc: np.ndarray
    marked: np.ndarray

    @classmethod
    def of(cls, group: dict) -> "Tokens":
        marked = np.frombuffer(group["marked"], bool)
        words, doc = (
            np.frombuffer(group[name], group["dtype"]) for name in ("words", "doc")
        )
        return cls(words.reshape(-1, len(marked)).T, doc, marked)

    def take(self, indices: np.ndarray) -> "Tokens":
        return Tokens(
            self.words.T.take(indices, axis=1).T,
            self.doc[indices],
            self.marked[indices],
        )


class NGrams(NamedTuple):
    """Distinct n-grams of one order, with their ``counts`` in marked documents and their first-occurrence indices."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


def count_ngrams(tokens: Tokens, order: int) -> NGrams:
    """Count the n-grams in a materialized group. Occurrences of the same n-gram must be contiguous."""
    words = tokens.words[:, -order:]
    starts = np.flatnonzero(
        np.logical_or.reduce([run_start_mask(column) for column in words.T])
    )
    words = words.T.take(starts, axis=1).T
    in_vocab = np.logical_and.reduce([column > 0 for column in words.T])
    return NGrams(
        words, np.add.reduceat(tokens.marked, starts, dtype=np.int64) * in_vocab, starts
    )


def flat_map_rows(
    rows: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block or group in ``rows`` and concatenate the resulting Arrow tables."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(row_to_dict(batch, row_index)).to_batches(_BATCH_ROWS)
        release_unused_memory()

    return rows.mapInArrow(map_batches, schema)


def materialize_groups(
    workspace: Workspace,
    blocks: DataFrame,
    get_tokens: Callable[[dict], Tokens],
    get_piece_counts: Callable[[np.ndarray], np.ndarray],
    width: int,
    n_tokens: int,
    max_id: int,
) -> list[DataFrame]:
    """Materialize one DataFrame per pass, with a row per stripe group holding a unique ``part`` and its ``Tokens``.

    ``get_tokens(block)`` returns ``width`` word ids per token, and ``get_piece_counts(ids)`` returns the number of
    pieces to split each word's stripe into. Word ids and document indices must not exceed ``max_id``.
    """
    dtype = "<i4" if 2 * max_id < 2**31 else "<i8"
    n_passes = min(_TURNS, n_tokens // GROUP_TOKENS + 1)
    n_groups = n_tokens // (GROUP_TOKENS * n_passes) + 1

    def build_stripes(block: dict, pass_id: int) -> pa.Table:
        tokens = get_tokens(block)
        tokens = tokens.take(np.flatnonzero(tokens.words[:, -2] % n_passes == pass_id))
        prev_word, last_word = tokens.words[:, -2:].T
        # Tokens that contribute to no n-gram count can be assigned to any piece.
        salt = hash_columns(
            [np.where((prev_word > 0) & (last_word > 0), last_word, block["part"])]
        )
        piece = (salt >> 1).view(np.int64) % get_piece_counts(prev_word)
        hashes, order = sort_hashes(hash_columns([prev_word, piece]))
        records = np.column_stack(
            [*tokens.words.T[:-2], last_word, 2 * tokens.doc + tokens.marked]
        ).astype(dtype)
        starts = np.flatnonzero(run_start_mask(hashes))
        offsets = np.append(starts, len(order)) * records.shape[1] * records.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records.take(order, axis=0).ravel()),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )
        return pa.table(
            {
                "word": prev_word[order[starts]],
                "piece": piece[order[starts]],
                "tokens": packed,
            }
        )

    def merge_stripes(stripes: pa.Table) -> pa.Table:
        packed = stripes["tokens"].cast(pa.large_binary()).combine_chunks()
        start, end = np.frombuffer(packed.buffers()[1], np.int64)[
            [packed.offset, packed.offset + len(packed)]
        ]
        records = np.frombuffer(packed.buffers()[2][start:end], dtype).reshape(
            -1, width
        )
        *leading_words, last_word, doc = records.T
        prev_word = np.repeat(
            stripes["word"].to_numpy(),
            pc.binary_length(packed).to_numpy() // records[0].nbytes,
        )
        order = lexsort_ids([*leading_words, last_word, prev_word])
        words = np.array([*leading_words, prev_word, last_word], dtype).take(
            order, axis=1
        )
        doc = doc[order]
        fields = {
            "words": words.tobytes(),
            "doc": (doc >> 1).tobytes(),
            "marked": (doc & 1).astype(bool).tobytes(),
        }
        return pa.Table.from_pylist(
            [{"part": stripes["part"][0].as_py(), "dtype": dtype, **fields}]
        )

    def materialize_pass(pass_id: int) -> DataFrame:
        stripes = flat_map_rows(
            blocks, lambda block: build_stripes(block, pass_id), _STRIPE_SCHEMA
        )
        grouped = stripes.withColumn(
            "part", pmod(xxhash64("word", "piece"), lit(n_groups)) * n_passes + pass_id
        )
        return materialize_by_part(
            workspace,
            grouped.groupBy("part").applyInArrow(merge_stripes, _GROUP_SCHEMA),
        )

    return [materialize_pass(pass_id) for pass_id in range(n_passes)]


def lexsort_ids(columns: list[np.ndarray]) -> np.ndarray:
    """Return the same indices as ``np.lexsort`` for id columns, several times faster.

    Each sort packs the current position into the low bits of the sort key to keep it stable.
    """
    order = positions = np.arange(len(columns[0]))
    bits = len(positions).bit_length()
    for column in columns:
        order = order[
            np.sort(column[order].astype(np.int64) << bits | positions)
            & (1 << bits) - 1
        ]
    return order
