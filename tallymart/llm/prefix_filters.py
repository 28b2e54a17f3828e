"""Set similarity join between two bounded-size blocks, using prefix filters under several global token orderings."""

from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import (
    find_sorted,
    hash_columns,
    list_sizes,
    run_indices,
    positions_in_runs,
    sorted_unique,
)

# Overlaps are counted by multiplying binary indicator matrices, in chunks of this many tokens.
_TOKENS_PER_PRODUCT = 4096

Size = TypeVar("Size", int, np.ndarray)


def probe_prefix_length(size: Size, min_percent: int) -> Size:
    """Return the prefix length that guarantees a shared token with every similar set, under any global ordering."""
    return size * (100 - min_percent) // 100 + 1


def index_prefix_length(size: Size, min_percent: int) -> Size:
    """Return the shorter prefix length that suffices when matching against sets of equal or larger size."""
    return size * (100 - min_percent) // (100 + min_percent) + 1


class _TokenEntries(NamedTuple):
    sets: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class SetBlock:
    """A block of sets that stores only the ``tokens`` shared with other sets, in ascending order of frequency.

    Tokens unique to a set sort first in every ordering. They count toward the prefix length but can never match.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    n_shared: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "SetBlock":
        *scalars, shared = members.flatten()
        return cls(
            *(column.to_numpy() for column in scalars),
            list_sizes(shared),
            shared.flatten().to_numpy(),
        )

    def entries(self, mask: np.ndarray) -> _TokenEntries:
        return _TokenEntries(
            run_indices(self.n_shared * mask),
            self.tokens[np.repeat(mask, self.n_shared)],
        )

    def prefixes(self, mask: np.ndarray, order: int, min_percent: int) -> _TokenEntries:
        """Return the prefixes of the sets selected by ``mask``. Order 0 sorts by frequency, others by a seeded hash."""
        set_indices, tokens = self.entries(mask)
        if order > 0:
            tokens = tokens[
                np.lexsort((hash_columns([tokens], seed=order), set_indices))
            ]
        shared_prefix_lengths = probe_prefix_length(self.sizes, min_percent) - (
            self.sizes - self.n_shared
        )
        in_prefix = (
            positions_in_runs(self.n_shared * mask) < shared_prefix_lengths[set_indices]
        )
        return _TokenEntries(set_indices[in_prefix], tokens[in_prefix])


def find_candidate_pairs(
    left: SetBlock, right: SetBlock, min_percent: int, n_orders: int
) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and every prefix filter. Self-joins keep each pair once."""
    smaller, larger = (
        ufunc.outer(left.sizes, right.sizes) for ufunc in (np.minimum, np.maximum)
    )
    candidates = 100 * smaller >= min_percent * larger
    if left is right:
        candidates = np.triu(candidates, 1)
    for order in range(n_orders):
        if candidates.any():
            left_prefixes = left.prefixes(candidates.any(axis=1), order, min_percent)
            right_prefixes = right.prefixes(candidates.any(axis=0), order, min_percent)
            candidates &= (
                _count_overlaps(left_prefixes, right_prefixes, candidates.shape) > 0
            )
    return candidates


def verify_and_summarize_links(
    left: SetBlock, right: SetBlock, min_percent: int, n_orders: int
) -> list[np.ndarray]:
    """Verify candidate pairs by exact Jaccard similarity and aggregate the links into one row per linked set.

    The columns are the set id, the root id of its local connected component, and its number of linked documents.
    """
    mask = find_candidate_pairs(left, right, min_percent, n_orders)
    overlaps = _count_overlaps(
        left.entries(mask.any(axis=1)), right.entries(mask.any(axis=0)), mask.shape
    )
    linked = mask & (
        100 * overlaps
        >= min_percent * (np.add.outer(left.sizes, right.sizes) - overlaps)
    )
    src, dst = np.nonzero(linked)
    if left is right:
        ids, n_links = left.ids, linked @ right.copies + left.copies @ linked
    else:
        ids, n_links = np.append(left.ids, right.ids), np.append(
            linked @ right.copies, left.copies @ linked
        )
        dst = dst + len(left.ids)
    return [
        column[n_links > 0]
        for column in (ids, ids[_find_component_roots(src, dst, len(ids))], n_links)
    ]


def _count_overlaps(
    left: _TokenEntries, right: _TokenEntries, shape: tuple[int, int]
) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set."""
    left_tokens = sorted_unique(left.tokens)
    common_tokens = left_tokens[find_sorted(np.sort(right.tokens), left_tokens)[0]]
    sides = []
    for entries, n_sets in zip((left, right), shape):
        found, columns = find_sorted(common_tokens, entries.tokens)
        sides.append(
            (entries.sets[found], *np.divmod(columns, _TOKENS_PER_PRODUCT), n_sets)
        )

    overlaps = np.zeros(shape, np.int64)
    for chunk_id in range(-(-len(common_tokens) // _TOKENS_PER_PRODUCT)):
        indicators = []
        for set_indices, chunk_ids, columns, n_sets in sides:
            indicators.append(
                np.zeros(
                    (n_sets, min(len(common_tokens), _TOKENS_PER_PRODUCT)), np.float32
                )
            )
            indicators[-1][
                set_indices[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
            ] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        edge_roots = roots[src[unmerged]], roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
