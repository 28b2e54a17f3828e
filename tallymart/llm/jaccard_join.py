"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

When all sets are sorted by the same global ordering, similar sets share a token in their prefixes. This holds for
any ordering, so a pair is verified only if it passes the filters for several. The first ordering is by ascending
corpus frequency, and its prefixes generate the candidate pairs.

1. Count all shingles, prune texts with too many corpus-unique shingles, and deduplicate identical sets.
2. Group sets that share prefix tokens into cells, and split the cells into blocks of bounded size.
3. Pair blocks whose cells share a prefix token. Each task applies all filters, verifies the remaining
   candidates, and returns a spanning forest instead of all matching pairs.
4. Merge the forests into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallymart.llm.arrays import (
    hash_columns,
    list_array,
    sizes_to_offsets,
    run_indices,
    positions_in_runs,
    run_start_mask,
)
from tallymart.llm.columns import temp_column_name
from tallymart.llm.key_counts import (
    count_keys,
    look_up,
    store_rows,
    lookup_values,
    cogroup_with_blocks,
)
from tallymart.llm.packed import matrix, row_to_dict
from tallymart.llm.prefix_filters import (
    SetBlock,
    index_prefix_length,
    verify_and_summarize_links,
    probe_prefix_length,
)
from tallymart.llm.word_blocks import WordBlock, materialize_word_blocks
from tallymart.network.groups import connected_components, with_component_stats
from tallymart.runtime import Workspace, broadcast_if_fits, broadcast_if_small

# Target number of tokens per block. Each set has a minimum weight, which also bounds the number of sets per block.
BLOCK_TOKENS = 2**17
_MIN_SET_TOKENS = 2**8

_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, shared array<long>, n_probe int, n_index int"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    n_orders: int = 3,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Each text becomes a set of 64-bit hashes of its ``shingle_words``-word shingles, with ASCII letters lower-cased;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` percent, and ``component_id`` is the smallest id in the connected component.

    The result is exact for any group size. Once a large group of near-duplicates is known to be connected, its
    remaining pairs cannot change the result and are skipped. With ``count_links`` they are verified too, at a
    cost quadratic in the group's distinct texts, and ``n_links`` holds each document's number of matches.

    A text that is null or has no words has no shingles and no links. A row with a null id has no links and a
    null component. Rows with the same id are treated as one document with several texts. Other columns are
    ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or n_orders < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words and n_orders must be positive, and min_percent from 1 to 100"
        )
    workspace = Workspace(docs.sparkSession)
    doc_summaries = _find_shared_shingles(
        workspace, docs, shingle_words, min_percent, id_col, text_col
    )
    distinct_sets = workspace.store(
        doc_summaries.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "n_shingles", "shared", "n_probe", "n_index")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    doc_summaries = workspace.supersede(
        doc_summaries, doc_summaries.select("doc_id", "n_shingles", "fingerprint")
    )

    search = _SimilaritySearch(workspace, distinct_sets, min_percent, n_orders)
    postings = search.postings()
    assignments = search.gather(postings)
    if not count_links:
        assignments = search.set_connected_apart(assignments)
    forest = search.links(assignments, postings)

    edges = forest.select("src", "dst").union(
        assignments.filter("cell.connected").select("id", "cell.leader")
    )
    components = with_component_stats(workspace.store(connected_components(edges)))
    link_counts = forest.groupBy(col("src").alias("id")).agg(
        F.sum("n_links").alias("n_links")
    )
    set_results = distinct_sets.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).join(link_counts, "id", "left")
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    set_results = set_results.select(
        "fingerprint",
        coalesce("smallest", "id").alias("smallest"),
        n_links.alias("n_links"),
    )
    set_results = search.lookup(set_results)
    workspace.release(distinct_sets, postings, assignments, forest)
    return doc_summaries.join(set_results, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("smallest", "doc_id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows whose id is null or the smallest in its group. All columns are preserved."""
    groups = find_near_duplicate_groups(
        docs, shingle_words, min_percent, id_col=id_col, text_col=text_col
    )
    duplicate_id_col = temp_column_name()
    duplicates = groups.filter(col("doc_id") != col("component_id")).select(
        col("doc_id").alias(duplicate_id_col)
    )
    return docs.join(
        broadcast_if_small(duplicates),
        col(id_col) == col(duplicate_id_col),
        "left_anti",
    )


def _find_shared_shingles(
    workspace: Workspace,
    docs: DataFrame,
    width: int,
    min_percent: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each document's set size and, for candidates, its ``fingerprint`` and ``shared`` shingles, rarest first.

    ``n_probe`` and ``n_index`` are the numbers of shared shingles in its probe and index prefixes.
    """
    blocks, n_words = materialize_word_blocks(workspace, docs, id_col, text_col)
    # Count shingles by a truncated hash. Collisions inflate about 1% of the counts, which only makes those
    # shingles sort later, consistently across all documents.
    dropped_bits = max(64 - n_words.bit_length() - 7, 0)

    def get_shingle_keys(row: dict) -> np.ndarray:
        return matrix(_hash_shingles(WordBlock.of(row), width)[1] >> dropped_bits)

    def summarize_block(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = WordBlock.of(row_to_dict(rows))
        sizes, shingles = _hash_shingles(block, width)
        counts = lookup_values(
            matrix(shingles >> dropped_bits), lookup_results, ["count"], missing=1
        ).ravel()
        return _summarize_shingle_sets(
            block.doc_ids, sizes, shingles, counts, min_percent
        )

    # Store only repeated shingles; any shingle missing from the lookup occurs exactly once.
    repeated = store_rows(
        workspace,
        count_keys(blocks, get_shingle_keys, 1, max_rows=n_words).filter(
            col("count") > 1
        ),
    )
    # Each word starts at most one shingle, so at most ``n_words // 2`` distinct shingles are repeated.
    counts = store_rows(
        workspace, look_up(blocks, get_shingle_keys, 1, repeated, max_rows=n_words // 2)
    )
    workspace.release(repeated)
    doc_summaries = workspace.store(
        cogroup_with_blocks(counts, blocks, summarize_block, _SHINGLE_SET_SCHEMA)
    )
    workspace.release(blocks, counts)
    return doc_summaries


def _hash_shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's set size and a flat array of shingle hashes, sorted and deduplicated per document."""
    n_words = block.words_per_doc
    # Zero-pad texts that are shorter than one shingle.
    padded_sizes = np.where(n_words > 0, np.maximum(n_words, width), 0)
    words = np.insert(
        block.word_hashes[block.codes],
        np.repeat(sizes_to_offsets(n_words)[1:], padded_sizes - n_words),
        0,
    )
    n_windows = np.maximum(padded_sizes - width + 1, 0)
    starts = np.repeat(
        sizes_to_offsets(padded_sizes)[:-1], n_windows
    ) + positions_in_runs(n_windows)
    hashes = hash_columns(words[starts + offset] for offset in range(width))
    doc_indices = run_indices(n_windows)
    for doc_hashes in np.split(hashes, sizes_to_offsets(n_windows)[1:-1]):
        doc_hashes.sort()
    is_first = run_start_mask(hashes) | run_start_mask(doc_indices)
    return np.bincount(doc_indices[is_first], minlength=len(n_words)), hashes[is_first]


def _summarize_shingle_sets(
    doc_ids: pa.Array,
    sizes: np.ndarray,
    shingles: np.ndarray,
    counts: np.ndarray,
    min_percent: int,
) -> pa.Table:
    doc_indices = run_indices(sizes)
    n_singletons = np.bincount(doc_indices[counts == 1], minlength=len(sizes))
    n_probe = probe_prefix_length(sizes, min_percent) - n_singletons
    is_candidate = (
        (sizes > 0) & (n_probe > 0) & doc_ids.is_valid().to_numpy(zero_copy_only=False)
    )
    shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if eligible else None
        for hashes, eligible in zip(shingle_sets, is_candidate)
    ]

    # The sort is stable, so shingles with equal counts stay in hash order.
    shared_indices = np.flatnonzero(is_candidate[doc_indices] & (counts > 1))
    shared_indices = shared_indices[
        np.lexsort((counts[shared_indices], doc_indices[shared_indices]))
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": list_array(
                shingles[shared_indices].view(np.int64),
                (sizes - n_singletons) * is_candidate,
            ),
            "n_probe": n_probe.astype(np.int32),
            "n_index": (index_prefix_length(sizes, min_percent) - n_singletons).astype(
                np.int32
            ),
        }
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Candidate generation and verification over deduplicated shingle ``sets``.

    The ``assignments`` DataFrames map each set that has candidates to a ``cell``, that cell's ``n_blocks``, and
    a ``block``. A cell key is a struct of a ``leader`` id and whether its sets are known to be ``connected``.
    """

    workspace: Workspace
    sets: DataFrame
    min_percent: int
    n_orders: int

    def lookup(self, rows: DataFrame) -> DataFrame:
        stored = self.workspace.store(rows)
        return broadcast_if_fits(stored, stored.count())

    def postings(self) -> DataFrame:
        """Build an inverted index of prefix tokens that can yield candidate pairs, with each token's minimum set id."""
        weighted_sets = self.sets.withColumn(
            "weight", greatest(size("shared"), lit(_MIN_SET_TOKENS))
        )
        prefix = posexplode(F.slice("shared", 1, col("n_probe"))).alias(
            "place", "token"
        )
        is_indexed = (col("place") < col("n_index")).alias("indexed")
        postings = weighted_sets.select("id", "weight", "n_index", prefix).select(
            "id", "weight", "token", is_indexed
        )
        has_candidates = (count("*") > 1) & F.max("indexed")
        tokens = (
            postings.groupBy("token")
            .agg(when(has_candidates, F.min("id")).alias("leader"))
            .dropna()
        )
        return self.workspace.store(
            postings.join(self.workspace.store(tokens), "token")
        )

    def gather(self, postings: DataFrame) -> DataFrame:
        """Assign each set to a block in the cell keyed by the smallest id that it shares a prefix token with."""
        cell = _build_cell_key(F.min("leader"), connected=False)
        return self._cut_into_blocks(
            postings.groupBy("id").agg(
                F.max("weight").alias("weight"), cell.alias("cell")
            )
        )

    def set_connected_apart(self, assignments: DataFrame) -> DataFrame:
        """Move large connected components out of skewed cells into their own cells, which need no self-join.

        Each block is compared only with itself and the next block, so the cost is linear in the cell size.
        """
        skewed = assignments.filter(col("n_blocks") > 3)
        if skewed.isEmpty():
            return assignments
        neighbours = explode(
            array("block", (col("block") + 1) % col("n_blocks"))
        ).alias("other_block")
        blocks = skewed.select("cell", "block", "n_blocks").distinct()
        forest = self._verify(
            skewed,
            blocks.select("cell", "block", col("cell").alias("other_cell"), neighbours),
        )
        components = self.workspace.store(
            connected_components(forest.select("src", "dst")).toDF("id", "part")
        )
        weights = (
            components.join(assignments, "id")
            .groupBy("part")
            .agg(F.sum("weight").alias("part_weight"))
        )
        large_components = components.join(
            self.lookup(weights.filter(col("part_weight") > BLOCK_TOKENS)), "part"
        )
        cell = when(
            col("part").isNotNull(), _build_cell_key(col("part"), connected=True)
        ).otherwise(col("cell"))
        reassigned = assignments.join(large_components, "id", "left").select(
            "id", "weight", cell.alias("cell")
        )
        new_assignments = self._cut_into_blocks(reassigned)
        self.workspace.release(assignments, forest, components)
        return new_assignments

    def links(self, assignments: DataFrame, postings: DataFrame) -> DataFrame:
        """Verify all block pairs whose cells share a prefix token that is in an index prefix on at least one side."""
        cell_postings = postings.join(assignments, "id").groupBy(
            "token", struct("n_blocks", "cell").alias("side")
        )
        cell_postings = self.workspace.store(
            cell_postings.agg(F.max("indexed").alias("indexed"))
        )
        candidates = cell_postings.filter("indexed").join(
            cell_postings.select("token", col("side").alias("other")), "token"
        )
        # Put the smaller cell first, because the blocks on that side are shuffled twice.
        cell_pairs = candidates.select(
            least("side", "other").alias("a"), greatest("side", "other").alias("b")
        )
        is_same_cell = col("a") == col("b")
        first_other_block = when(is_same_cell, col("block")).otherwise(0)
        block_pairs = (
            cell_pairs.filter(~(is_same_cell & col("a.cell.connected")))
            .distinct()
            .withColumn("block", explode(sequence(lit(0), col("a.n_blocks") - 1)))
            .repartition("a", "b", "block")
            .withColumn(
                "other_block",
                explode(sequence(first_other_block, col("b.n_blocks") - 1)),
            )
            .select(
                col("a.cell").alias("cell"),
                "block",
                col("b.cell").alias("other_cell"),
                "other_block",
            )
        )
        forest = self._verify(assignments, block_pairs)
        self.workspace.release(cell_postings)
        return forest

    def _cut_into_blocks(self, cell_members: DataFrame) -> DataFrame:
        cell_members = self.workspace.store(cell_members)
        block_counts = cell_members.groupBy("cell").agg(
            ceil(F.sum("weight") / BLOCK_TOKENS).alias("n_blocks")
        )
        with_counts = cell_members.join(
            self.lookup(block_counts.filter(col("n_blocks") > 1)), "cell", "left"
        ).fillna({"n_blocks": 1})
        return self.workspace.supersede(
            cell_members,
            with_counts.withColumn("block", pmod(xxhash64("id"), "n_blocks")),
        )

    def _verify(self, assignments: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Verify each block pair and return a spanning forest of its links as ``src`` to ``dst`` edges."""
        min_percent = self.min_percent
        n_orders = self.n_orders

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                summaries = []
                for left_sets, right_sets in zip(*batch.columns):
                    right = SetBlock.of(right_sets.values)
                    left = (
                        SetBlock.of(left_sets.values) if left_sets.is_valid else right
                    )
                    summaries.append(
                        verify_and_summarize_links(left, right, min_percent, n_orders)
                    )
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*summaries))),
                    names=["src", "dst", "n_links"],
                )

        block_sets = collect_list(struct("id", "n_shingles", "copies", "shared")).alias(
            "sets"
        )
        blocks = self.workspace.store(
            self.sets.join(assignments, "id").groupBy("cell", "block").agg(block_sets)
        )
        is_same_block = (col("cell") == col("other_cell")) & (
            col("block") == col("other_block")
        )
        pairs_with_sets = (
            block_pairs.join(blocks.hint("merge"), ["cell", "block"])
            .withColumn("sets", when(~is_same_block, col("sets")))
            .join(
                blocks.toDF("other_cell", "other_block", "other_sets").hint("merge"),
                ["other_cell", "other_block"],
            )
            .select("sets", "other_sets")
        )
        return self.workspace.supersede(
            blocks,
            pairs_with_sets.mapInArrow(
                verify_batches, "src long, dst long, n_links long"
            ),
        )


def _build_cell_key(leader: Column, connected: bool) -> Column:
    return struct(leader.alias("leader"), lit(connected).alias("connected"))
