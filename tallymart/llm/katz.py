"""N-gram language model with Good-Turing discounting and backoff (Katz, 1987).

An observed n-gram's probability is its discounted count divided by its context count. The mass freed by
discounting is redistributed to unseen words in proportion to their lower-order probability; the backoff weight
normalizes each context's probabilities to sum to 1.

Training groups tokens by the preceding word (see ``stripes``) and computes counts and weights within each group.
Each model order is one table with a row per n-gram. N-grams of order 2 or higher are never collected to the driver.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
)

from tallymart.llm import stripes
from tallymart.llm.arrays import (
    ARROW_BATCH_CONF,
    find_sorted,
    hash_columns,
    sizes_to_offsets,
    run_indices,
    run_start_mask,
    sort_hashes,
)
from tallymart.llm.key_counts import (
    count_keys,
    key_columns,
    look_up,
    store_rows,
    lookup_values,
    cogroup_with_blocks,
)
from tallymart.llm.packed import (
    matrix,
    encode_varints,
    row_to_dict,
    materialize_by_part,
    decode_varints,
)
from tallymart.llm.stripes import (
    NGrams,
    Tokens,
    flat_map_rows,
    count_ngrams,
    lexsort_ids,
    materialize_groups,
)
from tallymart.llm.word_blocks import WordBlock, materialize_word_blocks
from tallymart.operators.frames import union_all
from tallymart.runtime import Workspace, session_settings

# Minimum counts for unigrams, bigrams and trigrams to be included in the model.
TRIGRAM_MIN_COUNTS = (1, 1, 1)

# Hash of the end-of-text token, which also serves as the context of a document's first word.
_END_TOKEN_HASH = 0

# Values stored per n-gram: its count, plus its pseudocount (``spare``) and backoff weight when used as a context.
# If discounting frees no mass from a context, it gets a pseudocount of 1 for unseen words.
_VALUE_COLUMNS = ("count", "spare", "log_backoff")
_COUNT, _SPARE, _BACKOFF = range(len(_VALUE_COLUMNS))

# Fixed-point scale for discounted counts, so that sums do not depend on summation order.
_COUNT_SCALE = 2**14
# Fixed-point scale for a document's token log probabilities, for the same reason.
_SCORE_SCALE = 2**36

# Per-context sums over n-grams: raw counts, discounted counts, and discounted counts of their lower-order suffixes.
_SUM_COLUMNS = ("count", "kept", "kept_below")

# Maximum number of word ids to broadcast, at 16 bytes each.
_BROADCAST_WORDS = 2**20

# Additive smoothing constant for the baseline unigram score.
_SMOOTHING_COUNT = 0.1


@dataclass(frozen=True)
class Discounts:
    """Corpus statistics and discount ratios. ``ratios[n - 1][c]`` discounts count ``c`` at order ``n``."""

    n_tokens: int
    n_types: int
    ratios: tuple[tuple[float, ...], ...]
    freed_by_words: float

    def apply(self, order: int, counts: np.ndarray) -> np.ndarray:
        return _discount_counts(self.ratios[order - 1], counts)

    @property
    def word_total(self) -> int:
        """Unigram denominator: the token count, plus a pseudocount if discounting frees no mass."""
        return self.n_tokens + (self.freed_by_words == 0)

    @property
    def unknown_word_probability(self) -> float:
        """Out-of-vocabulary probability: the freed unigram mass split evenly over ``n_types + 1`` unknown words."""
        return (self.freed_by_words or 1) / self.word_total / (self.n_types + 1)


@dataclass(frozen=True)
class KatzModel:
    """Model tables in the shared folder. ``vocabulary`` maps word hashes to ids; ``tables[n - 1]`` holds n-grams."""

    vocabulary: DataFrame
    tables: tuple[DataFrame, ...]
    discounts: Discounts

    def save(self, folder: str) -> None:
        """Write the model to a new ``folder`` so it outlives the shared folder. The summary is written last."""
        for index, table in enumerate((self.vocabulary, *self.tables)):
            table.write.parquet(f"{folder}/table{index}", compression="zstd")
        summary = lit(json.dumps(asdict(self.discounts)))
        self.vocabulary.sparkSession.range(1, numPartitions=1).select(
            summary
        ).write.text(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        discounts = Discounts(
            **json.loads(spark.read.text(f"{folder}/summary").first()[0])
        )
        vocabulary, *tables = (
            spark.read.parquet(f"{folder}/table{n}")
            for n in range(len(discounts.ratios) + 1)
        )
        return cls(vocabulary, tuple(tables), discounts)


def train_katz(
    docs: DataFrame,
    min_counts: Sequence[int] = TRIGRAM_MIN_COUNTS,
    max_discounted: int = 5,
    text_col: str = "text",
) -> KatzModel:
    """Train a Katz backoff model of order ``len(min_counts)`` on ``docs``.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as
    empty, and duplicate rows are counted each time. By default, every n-gram is kept with its discounted count.
    N-grams below their order's ``min_counts`` threshold are pruned, and all of their mass goes to backoff.
    Counts above ``max_discounted`` are not discounted. Empty input produces a model containing only the
    unknown word.
    """
    texts = docs.select(lit(0).alias("doc_id"), col(text_col).alias("text"))
    workspace = Workspace(docs.sparkSession)
    blocks, n_tokens = materialize_word_blocks(workspace, texts, "doc_id", "text")
    with session_settings(docs.sparkSession, ARROW_BATCH_CONF):
        corpus = _train(workspace, blocks, n_tokens, min_counts, max_discounted)
        tables = tuple(store_rows(workspace, table) for table in _tables(corpus))
    workspace.release(corpus.docs, *corpus.groups, *corpus.shared_sums)
    return KatzModel(corpus.vocabulary, tables, corpus.estimator.discounts)


def score_documents(
    docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the text, including its end token, and is always finite.
    ``unigram_score`` is the equivalent under a unigram baseline with add-0.1 smoothing. Null text is treated
    as empty and so has one token. Null and duplicate ids are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    workspace = Workspace(docs.sparkSession)
    blocks, _ = materialize_word_blocks(workspace, docs, id_col, text_col)
    return _score_blocks(
        workspace, _attach_word_ids(workspace, blocks, model.vocabulary), model
    )


def train_and_score(
    docs: DataFrame,
    learn_from: Column,
    min_counts: Sequence[int] = TRIGRAM_MIN_COUNTS,
    max_discounted: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where ``learn_from`` is true and score all rows, reading the text only once.

    Much cheaper than ``train_katz`` plus ``score_documents``: each token is scored in the group that counts its
    n-grams. The model's tables are views over those materialized groups; ``save`` and ``load`` it for repeated use.
    """
    workspace = Workspace(docs.sparkSession)
    blocks, n_tokens = materialize_word_blocks(
        workspace, docs, id_col, text_col, marked=learn_from
    )
    with session_settings(docs.sparkSession, ARROW_BATCH_CONF):
        corpus = _train(workspace, blocks, n_tokens, min_counts, max_discounted)
        token_scores = corpus.map_groups(
            corpus.estimator.scores, "doc long, score double"
        )
        # Force a sort-merge join: Spark estimates the totals' size from the source groups and might broadcast them.
        totals = (
            token_scores.groupBy("doc").agg(F.sum("score").alias("score")).hint("merge")
        )
        scores = workspace.store(corpus.docs.join(totals, "doc").drop("doc"))
    workspace.release(corpus.docs)
    return (
        KatzModel(corpus.vocabulary, _tables(corpus), corpus.estimator.discounts),
        scores,
    )


def good_turing_ratios(
    counts_of_counts: Mapping[int, int], max_discounted: int
) -> tuple[float, ...]:
    """Return Katz discount ratios indexed by count. The last ratio applies to all higher counts.

    ``counts_of_counts[c]`` is the number of n-grams seen ``c`` times. The total mass freed equals the mass of
    the singletons. Uses the highest cutoff that yields ratios in (0, 1]. If the corpus is too small or too
    repetitive for any cutoff, it is not discounted and its contexts fall back to pseudocounts.
    """
    n = [counts_of_counts.get(count, 0) for count in range(max_discounted + 2)]
    for k in range(max_discounted, 1, -1):
        if all(n[1 : k + 2]) and (correction := (k + 1) * n[k + 1] / n[1]) < 1:
            ratios = [
                ((c + 1) * n[c + 1] / (c * n[c]) - correction) / (1 - correction)
                for c in range(1, k + 1)
            ]
            if all(0 < ratio <= 1 for ratio in ratios):
                return (0.0, *ratios, 1.0)
    return (0.0, 1.0)


@dataclass(frozen=True)
class _WordCounts:
    """Run-length encoded word counts. Ids are in descending count order, so only each count's first id is stored.

    ``n_tokens`` is the token count of the whole corpus; ``n_marked`` is that of the training documents.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_marked: int
    n_types: int
    piece_tokens: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def is_cut(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose stripes may be split into multiple pieces."""
        unsplit_ids = self.first_ids[1:][self.n_pieces(self.first_ids[1:]) == 1]
        return ids < unsplit_ids.min(initial=self.n_types + 1)

    def n_pieces(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each word's stripe, assuming any non-training token may be unknown."""
        expected = np.append(
            self.n_tokens - self.n_marked,
            self.counts[1:] / max(self.n_marked, 1) * self.n_tokens,
        )
        pieces = expected.astype(np.int64) // self.piece_tokens + 1
        is_run_start = run_start_mask(pieces)
        return pieces[is_run_start][
            np.searchsorted(self.first_ids[is_run_start], ids, side="right") - 1
        ]


class _NGramLevel(NamedTuple):
    """A group's n-grams of one order, with their distinct ``contexts`` and per-context ``_SUM_COLUMNS``.

    For each n-gram, ``context`` indexes into ``contexts`` and ``shorter`` indexes its suffix in the next lower order.
    """

    ngrams: NGrams
    shorter: np.ndarray
    context: np.ndarray
    contexts: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class _Estimator:
    """Estimation and scoring for one token group. ``shared`` holds global sums for contexts that span groups."""

    words: _WordCounts
    min_counts: tuple[int, ...]
    discounts: Discounts

    def partial_sums(self, group: dict) -> pa.Table:
        """Return this group's partial sums for contexts ending in a word whose stripe was split."""
        tokens = Tokens.of(group)
        tokens = tokens.take(np.flatnonzero(self.words.is_cut(tokens.words[:, -2])))
        n_keys, tables = len(self.min_counts) - 1, []
        for order, level in enumerate(self._levels(tokens), 1):
            keys = _to_key_columns(
                np.pad(level.contexts, [(0, 0), (0, n_keys - order)])
            )
            labels = {
                "part": np.full(len(level.sums), group["part"]),
                "order": np.full(len(level.sums), order),
            }
            tables.append(
                pa.table({**labels, **keys, **dict(zip(_SUM_COLUMNS, level.sums.T))})
            )
        return pa.concat_tables(tables) if tables else pa.table({})

    def counts(self, group: dict, order: int) -> pa.Table:
        ngrams = count_ngrams(Tokens.of(group), order)
        table = pa.table({**_to_key_columns(ngrams.words), "count": ngrams.counts})
        return table.filter(ngrams.counts >= self.min_counts[order - 1])

    def weights(self, group: dict, shared: pa.Table, order: int) -> pa.Table:
        """Return the pseudocount and backoff weight of each context of length ``order``."""
        levels = self._levels(Tokens.of(group))[:order]
        values = self._weigh(levels, shared)[-1]
        weights = {
            "spare": values[:, _SPARE].astype(np.int32),
            "log_backoff": values[:, _BACKOFF],
        }
        return pa.table(_to_key_columns(levels[-1].contexts) | weights)

    def scores(self, group: dict, shared: pa.Table) -> pa.Table:
        """Return the log10 probability of each token, sorted by ``doc``."""
        tokens = Tokens.of(group)
        levels = self._levels(tokens)
        ngrams = levels[0].ngrams if levels else count_ngrams(tokens, 2)
        probabilities = _word_probabilities(
            self.words.of(ngrams.words[:, -1]), self.discounts
        )
        for order, (level, values) in enumerate(
            zip(levels, self._weigh(levels, shared)), 2
        ):
            ngrams = level.ngrams
            contexts = values.take(level.context, axis=0)
            probabilities = _backoff_probabilities(
                order,
                ngrams.counts,
                contexts,
                probabilities[level.shorter],
                self.discounts,
            )
        scores = np.round(np.log10(probabilities) * _SCORE_SCALE) / _SCORE_SCALE
        scores = np.repeat(scores, np.diff(ngrams.starts, append=len(tokens.doc)))
        doc_order = lexsort_ids([tokens.doc])
        return pa.table(
            {"doc": tokens.doc[doc_order].astype(np.int64), "score": scores[doc_order]}
        )

    def _levels(self, tokens: Tokens) -> list[_NGramLevel]:
        """Build one level per order, starting at 2. N-grams below their order's minimum count get count 0."""
        levels = []
        for order, min_count in enumerate(self.min_counts[1:], 2):
            ngrams = count_ngrams(tokens, order)
            if levels:
                suffixes = levels[-1].ngrams
                suffix_idx = run_indices(
                    np.diff(suffixes.starts, append=len(tokens.doc))
                )[ngrams.starts]
                suffix_counts = suffixes.counts[suffix_idx]
                contexts, context_idx = _unique_rows(ngrams.words[:, :-1])
            else:
                suffix_idx = np.arange(len(ngrams.starts))
                suffix_counts = self.words.of(ngrams.words[:, -1])
                is_first = run_start_mask(ngrams.words[:, 0])
                contexts, context_idx = (
                    ngrams.words[is_first, :1],
                    np.cumsum(is_first) - 1,
                )
            has_entry = ngrams.counts >= min_count
            counts = ngrams.counts * has_entry
            discounted = self.discounts.apply(order, counts), self.discounts.apply(
                order - 1, suffix_counts * has_entry
            )
            sums = np.array(
                [
                    np.bincount(context_idx, terms)
                    for terms in (ngrams.counts, *discounted)
                ],
                float,
            ).T
            levels.append(
                _NGramLevel(
                    ngrams._replace(counts=counts),
                    suffix_idx,
                    context_idx,
                    contexts,
                    sums,
                )
            )
        return levels

    def _weigh(
        self, levels: Sequence[_NGramLevel], shared: pa.Table
    ) -> list[np.ndarray]:
        """Compute the ``_VALUE_COLUMNS`` for each level's contexts.

        A context's backoff weight is the probability mass not assigned to its observed words, divided by the mass
        not assigned to those words in the lower-order context. Contexts unseen in training have weight 1.
        """
        level_values = []
        for i, level in enumerate(levels):
            sums = np.copy(level.sums)
            split_idx = np.flatnonzero(self.words.is_cut(level.contexts[:, -1]))
            sums[split_idx] = _lookup_ngram_values(
                level.contexts[split_idx], shared, _SUM_COLUMNS
            )
            count, discounted, lower_discounted = sums.T
            lower_total = np.full(len(sums), float(self.discounts.word_total))
            if i:
                lower_total[level.context] = _context_totals(level_values[-1])[
                    levels[i - 1].context[level.shorter]
                ]
            pseudocount = count == discounted
            lower_unseen_mass = 1 - lower_discounted / lower_total
            log_backoff = np.log(
                (count - discounted + pseudocount)
                / (count + pseudocount)
                / lower_unseen_mass
            )
            level_values.append(np.column_stack([count, pseudocount, log_backoff]))
        return level_values


@dataclass(frozen=True)
class _Corpus:
    """Materialized training state. ``docs`` indexes the documents; ``groups`` and ``shared_sums`` pair by position."""

    vocabulary: DataFrame
    docs: DataFrame
    groups: Sequence[DataFrame]
    shared_sums: Sequence[DataFrame]
    estimator: _Estimator

    def map_groups(
        self, func: Callable[[dict, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        def apply(group: pa.Table, shared: pa.Table) -> pa.Table:
            return func(row_to_dict(group), shared)

        return union_all(
            [
                cogroup_with_blocks(*tables, apply, schema)
                for tables in zip(self.shared_sums, self.groups)
            ]
        )


def _train(
    workspace: Workspace,
    blocks: DataFrame,
    n_tokens: int,
    min_counts: Sequence[int],
    max_discounted: int,
) -> _Corpus:
    """Group the tokens and estimate discounts from the training documents. Releases ``blocks``."""
    if not min_counts or min_counts[0] != 1 or sorted(min_counts) != list(min_counts):
        raise ValueError("min_counts must start at 1 and never fall")
    vocabulary = _build_vocabulary(workspace, blocks)
    blocks = _attach_word_ids(workspace, blocks, vocabulary)
    histogram = dict(vocabulary.groupBy(col("count").alias("times")).count().collect())
    counts = sorted(histogram, reverse=True)
    n_marked = sum(count * n for count, n in histogram.items())
    first_ids = sizes_to_offsets([1, *map(histogram.get, counts)])[:-1]
    n_types = sum(histogram.values())
    words = _WordCounts(
        first_ids,
        np.array([0, *counts]),
        n_tokens,
        n_marked,
        n_types,
        stripes.PIECE_TOKENS,
    )

    block_sizes = dict(sorted(blocks.select("part", size("doc_ids")).collect()))
    first_docs = dict(zip(block_sizes, accumulate(block_sizes.values(), initial=0)))
    schema = "doc long, doc_id long, n_tokens long, n_known long, unigram_score double"
    docs = workspace.store(
        flat_map_rows(
            blocks,
            partial(_build_doc_table, first_docs=first_docs, words=words),
            schema,
        )
    )
    get_tokens = partial(
        _extract_tokens, first_docs=first_docs, width=_width(min_counts)
    )
    max_id = max(n_types, sum(block_sizes.values()))
    groups = materialize_groups(
        workspace,
        blocks,
        get_tokens,
        words.n_pieces,
        _width(min_counts),
        n_tokens,
        max_id,
    )
    workspace.release(blocks)

    histograms = [
        histogram,
        *_compute_counts_of_counts(
            union_all(groups), len(min_counts), max_discounted + 1
        ),
    ]
    ratios = tuple(
        good_turing_ratios(histogram, max_discounted) for histogram in histograms
    )
    low_counts = np.arange(max_discounted + 1)
    freed_mass = sum(
        histograms[0].get(count, 0) * discount
        for count, discount in enumerate(
            low_counts - _discount_counts(ratios[0], low_counts)
        )
    )
    estimator = _Estimator(
        words,
        tuple(min_counts),
        Discounts(n_marked, words.n_types, ratios, float(freed_mass)),
    )
    return _Corpus(
        vocabulary,
        docs,
        groups,
        [_aggregate_shared_contexts(workspace, table, estimator) for table in groups],
        estimator,
    )


def _compute_counts_of_counts(
    groups: DataFrame, max_order: int, max_count: int
) -> list[dict[int, int]]:
    """Return a histogram of n-gram counts up to ``max_count`` for each order, starting at 2."""
    orders = range(2, max_order + 1)

    def build_histograms(group: dict) -> pa.Table:
        tokens, rows = Tokens.of(group), []
        for order in orders:
            histogram = np.bincount(
                count_ngrams(tokens, order).counts.clip(max=max_count + 1)
            )[1 : max_count + 1]
            rows += [
                {"order": order, "times": count, "n": n}
                for count, n in enumerate(histogram.tolist(), 1)
            ]
        return pa.Table.from_pylist(rows)

    totals = (
        flat_map_rows(groups, build_histograms, "order long, times long, n long")
        .groupBy("order", "times")
        .sum("n")
    )
    histogram_rows = totals.collect() if orders else []
    return [
        {count: n for row_order, count, n in histogram_rows if row_order == order}
        for order in orders
    ]


def _aggregate_shared_contexts(
    workspace: Workspace, groups: DataFrame, estimator: _Estimator
) -> DataFrame:
    """Compute global sums for contexts that span groups, with one row per context and group ``part``."""
    keys = ["order", *key_columns(len(estimator.min_counts) - 1)]
    schema = ", ".join(
        [
            *(f"{name} long" for name in ("part", *keys)),
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy(*keys[::-1])) for name in _SUM_COLUMNS
    }
    return store_rows(
        workspace,
        flat_map_rows(groups, estimator.partial_sums, schema).withColumns(totals),
    )


def _tables(corpus: _Corpus) -> tuple[DataFrame, ...]:
    """Build one table per order, containing its n-grams and their ``_VALUE_COLUMNS``."""
    estimator, tables = corpus.estimator, []
    for order in range(1, len(estimator.min_counts) + 1):
        keys = key_columns(order)
        schema = ", ".join(f"{name} long" for name in keys)
        if order == 1:
            table = corpus.vocabulary.select(col("id").alias("k0"), "count")
        else:
            table = flat_map_rows(
                union_all(corpus.groups),
                partial(estimator.counts, order=order),
                f"{schema}, count long",
            )
        if order == len(estimator.min_counts):
            tables.append(table.withColumns({"spare": lit(0), "log_backoff": lit(0.0)}))
        else:
            schema += ", spare int, log_backoff double"
            weights = corpus.map_groups(partial(estimator.weights, order=order), schema)
            tables.append(
                table.join(
                    weights.dropDuplicates(keys).hint("merge"), keys, "left"
                ).fillna(0)
            )
    return tuple(tables)


def _score_blocks(
    workspace: Workspace, blocks: DataFrame, model: KatzModel
) -> DataFrame:
    discounts = model.discounts
    # Look up one order at a time, highest first, so that only one join uses shuffle space at once.
    matches = []
    for order, table in reversed(list(enumerate(model.tables, 1))):
        rows = look_up(blocks, partial(_extract_ngrams, order=order), order, table)
        matches.append(store_rows(workspace, rows.withColumn("order", lit(order))))

    def score(block: pa.Table, rows: pa.Table) -> pa.Table:
        return _score_block(row_to_dict(block), rows, discounts)

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = workspace.store(
        cogroup_with_blocks(union_all(matches), blocks, score, schema)
    )
    workspace.release(blocks, *matches)
    return scores


def _discount_counts(ratios: Sequence[float], counts: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.int64)
    return (
        np.ceil(counts * np.multiply(ratios, _COUNT_SCALE).take(counts, mode="clip"))
        / _COUNT_SCALE
    )


def _width(min_counts: Sequence[int]) -> int:
    """Return the number of word ids per token: at least 2, since even unigram models group by the preceding word."""
    return max(len(min_counts), 2)


def _to_key_columns(words: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(key_columns(words.shape[1]), words.T.astype(np.int64)))


def _unique_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``keys`` and each input row's index into them."""
    hashes, order = sort_hashes(hash_columns(keys.T))
    is_first = run_start_mask(hashes)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[order[is_first]], inverse


def _word_hashes(row: dict) -> np.ndarray:
    """Return the hashes of a block's distinct words, followed by the end token's hash."""
    return matrix(
        np.append(
            np.frombuffer(row["word_hashes"], np.uint64), np.uint64(_END_TOKEN_HASH)
        )
    )


def _token_codes(block: WordBlock) -> np.ndarray:
    """Return the block's word codes with the end token's code (-1, the last entry) after each document."""
    return np.insert(block.codes, sizes_to_offsets(block.words_per_doc)[1:], -1)


def _sliding_windows(ids: np.ndarray, order: int) -> np.ndarray:
    """Return the window of ``order`` tokens ending at each token. Windows spanning two documents are in no table."""
    return sliding_window_view(np.append(np.full(order - 1, ids[-1]), ids), order)


def _extract_ngrams(row: dict, order: int) -> np.ndarray:
    """Return the n-grams needed to score a block, as word ids. Unigrams appear once per distinct word."""
    word_ids = decode_varints(row["word_ids"], 1)
    return (
        word_ids
        if order == 1
        else _sliding_windows(word_ids.ravel()[_token_codes(WordBlock.of(row))], order)
    )


def _extract_tokens(row: dict, first_docs: Mapping[int, int], width: int) -> Tokens:
    """Extract a block's tokens. The only context from outside a document is the preceding end token."""
    block = WordBlock.of(row)
    sizes = block.words_per_doc + 1
    words = _sliding_windows(
        decode_varints(row["word_ids"], 1).ravel().view(np.int64)[_token_codes(block)],
        width,
    ).copy("F")
    for position in range(width - 2):
        words[
            sizes_to_offsets(sizes)[:-1][sizes > position] + position,
            : width - 2 - position,
        ] = 0
    return Tokens(
        words,
        first_docs[row["part"]] + run_indices(sizes),
        np.repeat(block.marked, sizes),
    )


def _build_doc_table(
    row: dict, first_docs: Mapping[int, int], words: _WordCounts
) -> pa.Table:
    block = WordBlock.of(row)
    counts = words.of(decode_varints(row["word_ids"], 1).ravel().view(np.int64))
    doc_indices = first_docs[row["part"]] + np.arange(len(block.doc_ids))
    return pa.table(
        {
            "doc": doc_indices,
            **_unigram_scores(block, counts, words.n_marked, words.n_types),
        }
    )


def _training_word_hashes(row: dict) -> np.ndarray:
    """Return the hash of each token in a block's training documents."""
    block = WordBlock.of(row)
    return _word_hashes(row)[
        _token_codes(block)[np.repeat(block.marked, block.words_per_doc + 1)]
    ]


def _build_vocabulary(workspace: Workspace, blocks: DataFrame) -> DataFrame:
    """Return each training word's hash with its ``count`` and a consecutive ``id`` starting at 1.

    Frequent words get the smallest ids, which encode to fewer bytes.
    """
    # Most words have tied counts. Adding the hash as a fraction lets the first sort key break nearly all ties.
    ranked = count_keys(blocks, _training_word_hashes, 1).orderBy(
        col("k0") / 2.0**65 - col("count"), "k0"
    )
    ranked = ranked.withColumns(
        {"part": spark_partition_id(), "id": monotonically_increasing_id()}
    )
    ranked = store_rows(workspace, ranked)
    # Ids are consecutive within a partition, so one offset per partition is enough to close the gaps.
    partition_stats = ranked.groupBy("part").agg(
        F.count("*").alias("size"), F.max("id").alias("last")
    )
    offsets = partition_stats.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("last")).alias("shift"),
    )
    indexed = ranked.join(broadcast(offsets), "part").withColumn(
        "id", col("id") + col("shift")
    )
    vocabulary = store_rows(workspace, indexed.select("k0", "count", "id"))
    workspace.release(ranked)
    return vocabulary


def _attach_word_ids(
    workspace: Workspace, blocks: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Replace each block's word hashes with ``word_ids``, using 0 for unknown words. Releases ``blocks``.

    Frequent words appear in many blocks, so their ids are broadcast. The rest are looked up with a join.
    """
    is_frequent = (col("id") <= _BROADCAST_WORDS) & (col("count") > 1)
    frequent_vocab = (
        vocabulary.filter(is_frequent).select("k0", "id").toArrow().sort_by("k0")
    )
    broadcast_vocab = blocks.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_vocab.columns]
    )

    def lookup_frequent_ids(hashes: np.ndarray) -> np.ndarray:
        (known_hashes, known_ids), signed_hashes = (
            broadcast_vocab.value,
            hashes.ravel().view(np.int64),
        )
        order = np.argsort(signed_hashes)
        ids = np.zeros(len(signed_hashes), np.int64)
        is_known, positions = find_sorted(known_hashes, signed_hashes[order])
        ids[order[is_known]] = known_ids[positions]
        return ids

    def extract_rare_hashes(row: dict) -> np.ndarray:
        hashes = _word_hashes(row)
        return hashes[lookup_frequent_ids(hashes) == 0]

    def attach_ids(block: pa.Table, rows: pa.Table) -> pa.Table:
        hashes = _word_hashes(row_to_dict(block))
        ids = lookup_frequent_ids(hashes)
        ids[ids == 0] = lookup_values(hashes[ids == 0], rows, ["id"]).ravel()
        return block.drop_columns("word_hashes").append_column(
            "word_ids", pa.array([encode_varints(matrix(ids))])
        )

    rare_vocab = vocabulary.filter(~is_frequent)
    matches = store_rows(
        workspace,
        look_up(
            blocks.select("part", "word_hashes"), extract_rare_hashes, 1, rare_vocab
        ),
    )
    schema = blocks.withColumnRenamed("word_hashes", "word_ids").schema
    blocks_with_ids = materialize_by_part(
        workspace,
        cogroup_with_blocks(matches.drop("count"), blocks, attach_ids, schema),
    )
    workspace.release(blocks, matches)
    broadcast_vocab.destroy()
    return blocks_with_ids


def _unigram_scores(
    block: WordBlock, counts: np.ndarray, n_tokens: int, n_types: int
) -> dict:
    """Compute the per-document columns that depend only on the ``counts`` of a block's distinct words."""
    codes = _token_codes(block)
    starts = sizes_to_offsets(block.words_per_doc + 1)[:-1]
    probabilities = (counts + _SMOOTHING_COUNT) / (
        n_tokens + _SMOOTHING_COUNT * (n_types + 1)
    )
    per_word = {
        "n_known": (counts > 0).astype(np.int64),
        "unigram_score": np.log10(probabilities),
    }
    per_doc = {
        name: np.add.reduceat(values[codes], starts)
        for name, values in per_word.items()
    }
    return {"doc_id": block.doc_ids, "n_tokens": block.words_per_doc + 1, **per_doc}


def _score_block(row: dict, matches: pa.Table, discounts: Discounts) -> pa.Table:
    block = WordBlock.of(row)
    word_ids = decode_varints(row["word_ids"], 1)
    codes = _token_codes(block)
    unigram_values = _lookup_ngram_values(word_ids, matches)
    ids = word_ids.ravel()[codes]
    higher_orders = range(2, len(discounts.ratios) + 1)
    by_order = [
        unigram_values.take(codes, axis=0),
        *(
            _lookup_ngram_values(_sliding_windows(ids, order), matches)
            for order in higher_orders
        ),
    ]

    scores = np.add.reduceat(
        np.log10(_token_probabilities(by_order, discounts)),
        sizes_to_offsets(block.words_per_doc + 1)[:-1],
    )
    unigram_columns = _unigram_scores(
        block, unigram_values[:, _COUNT], discounts.n_tokens, discounts.n_types
    )
    return pa.table({**unigram_columns, "score": scores})


def _token_probabilities(
    by_order: Sequence[np.ndarray], discounts: Discounts
) -> np.ndarray:
    """Compute each token's probability. ``by_order[n - 1]`` holds the values of the n-gram ending at each token.

    A token's context is the lower-order n-gram ending at the previous token. The first token wraps around
    to the last, which is also an end token.
    """
    order = len(by_order)
    counts = by_order[-1][:, _COUNT]
    if order == 1:
        return _word_probabilities(counts, discounts)
    contexts = np.roll(by_order[-2], 1, axis=0)
    return _backoff_probabilities(
        order,
        counts,
        contexts,
        _token_probabilities(by_order[:-1], discounts),
        discounts,
    )


def _word_probabilities(counts: np.ndarray, discounts: Discounts) -> np.ndarray:
    return np.where(
        counts > 0,
        discounts.apply(1, counts) / discounts.word_total,
        discounts.unknown_word_probability,
    )


def _backoff_probabilities(
    order: int,
    counts: np.ndarray,
    contexts: np.ndarray,
    lower_order_probs: np.ndarray,
    discounts: Discounts,
) -> np.ndarray:
    """Compute n-gram probabilities from counts and context values, backing off to ``lower_order_probs`` if unseen."""
    probabilities = np.exp(contexts[:, _BACKOFF]) * lower_order_probs
    seen = np.flatnonzero(counts > 0)
    probabilities[seen] = (
        discounts.apply(order, counts[seen]) / _context_totals(contexts)[seen]
    )
    return probabilities


def _lookup_ngram_values(
    ngrams: np.ndarray, table: pa.Table, names: Sequence[str] = _VALUE_COLUMNS
) -> np.ndarray:
    return lookup_values(
        ngrams, table.filter(pc.equal(table["order"], ngrams.shape[1])), names
    )


def _context_totals(contexts: np.ndarray) -> np.ndarray:
    return contexts[:, _COUNT] + contexts[:, _SPARE]
