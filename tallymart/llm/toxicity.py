"""Toxicity scoring with logistic regression, trained online using FTRL-Proximal (McMahan et al., 2013).

Features indicate the presence of hashed word n-grams and skip-grams. Per-coordinate learning rates let the
model learn rare toxic terms from few examples, and L1 regularization keeps most weights at exactly 0.
"""

import gc
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tallymart.llm.arrays import (
    ARROW_BATCH_CONF,
    SMALL_CHUNK_BYTES,
    hash_columns,
    hash_words,
    run_indices,
    release_unused_memory,
    run_start_mask,
    sorted_unique,
    split_words,
    iter_text_chunks,
)
from tallymart.llm.tokenizing import sanitize_utf8
from tallymart.runtime import broadcast_if_fits, session_settings

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"


class NGramSpec(NamedTuple):
    """An n-gram pattern: word ``offsets`` from the start position, and the feature ``value`` when present."""

    offsets: tuple[int, ...]
    value: float


@dataclass(frozen=True)
class HashedFeatures:
    """Hashes unigrams, bigrams and one-word skip-grams into ``2 ** bits`` features.

    Most word pairs occur only once, so they are downweighted to prevent overfitting.
    """

    grams: tuple[NGramSpec, ...] = (
        NGramSpec((0,), 1.0),
        NGramSpec((0, 1), 0.25),
        NGramSpec((0, 2), 0.25),
    )
    bits: int = 24

    def of(
        self, texts: pa.Array, among: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text indices, feature indices, values), optionally masked by ``among``.

        Case and punctuation around words are ignored. Values are scaled by the inverse fourth root of the
        text length, so that hash collisions do not accumulate in long texts.
        """
        words = split_words(texts)
        normalized_words = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), _EDGE_PUNCTUATION_PATTERN, ""
        )
        is_word = pc.binary_length(normalized_words).to_numpy()[words.codes] > 0
        word_hashes = hash_words(normalized_words)[words.codes[is_word]]
        word_to_text = run_indices(words.per_text)[is_word]
        scales = (
            150 / np.maximum(np.bincount(word_to_text, minlength=len(texts)), 40)
        ) ** 0.25

        feature_groups = []
        for spec_index, (offsets, value) in enumerate(self.grams):
            n_starts = max(len(word_hashes) - offsets[-1], 0)
            ngram_hashes = hash_columns(
                (word_hashes[offset : offset + n_starts] for offset in offsets),
                seed=spec_index,
            )
            indices = (ngram_hashes >> 64 - self.bits).view(np.int64)
            mask = word_to_text[:n_starts] == word_to_text[offsets[-1] :]
            if among is not None:
                mask &= among[indices]
            packed_keys = sorted_unique(
                word_to_text[:n_starts][mask] << self.bits | indices[mask]
            )
            text_indices = packed_keys >> self.bits
            indices = packed_keys & (1 << self.bits) - 1
            feature_groups.append(
                (
                    text_indices,
                    indices.astype(np.int32),
                    (value * scales).astype(np.float32)[text_indices],
                )
            )
        return tuple(map(np.concatenate, zip(*feature_groups)))


class Example(NamedTuple):
    """A sparse training example. ``values`` is run-length encoded with ``repeats``, which halves memory usage."""

    indices: np.ndarray
    values: np.ndarray
    is_toxic: bool
    repeats: np.ndarray | int = 1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. Small datasets get up to ``max_passes`` passes to reach ``min_updates``."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    min_updates: int = 40_000
    max_passes: int = 30

    def fit(
        self, examples: Sequence[Example], n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train and return the indices and values of the nonzero weights. Index ``n_features`` is the intercept."""
        n_passes = min(
            math.ceil(self.min_updates / max(len(examples), 1)), self.max_passes
        )
        candidate_mask = self._may_move(examples, n_features, n_passes)
        tracked_indices = np.append(np.flatnonzero(candidate_mask), n_features)
        linear_terms, squared_grad_sums = np.zeros(
            (2, len(tracked_indices)), np.float32
        )
        rng = np.random.default_rng(0)
        for _ in range(n_passes):
            for example in map(examples.__getitem__, rng.permutation(len(examples))):
                is_tracked = candidate_mask[example.indices]
                positions = np.searchsorted(
                    tracked_indices, np.append(example.indices[is_tracked], n_features)
                )
                values = np.append(
                    np.repeat(example.values, example.repeats)[is_tracked],
                    np.float32(1),
                )
                old_linear = linear_terms[positions]
                old_squared_sums = squared_grad_sums[positions]
                weights = self._weights(old_linear, old_squared_sums)
                gradient = (
                    _sigmoid((weights * values).sum()) - example.is_toxic
                ) * values
                new_squared_sums = old_squared_sums + gradient * gradient
                linear_terms[positions] = (
                    old_linear
                    + gradient
                    - (np.sqrt(new_squared_sums) - np.sqrt(old_squared_sums))
                    / self.alpha
                    * weights
                )
                squared_grad_sums[positions] = new_squared_sums
        nonzero = np.flatnonzero((linear_terms > self.l1) | (linear_terms < -self.l1))
        return tracked_indices[nonzero], self._weights(
            linear_terms[nonzero], squared_grad_sums[nonzero]
        )

    def _may_move(
        self, examples: Sequence[Example], n_features: int, n_passes: int
    ) -> np.ndarray:
        """Return a mask of weights that can become nonzero. Most cannot, so they need no state and affect no prediction.

        While a weight is 0, its linear term is a sum of gradients, each bounded by the feature value. It stays 0
        unless those values, summed over all passes, exceed ``l1``. Sums are quantized to one byte, rounding up.
        """
        if self.l1 <= 0:
            return np.ones(n_features, bool)
        sums = np.zeros(n_features, np.uint8)
        uint8_max = np.iinfo(np.uint8).max
        for example in examples:
            increments = np.repeat(
                np.ceil(np.abs(example.values) * (n_passes * uint8_max / self.l1)),
                example.repeats,
            )
            sums[example.indices] = np.minimum(
                sums[example.indices] + increments, uint8_max
            )
        return sums == uint8_max

    def _weights(
        self, linear_terms: np.ndarray, squared_grad_sums: np.ndarray
    ) -> np.ndarray:
        return (linear_terms.clip(-self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of nonzero weights keyed by feature index: typically a few hundred, at most ``2 ** bits``."""

    features: HashedFeatures
    weights: dict[int, float]
    intercept: float

    def score(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "toxicity"
    ) -> DataFrame:
        """Add each document's toxicity probability, from 0 to 1, computed over the full text.

        Null or empty texts are scored using only the intercept. Rows are scored independently without a shuffle,
        so duplicates get the same score and empty input gives empty output. An existing ``score_col`` is replaced.
        """
        features = self.features
        intercept = self.intercept
        weights_broadcast = docs.sparkSession.sparkContext.broadcast(
            sorted(self.weights.items())
        )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            active_indices, weights = np.array(weights_broadcast.value).reshape(-1, 2).T
            is_active = np.zeros(1 << features.bits, bool)
            is_active[active_indices.astype(np.int64)] = True
            for texts in (
                batch[chunk] for batch in batches for chunk in iter_text_chunks(batch)
            ):
                text_indices, indices, values = features.of(texts, among=is_active)
                weighted_sums = np.bincount(
                    text_indices,
                    weights[np.searchsorted(active_indices, indices)] * values,
                    len(texts),
                )
                yield pa.array(_sigmoid(intercept + weighted_sums))

        return docs.withColumn(score_col, toxicity(sanitize_utf8(text_col)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 20_000,
    max_example_features: int = 30_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` labeled 1 (toxic) or 0 in ``labels``.

    Online learning is sequential, so training runs in a single task on a bounded sample: the first
    ``max_examples`` labeled documents ordered by id hash, or fewer if their total feature count reaches
    ``max_example_features``. Documents are not truncated, and training is deterministic.

    Rows with a null id or label are skipped, null texts are treated as empty, and ids with conflicting labels
    are treated as toxic. With no training examples, every text scores 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    deduplicated_labels = labels.groupBy(col(id_col).alias("id")).agg(
        F.max(col(label_col).cast("int") > 0).alias("is_toxic")
    )
    sampled_labels = (
        deduplicated_labels.dropna()
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    sample = texts.join(broadcast_if_fits(sampled_labels, max_examples), "id")
    sample = sample.repartition(1).sortWithinPartitions(
        xxhash64("id"), xxhash64("text")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Training is memory-intensive, so first free any memory the worker still holds from earlier jobs.
        gc.collect()
        release_unused_memory()
        examples, n_loaded_features = [], 0
        for chunk in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"], SMALL_CHUNK_BYTES)
        ):
            if n_loaded_features < max_example_features:
                examples += (chunk_examples := _build_examples(chunk, features))
                n_loaded_features += sum(
                    len(example.indices) for example in chunk_examples
                )
        indices, weights = learner.fit(examples, 1 << features.bits)
        yield pa.record_batch({"index": indices, "weight": weights})

    with session_settings(docs.sparkSession, ARROW_BATCH_CONF):
        weights = dict(
            sample.mapInArrow(fit_partition, "index long, weight float").collect()
        )
    intercept = weights.pop(1 << features.bits, 0.0)
    return ToxicityModel(features, weights, intercept)


def _build_examples(batch: pa.RecordBatch, features: HashedFeatures) -> list[Example]:
    text_indices, indices, values = features.of(batch["text"])
    order = np.argsort(text_indices, kind="stable")
    split_points = np.searchsorted(text_indices[order], np.arange(1, len(batch)))
    examples = []
    for positions, is_toxic in zip(
        np.split(order, split_points), batch["is_toxic"].to_pylist()
    ):
        run_starts = np.flatnonzero(run_start_mask(values[positions]))
        examples.append(
            Example(
                indices[positions],
                values[positions[run_starts]],
                is_toxic,
                np.diff(run_starts, append=len(positions)),
            )
        )
    return examples


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
