"""Test the toxicity model on synthetic texts that use nonsense words in place of insults."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymart.llm.toxicity import Example, FtrlConfig, train_toxicity
from tests.builders import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_words


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


def make_text_with_phrases(rng, *phrases):
    words = random_words(rng, 20)
    return " ".join(
        f"{phrase} {' '.join(words[6 * i : 6 * i + 6])}"
        for i, phrase in enumerate(phrases)
    )


@pytest.fixture(scope="module")
def examples():
    """Return labeled texts where one word is toxic alone and two others only as an ordered bigram or skip-gram."""
    rng = random.Random(1)
    factories = [
        lambda: (make_text_with_phrases(rng, "so", "Grobnik!"), 1),
        lambda: (make_text_with_phrases(rng, "so", "you turnip"), 1),
        lambda: (make_text_with_phrases(rng, "so", f"you x{rng.random()} turnip"), 1),
        lambda: (make_text_with_phrases(rng, "turnip", "you"), 0),
        lambda: (make_text_with_phrases(rng, "you", "turnip"), 0),
        lambda: (make_text_with_phrases(rng, "so", "turnip you"), 0),
    ]
    return [factories[i % 6]() for i in range(900)]


@pytest.fixture(scope="module")
def model(spark, examples):
    texts, targets = zip(*examples)
    return train_toxicity(
        make_documents_df(spark, list(texts)),
        labels(spark, enumerate(targets[:600])),
        max_examples=500,
    )


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(
    spark, examples, model
):
    rows = sorted(
        model.score(
            make_documents_df(spark, [text for text, _ in examples[600:]])
        ).collect()
    )
    assert (
        sum(
            (row.toxicity >= 0.7) == target
            for row, (_, target) in zip(rows, examples[600:])
        )
        >= 295
    )
    assert len(model.weights) < 200


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark, model):
    filler = "harmless " * 200_000
    docs = make_documents_df(
        spark, [filler, filler + "GROBNIK", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    ).withColumn("toxicity", lit("old"))
    clean_score, toxic_score, *edge_scores = (
        row.toxicity for row in sorted(model.score(docs).collect())
    )
    assert toxic_score > clean_score
    assert edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[
        len(EDGE_CASE_TEXTS) :
    ] and all(0 <= score <= 1 for score in edge_scores)
    assert edge_scores[:3] == [pytest.approx(1 / (1 + math.exp(-model.intercept)))] * 3
    assert model.score(docs.limit(0)).collect() == []


def test_training_is_unaffected_by_partitioning_and_invalid_labels(
    spark, examples, model
):
    texts, targets = zip(*examples)
    label_rows = [*enumerate(targets[:600]), (0, 0), (700, None), (None, 1), (5000, 1)]
    retrained = train_toxicity(
        make_documents_df(spark, list(texts)).repartition(5),
        labels(spark, label_rows),
        max_examples=500,
    )
    assert retrained == model


def test_training_without_labels_gives_neutral_score(spark):
    docs = make_documents_df(spark, ["any text"])
    assert bag(train_toxicity(docs, labels(spark, [])).score(docs), "toxicity") == {
        (0.5,): 1
    }


def test_single_update_matches_published_ftrl_formula():
    example = Example(np.array([0, 1]), np.array([2.0, 0.1], np.float32), is_toxic=True)
    indices, weights = FtrlConfig(alpha=0.5, beta=1, l1=0.2, l2=3, min_updates=1).fit(
        [example], n_features=2
    )
    assert indices.tolist() == [0, 2]
    assert weights.tolist() == pytest.approx(
        [(1 - 0.2) / ((1 + 1) / 0.5 + 3), (0.5 - 0.2) / ((1 + 0.5) / 0.5 + 3)]
    )


@pytest.mark.parametrize("l1", [0.0, 0.4, 2.0])
def test_feature_pruning_does_not_change_weights(monkeypatch, l1):
    rng, n_features = np.random.default_rng(0), 5000
    index_sets = [np.unique(rng.zipf(1.3, 30) % n_features) for _ in range(300)]
    rows = [
        Example(active, rng.uniform(0, 1, len(active)).astype(np.float32), 9 in active)
        for active in index_sets
    ]
    learner = FtrlConfig(l1=l1, min_updates=600)
    indices, weights = learner.fit(rows, n_features)

    monkeypatch.setattr(FtrlConfig, "_may_move", lambda *_: np.ones(n_features, bool))
    unpruned_indices, unpruned_weights = learner.fit(rows, n_features)
    assert 9 in indices and indices.tolist() == unpruned_indices.tolist()
    assert weights == pytest.approx(unpruned_weights, abs=1e-3)
