"""Test the Katz backoff model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallymart.llm import arrays, katz, key_counts, packed, stripes
from tallymart.llm.katz import (
    good_turing_ratios,
    score_documents,
    train_and_score,
    train_katz,
)
from tallymart.llm.word_blocks import materialize_word_blocks
from tallymart.runtime import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowered_words,
    random_words,
)

END_TOKEN = " "


class ReferenceKatzModel:
    def __init__(self, texts, min_counts):
        self.order = len(min_counts)
        self.seen = defaultdict(dict)
        self.totals = Counter()
        for order, min_count in enumerate(min_counts, 1):
            counts = Counter(
                ngram[-order:]
                for text in texts
                for ngram in self.grams(text)
                if len(ngram) >= order
            )
            ratios = good_turing_ratios(Counter(counts.values()), 5)
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                if count >= min_count:
                    self.seen[ngram[:-1]][ngram[-1]] = (
                        count * ratios[min(count, len(ratios) - 1)]
                    )
        for context, discounted_counts in self.seen.items():
            self.totals[context] += (
                sum(discounted_counts.values()) == self.totals[context]
            )
        self.weight = cache(self._weight)

    def grams(self, text):
        tokens = [END_TOKEN, *lowered_words(text), END_TOKEN]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, context, word):
        if word in self.seen[context]:
            return self.seen[context][word] / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.seen[()]) + 1)
        )

    def _weight(self, context):
        backoff_mass = 1 - sum(
            self.probability(context, word) for word in self.seen[context]
        )
        return backoff_mass / (
            1
            - sum(
                self.probability(context[1:], word)
                for word in self.seen[context]
                if context
            )
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


@pytest.mark.parametrize(
    "min_counts, in_one_go", [((1, 1, 2), True), ((1, 1, 1, 1), False)]
)
def test_scores_match_reference_across_multiple_batches(
    spark, monkeypatch, min_counts, in_one_go
):
    monkeypatch.setattr(key_counts, "_BATCH_ROWS", 2000)
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(80))) for _ in range(300)]
    train_texts = [
        *texts[:250],
        *texts[:5],
        *EDGE_CASE_TEXTS[:7],
        " ".join(random_words(rng, 20_000)),
    ]
    all_texts = [*train_texts, *texts[250:], *EDGE_CASE_TEXTS]
    reference = ReferenceKatzModel(train_texts, min_counts)
    docs_df = make_documents_df(spark, all_texts).withColumns(
        {"part": lit("mine"), "score": lit("mine")}
    )
    if in_one_go:
        model, scores_df = train_and_score(
            docs_df, col("doc_id") < len(train_texts), min_counts
        )
    else:
        model = train_katz(docs_df.where(col("doc_id") < len(train_texts)), min_counts)
        scores_df = score_documents(docs_df, model)
    assert all(len(ratios) > 2 for ratios in model.discounts.ratios)

    rows = sorted(scores_df.collect())
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, all_texts)), rel=2e-4
    )
    counts = Counter(
        word for text in train_texts for word in [*lowered_words(text), END_TOKEN]
    )
    for row, text in zip(rows, all_texts, strict=True):
        token_freqs = [counts[word] for word in [*lowered_words(text), END_TOKEN]]
        unigram_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert (row.n_tokens, row.n_known, row.unigram_score) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
            pytest.approx(unigram_score),
        )


def test_singleton_trigrams_keep_discounted_counts_by_default(spark):
    rng = random.Random(1)
    train_texts = [" ".join(random_words(rng, 200)) for _ in range(150)]
    # The last text is a held-out duplicate of a text that occurs once in the training set.
    texts = [*train_texts, train_texts[0]]
    reference = ReferenceKatzModel(train_texts, (1, 1, 1))
    model, scores_df = train_and_score(
        make_documents_df(spark, texts), col("doc_id") < len(train_texts)
    )
    trigrams = {
        ngram
        for text in train_texts
        for ngram in reference.grams(text)
        if len(ngram) == 3
    }
    assert model.tables[2].count() == len(trigrams)
    assert 0 < model.discounts.ratios[2][1] < 1
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        list(map(reference.score, texts)), rel=2e-4
    )


def test_train_and_score_looks_up_only_unigrams(spark):
    with mock.patch.object(katz, "look_up", wraps=katz.look_up) as lookup_spy:
        _, scores_df = train_and_score(
            make_documents_df(spark, ["a b c", "a b d", None], ids=[1, 1, None]),
            lit(True),
        )
    assert Counter(row.doc_id for row in scores_df.collect()) == {1: 2, None: 1}
    assert [call.args[2] for call in lookup_spy.call_args_list] == [1]


@pytest.mark.parametrize("min_counts", [(1,), (1, 1, 2, 2)])
def test_splitting_frequent_word_stripes_preserves_scores(
    spark, monkeypatch, min_counts
):
    rng = random.Random(3)
    texts = [
        " the ".join(random_words(rng, rng.randrange(40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    docs_df = make_documents_df(spark, texts)
    train_filter = col("doc_id") < 150
    _, unsplit_scores_df = train_and_score(docs_df, train_filter, min_counts)
    monkeypatch.setattr(stripes, "PIECE_TOKENS", 50)
    monkeypatch.setattr(stripes, "GROUP_TOKENS", 400)
    monkeypatch.setattr(katz, "_BROADCAST_WORDS", 3)
    rows = sorted(train_and_score(docs_df, train_filter, min_counts)[1].collect())
    assert rows == sorted(unsplit_scores_df.collect())
    reference = ReferenceKatzModel(texts[:150], min_counts)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts)), rel=2e-4
    )


def test_model_stores_one_unpacked_row_per_ngram(spark):
    model = train_katz(
        make_documents_df(spark, ["a b", "a b", "a c"]).repartition(3), (1, 1)
    )
    assert all(
        data_type != "binary"
        for table in (model.vocabulary, *model.tables)
        for _, data_type in table.dtypes
    )
    counts = [sorted(row["count"] for row in table.collect()) for table in model.tables]
    assert counts == [[1, 2, 3, 3], [1, 1, 2, 2, 3]]


def test_stored_probabilities_sum_to_one_per_context(spark):
    rng = random.Random(2)
    model = train_katz(
        make_documents_df(
            spark, [" ".join(random_words(rng, 30)) for _ in range(100)] + ["x y z"] * 9
        )
    )
    arrow_tables = [table.toArrow() for table in model.tables]
    matrices = [
        packed.matrix(table.drop_columns("log_backoff").to_pandas().to_numpy())
        for table in arrow_tables
    ]
    # ID 0 represents every out-of-vocabulary word.
    next_words = np.append(
        matrices[0][:, 0], np.zeros(model.discounts.n_types + 1, np.uint64)
    )
    for context in [
        *matrices[1][::7, :2],
        *matrices[1][matrices[1][:, 2] > 5, :2],
        (0, 1),
        (0, 0),
    ]:
        tokens = packed.matrix(
            np.tile(context, (len(next_words), 1)), next_words
        ).ravel()
        ngrams = packed.matrix(np.roll(tokens, 2), np.roll(tokens, 1), tokens)
        values = [
            key_counts.lookup_values(ngrams[:, -order:], table, katz._VALUE_COLUMNS)
            for order, table in enumerate(arrow_tables, 1)
        ]
        assert katz._token_probabilities(values, model.discounts)[
            2::3
        ].sum() == pytest.approx(1, abs=1e-7)


def test_saved_model_of_repetitive_corpus_reserves_mass_for_unseen_ngrams(
    spark, tmp_path
):
    train_katz(make_documents_df(spark, ["a b"] * 20), (1, 1)).save(str(tmp_path))
    model = katz.KatzModel.load(spark, str(tmp_path))
    rows = score_documents(
        make_documents_df(spark, ["a b", "a b", "b a new"], ids=[1, 1, None]), model
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 3
    assert scores[1] == pytest.approx(3 * math.log10(20 / 21))
    assert scores[None] == pytest.approx(
        ReferenceKatzModel(["a b"] * 20, (1, 1)).score("b a new")
    )


def test_handles_empty_tables(spark):
    model = train_katz(make_documents_df(spark, []), (1, 1))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    assert score_documents(make_documents_df(spark, ["any text"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_total_discount_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 37}
    ratios = good_turing_ratios(counts_of_counts, 5)
    assert ratios[1] == pytest.approx((0.6 - 0.222) / (1 - 0.222))
    assert sum(
        count * n * (1 - ratios[count]) for count, n in counts_of_counts.items()
    ) == pytest.approx(counts_of_counts[1])
    assert len(good_turing_ratios(counts_of_counts | {5: 0}, 5)) == 5


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300))))
def test_varint_encoding_round_trips(rows):
    rows = np.array(rows, np.uint64).reshape(-1, 2)
    assert np.array_equal(packed.decode_varints(packed.encode_varints(rows), 2), rows)


def test_word_blocks_are_independent_of_row_order_within_partition(spark, monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 50)
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).coalesce(1)
    input_dfs = (
        docs_df,
        make_documents_df(
            spark, EDGE_CASE_TEXTS[::-1], ids=list(range(len(EDGE_CASE_TEXTS)))[::-1]
        ).coalesce(1),
    )
    first, second = (
        sorted(
            materialize_word_blocks(Workspace(spark), df, *docs_df.columns)[0].collect()
        )
        for df in input_dfs
    )
    assert len(first) > 1 and first == second
