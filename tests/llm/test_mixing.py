"""Test mixing on synthetic domains with disjoint vocabularies, including documents that span two domains."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymart.llm.mixing import (
    draw_mixture,
    fit_rates,
    plan_mixture,
    train_domain_classifier,
)
from tests.builders import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_documents_df,
    random_words,
)

DOMAINS = ["news", "code", "law"]


def make_domain_text(rng, *domains):
    return " ".join(
        word for domain in domains for word in random_words(rng, 30, domain)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [(domain, make_domain_text(rng, domain)) for domain in DOMAINS * 100] + [
        (None, "news1"),
        ("poems", None),
    ]
    return train_domain_classifier(
        spark.createDataFrame(rows, "domain string, text string"), [*DOMAINS, "poems"]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    doc_domains = (
        [["news"]] * 1400 + [["code"]] * 300 + [["law"]] * 200 + [["news", "law"]] * 50
    )
    return make_documents_df(
        spark, [make_domain_text(rng, *domains) for domains in doc_domains]
    )


def expected_tokens(rows, weight_col="rate"):
    return [
        sum(row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in DOMAINS
    ]


def test_expected_and_sampled_token_counts_match_targets(classifier, corpus):
    plan_df = plan_mixture(
        corpus,
        classifier,
        {"news": 2, "code": 1, "law": 1, "poems": 5},
        token_share=0.8,
    )
    rows = sorted(plan_df.collect())
    targets = [0.8 * 60_000 * share for share in (0.5, 0.25, 0.25)]
    assert_no_python_udfs(classifier.memberships(corpus))
    assert_no_python_udfs(plan_df)
    assert expected_tokens(rows) == pytest.approx(targets, rel=1e-3)
    assert expected_tokens(rows, "n_copies") == pytest.approx(targets, rel=0.06)
    assert min(row.posteriors["news"] for row in rows[:1400]) > 0.99
    assert 0.3 < np.median([row.posteriors["law"] for row in rows[-50:]]) < 0.7
    expected_copies = (
        (row.doc_id, copy_no) for row in rows for copy_no in range(row.n_copies)
    )
    assert bag(draw_mixture(plan_df), "doc_id", "copy_no") == bag(expected_copies)


def test_sampling_rates_stay_within_bounds_for_infeasible_targets(spark):
    memberships_df = spark.createDataFrame(
        [(100, [1.0, 0.0]), (10, [0.0, 1.0])], "n_tokens long, posteriors array<double>"
    )
    assert bag(
        fit_rates(memberships_df.coalesce(1), [0, 1], max_rate=3), "n_tokens", "rate"
    ) == bag([(100, 0), (10, 3)])


def test_rates_match_least_squares_solution_for_soft_memberships(spark):
    posteriors = np.array([[0.9, 0.1], [0.2, 0.8]])
    token_counts = np.array([300, 100])
    memberships_df = spark.createDataFrame(
        zip(token_counts.tolist(), posteriors.tolist()), ["n_tokens", "posteriors"]
    )
    rates = [
        row.rate
        for row in sorted(
            fit_rates(memberships_df.coalesce(1), [1, 1]).collect(), reverse=True
        )
    ]
    assert rates == pytest.approx(
        np.linalg.solve(posteriors.T * token_counts, [200, 200]), rel=1e-3
    )


def test_handles_edge_case_texts_null_and_duplicate_ids_and_column_collisions(
    spark, classifier, nothing_fits_a_broadcast
):
    texts = [*EDGE_CASE_TEXTS, "law1 " * 100_000, "code1", "code1", "news1"]
    docs_df = make_documents_df(
        spark, texts, ids=[*range(11), 20, 20, None]
    ).withColumns({"rate": lit("old"), "id": lit(1)})
    rows = plan_mixture(docs_df, classifier, {}, token_share=2).collect()
    by_id = {row.doc_id: row for row in rows}
    assert bag((row.id, row.rate, row.n_copies) for row in rows) == {
        (1, 2.0, 2): len(texts)
    }
    assert (by_id[0].n_tokens, by_id[0].posteriors) == (
        0,
        dict.fromkeys(DOMAINS, pytest.approx(1 / 3)),
    )
    assert [by_id[doc_id].n_tokens for doc_id in (10, 20, None)] == [100_000, 2, 1]


def test_handles_empty_tables(spark, classifier, corpus):
    assert plan_mixture(corpus.limit(0), classifier, {"news": 1}).collect() == []
    empty_classifier = train_domain_classifier(
        corpus.limit(0).withColumn("domain", lit("news")), DOMAINS
    )
    assert bag(
        plan_mixture(corpus.limit(3), empty_classifier, {"news": 1}), "n_copies"
    ) == {(1,): 3}
