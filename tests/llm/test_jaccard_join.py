"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymart.llm import jaccard_join, key_counts
from tallymart.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tallymart.llm.prefix_filters import (
    SetBlock,
    find_candidate_pairs,
    index_prefix_length,
    probe_prefix_length,
)
from tests.builders import bag, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowered_words,
    random_words,
)


def brute_force_jaccard_join(texts, width, threshold_percent):
    """Return the ID, shingle count, connected component and link count of each text."""
    shingles = [
        (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )
        for words in map(lowered_words, texts)
    ]
    component_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(itertools.count(), map(len, shingles), component_ids, n_links))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), "edit"
        )
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_docs = [random_words(rng, length) for length in (3, 12, 40, 90, 90, 200)]
    near_duplicates = [
        apply_random_edits(rng, base_doc, rng.randrange(4))
        for base_doc in base_docs
        for _ in range(12)
    ]
    edit_chain = itertools.accumulate(
        range(30),
        lambda words, _: apply_random_edits(rng, words, 1),
        initial=random_words(rng, 100),
    )
    shared_prefix = random_words(rng, 80)
    long_doc = random_words(rng, 30_000)
    prefixed_docs = [
        shared_prefix + random_words(rng, rng.randrange(20)) for _ in range(40)
    ]
    generated = [
        " ".join(words)
        for words in (
            *near_duplicates,
            *edit_chain,
            *prefixed_docs,
            long_doc,
            apply_random_edits(rng, long_doc, 300),
        )
    ]
    all_texts = [
        *generated,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generated[20].upper(),
        "a a a a a a a",
        "a a a a a",
        "a a",
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize("width, percent, count_links", [(4, 85, True), (5, 80, False)])
def test_matches_brute_force_when_groups_span_multiple_blocks(
    spark, texts, monkeypatch, width, percent, count_links
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 1024)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), width, percent, count_links=count_links
    )
    assert sorted(groups_df.collect()) == [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(texts, width, percent)
    ]


def test_verification_cost_is_linear_for_connected_near_duplicates(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    base_doc = random_words(random.Random(2), 300)
    tile_counts = []
    original_verify = jaccard_join._SimilaritySearch._verify

    def verify_spy(search, members, tiles):
        tile_counts.append(tiles.count())
        return original_verify(search, members, tiles)

    monkeypatch.setattr(jaccard_join._SimilaritySearch, "_verify", verify_spy)
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 6000)
    docs_df = make_documents_df(
        spark, [" ".join([*base_doc, f"copy{i}"]) for i in range(1000)]
    )
    assert bag(find_near_duplicate_groups(docs_df), "component_id") == {(0,): 1000}
    assert sum(tile_counts) <= 2 * 50


def test_dedup_uses_inclusive_threshold_and_preserves_edge_case_ids_and_columns(spark):
    words = [f"w{i}" for i in range(24)]
    texts = [" ".join(words[:count]) for count in (24, 20, 16, 24, 24, 20)]
    docs_df = make_documents_df(spark, texts, ids=[5, 7, 9, None, 5, 7])
    docs_df = docs_df.withColumns({"component_id": lit("mine"), "fingerprint": lit(1)})
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df, "doc_id", "component_id") == bag(
        [(5, "mine"), (5, "mine"), (9, "mine"), (None, "mine")]
    )


def test_shingles_are_buffered_only_after_shuffle_sized_to_corpus(spark, monkeypatch):
    plans = []

    def store_rows_spy(workspace, df):
        plans.append(get_physical_plan(df))
        return key_counts.store_rows(workspace, df)

    monkeypatch.setattr(jaccard_join, "store_rows", store_rows_spy)
    monkeypatch.setattr(key_counts, "KEYS_PER_TASK", 100)
    text = " ".join(f"w{i}" for i in range(250))
    docs_df = make_documents_df(
        spark, [text, text, text, text, None, ""], ids=[1, 2, 2, None, 3, 4]
    )
    expected = [
        (1, 246, 1),
        (2, 246, 1),
        (2, 246, 1),
        (None, 246, None),
        (3, 0, 3),
        (4, 0, 4),
    ]
    assert bag(find_near_duplicate_groups(docs_df)) == bag(expected)

    count_plan, lookup_plan = plans
    assert "Aggregate" not in count_plan.partition("Exchange")[2]
    assert "Sort" not in lookup_plan and re.search(
        "ShuffledHashJoin .* BuildRight", lookup_plan
    )
    assert [
        re.findall(r"hashpartitioning\(k0#\w+, (\d+)\)", plan) for plan in plans
    ] == [["11"], ["6", "6"]]


def test_handles_empty_tables(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_prefix_lengths_match_required_overlap():
    for size, percent in itertools.product(range(1, 200), (1, 50, 80, 85, 100)):
        assert probe_prefix_length(size, percent) == size + (-size * percent // 100) + 1
        assert (
            index_prefix_length(size, percent)
            == size + (-size * 2 * percent // (100 + percent)) + 1
        )


def test_extra_token_orderings_prune_candidates_without_false_negatives():
    rng = random.Random(3)
    # All sets start with the same token in the first ordering, but only samples of the same base set can be similar.
    base_sets = [rng.sample(range(1, 500), 21) for _ in range(50)]
    sets = [[0, *sorted(rng.sample(base_set, 19))] for base_set in base_sets * 3]
    ones = np.ones(len(sets), np.int64)
    block = SetBlock(np.arange(len(sets)), 20 * ones, ones, 20 * ones, np.ravel(sets))
    one_order_mask, five_order_mask = (
        find_candidate_pairs(block, block, 81, n_orders) for n_orders in (1, 5)
    )
    similar_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if len({*sets[a]} & {*sets[b]}) >= 18
    ]
    assert similar_pairs and all(five_order_mask[pair] for pair in similar_pairs)
    assert one_order_mask.sum() == 150 * 149 / 2 and five_order_mask.sum() < 2 * len(
        similar_pairs
    )
