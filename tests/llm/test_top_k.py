"""Test the pruned top-k inner product search against a brute-force reference."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymart.llm import top_k
from tallymart.llm.top_k import top_k_inner_products
from tests.builders import get_physical_plan


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force_top_k(queries, items, k, exclude_self):
    results = []
    for query_id, query in queries:
        candidates = [
            (item_id, item)
            for item_id, item in items
            if item_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, item)), item_id)
            for item_id, item in candidates
        )
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_matches_brute_force_with_ties_and_zero_large_and_ragged_vectors(spark):
    rng = np.random.default_rng(1)
    random_vectors = (
        (rng.normal(size=(900, 4)) * rng.lognormal(3, 1, size=(900, 1)))
        .astype(int)
        .tolist()
    )
    edge_cases = [[0] * 4, [], [5], [0, 0, 0, 0, 2**31 - 1], [1, 0, 0, 0, 2**31 - 3]]
    items = list(enumerate([*edge_cases, *random_vectors, *[[9] * 4] * 400]))
    queries = [*items[:5], *items[5::25]]
    result = top_k_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, items),
        5,
        exclude_self=True,
        block_rows=100,
    )
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    assert sorted(result.collect()) == brute_force_top_k(
        queries, items, 5, exclude_self=True
    )


def test_handles_invalid_rows_duplicates_fewer_than_k_items_and_empty_inputs(spark):
    valid = [(1, [1.0, 0.5]), (2, [-2.0, 0.25])]
    invalid = [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = make_vectors_df(spark, [*valid, *valid, *invalid], "double").withColumn(
        "score", lit("mine")
    )
    assert sorted(top_k_inner_products(df, df, 5).collect()) == brute_force_top_k(
        valid, valid, 5, exclude_self=False
    )
    assert top_k_inner_products(df, df.limit(0), 5).collect() == []
    assert top_k_inner_products(df.limit(0), df, 5).collect() == []


@pytest.mark.parametrize(
    "width, length_spread, sign",
    [(2, 0, 1), (3, 0.02, 1), (3, 2, 1), (32, 0, 1), (4, 1, -1)],
)
def test_pruning_strategies_are_exact_and_selected_by_threshold(
    width, length_spread, sign
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(5000, width))
    matrix *= (
        1000
        * rng.lognormal(0, length_spread, (5000, 1))
        / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    matrix = (matrix if sign > 0 else np.abs(matrix)).astype(np.int64)
    buffer = top_k._TopKBuffer(
        top_k._Vectors(np.arange(50), sign * matrix[:50]), 3, np.full(50, -np.inf)
    )
    with mock.patch.object(
        buffer, "_search_by_length", wraps=buffer._search_by_length
    ) as length_search_spy:
        buffer.search(top_k._Vectors(np.arange(5000), matrix))

    expected = np.argsort(-sign * matrix[:50] @ matrix.T, axis=1, kind="stable")[:, :3]
    assert (
        buffer.rows().sort_by("query_id")["item_id"].to_pylist()
        == expected.ravel().tolist()
    )
    n_products = sum(
        len(call.args[1]) * call.args[2] for call in length_search_spy.call_args_list
    )
    assert (n_products < 50 * 5000 / 3) == (width <= 3)
