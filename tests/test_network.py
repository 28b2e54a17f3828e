"""Tests for the graph algorithms on difficult topologies: long chains, hubs and planted communities."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest

from tallymart.network import communities, edges, flow
from tallymart.network.communities import find_communities
from tallymart.network.flow import compute_pagerank, reach_of_test_money
from tallymart.network.groups import find_account_components
from tallymart.queries import network
from tests.builders import (
    assert_matches_sql,
    parse_timestamp,
    bag,
    connect_duckdb,
    transaction,
    transactions,
)


def make_payments_from_edges(spark, edge_list):
    return transactions(
        spark,
        *(
            transaction(account_number_from=src, account_number_to=dst)
            for src, dst in edge_list
        ),
    )


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(1).sample(range(10, 100_000), 3000)
    components_df = find_account_components(
        make_payments_from_edges(spark, [*itertools.pairwise(chain), (5, 5), (7, 6)])
    )
    expected = [(account, min(chain), 3000) for account in chain] + [
        (5, 5, 1),
        (6, 6, 2),
        (7, 6, 2),
    ]
    assert bag(components_df) == bag(expected)


def test_pagerank_after_one_iteration(spark):
    scores = dict(
        compute_pagerank(
            make_payments_from_edges(spark, [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3)]),
            iterations=1,
        ).collect()
    )
    incoming_rank = {1: 0, 2: 2 / 9, 3: 1 / 9 + 1 / 3}
    assert scores == pytest.approx(
        {
            account: 0.05 + 0.85 * (share + 1 / 9)
            for account, share in incoming_rank.items()
        }
    )


def test_reachability_follows_only_time_respecting_paths(spark):
    def at_minute(minute):
        return parse_timestamp("2022-10-01") + timedelta(minutes=minute)

    transfers = [
        (0, 1, 5),
        (1, 2, 4),
        (1, 3, 5),
        (3, 4, 6),
        (-1, 4, 9),
        (4, 5, 7),
        (5, 1, 8),
    ]
    rows = (
        transaction(
            account_number_from=src,
            account_number_to=dst,
            transaction_dt=str(at_minute(t)),
        )
        for src, dst, t in transfers
    )
    assert bag(reach_of_test_money(transactions(spark, *rows))) == bag(
        [
            (1, at_minute(5), at_minute(5)),
            (3, at_minute(5), None),
            (4, at_minute(6), at_minute(9)),
            (5, at_minute(7), None),
        ]
    )


@pytest.mark.parametrize(
    "name", ["linked_account_groups", "account_flow_rank", "trace_test_money"]
)
def test_hub_sharding_preserves_results(
    spark, awkward_dir, nothing_fits_a_broadcast, monkeypatch, name
):
    monkeypatch.setattr(edges, "SHARD_EDGES", 3)
    assert_matches_sql(getattr(network, name)(spark, awkward_dir), name, awkward_dir)


def test_reachability_converges_in_few_steps_on_long_chain(spark):
    def make_payment(sender, receiver, minute):
        timestamp = parse_timestamp("2022-10-01") + timedelta(minutes=minute)
        return transaction(
            account_number_from=sender,
            account_number_to=receiver,
            transaction_dt=str(timestamp),
        )

    chain = [make_payment(account, account + 1, account // 2) for account in range(500)]
    early_payment = make_payment(500, 501, 0)
    isolated_cycle = [make_payment(900, 901, 1), make_payment(901, 900, 1)]
    with mock.patch.object(
        flow._TemporalReachability,
        "step",
        autospec=True,
        side_effect=flow._TemporalReachability.step,
    ) as step_spy:
        reached_df = reach_of_test_money(
            transactions(spark, *chain, early_payment, *isolated_cycle)
        )
    expected = ((row["account_number_to"], row["transaction_dt"]) for row in chain)
    assert bag(reached_df, "account_number", "reached_at") == bag(expected)
    assert step_spy.call_count <= 12


def test_detects_planted_communities_including_hubs(spark, nothing_fits_a_broadcast):
    cliques = [range(100 * i, 100 * i + 8) for i in range(1, 7)]
    clique_edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    bridge_edges = [(left[0], right[1]) for left, right in itertools.pairwise(cliques)]
    # These customers are connected only through their two shared merchants.
    hub_community = [8, 9, *range(1000, 1040)]
    merchant_edges = list(itertools.product(hub_community[2:], hub_community[:2]))
    communities_df = find_communities(
        make_payments_from_edges(
            spark,
            [*clique_edges * 2, *bridge_edges, *merchant_edges, (107, 9), (60, 60)],
        )
    )
    expected = [
        (account, members[0], len(members))
        for members in (*cliques, hub_community, [60])
        for account in members
    ]
    assert bag(communities_df.drop("internal_share")) == bag(expected)
    shares = dict(communities_df.select("account_number", "internal_share").collect())
    assert (shares[107], shares[1000], shares[60]) == (pytest.approx(14 / 15), 1, None)


def make_random_edges_df(spark):
    rng = random.Random(4)
    edge_weights = Counter(tuple(sorted(rng.sample(range(40), 2))) for _ in range(70))
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "src long, dst long, weight long",
    )


def test_modularity_gain_uses_only_edges_of_moved_nodes(spark):
    edges_df = make_random_edges_df(spark)
    original_settle = communities._LouvainLevel.settle
    original_leaving = edges.Edges.leaving
    gains, fractions_read = [], []

    def record_gain(level, nodes):
        labels, gain = original_settle(level, nodes)
        gains.append(gain)
        return labels, gain

    def record_fraction_read(cached_edges, accounts, n_accounts):
        if "volume" not in accounts.columns:
            fractions_read.append(accounts.count() / n_accounts)
        return original_leaving(cached_edges, accounts, n_accounts)

    with mock.patch.object(communities._LouvainLevel, "settle", record_gain):
        with mock.patch.object(edges.Edges, "leaving", record_fraction_read):
            labels = dict(communities.louvain(edges_df).collect())

    def compute_modularity(get_label):
        label_pairs = [
            (get_label(src), get_label(dst))
            for src, dst, weight in edges_df.collect()
            for _ in range(weight)
        ]
        null_model_fraction = sum(
            (degree / 2 / len(label_pairs)) ** 2
            for degree in Counter(itertools.chain(*label_pairs)).values()
        )
        return (
            sum(a == b for a, b in label_pairs) / len(label_pairs) - null_model_fraction
        )

    assert sum(gains) == pytest.approx(
        compute_modularity(labels.get) - compute_modularity(int), abs=1e-7
    )
    assert max(fractions_read) < 1


def test_hub_degree_threshold_does_not_affect_communities(spark, monkeypatch):
    expected = bag(communities.louvain(make_random_edges_df(spark)))
    monkeypatch.setattr(communities, "HUB_DEGREE", 3)
    assert bag(communities.louvain(make_random_edges_df(spark))) == expected


def test_sample_communities_have_high_modularity(spark, large_sample_dir):
    communities_df = network.account_communities(spark, large_sample_dir)
    labels = dict(communities_df.select("account_number", "community_id").collect())
    edge_list = (
        connect_duckdb(large_sample_dir)
        .sql(
            """SELECT account_number_from AS a, account_number_to AS b FROM staging_transactions
           WHERE status = 'done' AND a > 0 AND b > 0"""
        )
        .fetchall()
    )
    assert set(labels) == set(itertools.chain(*edge_list))
    label_pairs = [(labels[src], labels[dst]) for src, dst in edge_list if src != dst]
    internal_fraction = sum(a == b for a, b in label_pairs) / len(label_pairs)
    null_model_fraction = sum(
        (degree / 2 / len(label_pairs)) ** 2
        for degree in Counter(itertools.chain(*label_pairs)).values()
    )
    assert internal_fraction - null_model_fraction >= 0.52
