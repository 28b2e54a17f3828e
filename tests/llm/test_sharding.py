"""Test jump consistent hashing against the published algorithm, and check shard and slot invariants."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallymart.llm.sharding import assign_shards, jump_hash, find_rows_to_reshard
from tests.builders import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_no_python_udfs, make_documents_df


def reference_jump_hash(key, n_buckets):
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert bag((row.shard, row.slot) for row in rows) == bag(
        (shard, slot) for shard, n in sizes.items() for slot in range(n)
    )


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    bucket_counts = (1, 2, 24, 1024, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        256,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    hashed_df = make_documents_df(spark, [""] * len(keys), keys).select(
        "doc_id", *(jump_hash(col("doc_id"), n) for n in bucket_counts)
    )
    assert bag(hashed_df) == bag(
        (key, *(reference_jump_hash(key, n) for n in bucket_counts)) for key in keys
    )


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moved_counts = bag(
        find_rows_to_reshard(spark.range(20_000), 24, 25, key="id"), "new_shard"
    )
    assert moved_counts == {(24,): pytest.approx(20_000 / 25, rel=0.15)}


def test_shard_assignment_is_balanced_and_deterministic_with_contiguous_slots(spark):
    sharded_df = assign_shards(spark.range(20_000), 24, key="id")
    rows = sharded_df.collect()
    assert_no_python_udfs(sharded_df)
    assert_contiguous_slots(rows)
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(24), pytest.approx(20_000 / 24, rel=0.15)
    )
    assert bag(assign_shards(spark.range(20_000).repartition(5), 24, key="id")) == bag(
        rows
    )


def test_handles_null_and_hot_keys_duplicate_rows_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000] * 3
    docs_df = make_documents_df(spark, texts, ids=[None, 7, 7] * 11).withColumns(
        {"shard": lit("old"), "count": lit("mine")}
    )
    rows = assign_shards(docs_df, 5, identity=["text"]).collect()
    assert_contiguous_slots(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == 2
    assert bag((row.text, row["count"]) for row in rows) == bag(
        (text, "mine") for text in texts
    )
    assert assign_shards(docs_df.limit(0), 5).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)
