"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions only."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallymart.llm.columns import let, temp_column_name
from tallymart.runtime import broadcast_if_fits

# The multiplier and modulus of the published algorithm's generator, so that other systems route a key alike.
_MULTIPLIER = Decimal(2862933555777941757)
_MODULUS = Decimal(2**64)

# A key makes about ln(shards) jumps. Even with 2**31 shards, the chance of needing more than this is below 1e-50.
_MAX_JUMPS = 128

# Rows are numbered in about this many independent groups, however few the shards are.
_SLOT_GROUPS = 2**16


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard, from 0 to ``n_shards - 1``, of a 64-bit ``key``.

    With one more shard, a key either stays or moves to the new shard, and one in ``n_shards + 1`` moves.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def unsigned(number: Column) -> Column:
        return pmod(number, lit(_MODULUS)).cast("decimal(20,0)")

    def walker(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(at: Column, _: Column) -> Column:
        def land(state: Column) -> Column:
            draw = call_function("div", state, lit(2**33)) + 1
            return walker(
                state, at.target, floor((at.target + 1) * (lit(float(2**31)) / draw))
            )

        return when(
            at.target < n_shards, let(unsigned(at.state * lit(_MULTIPLIER) + 1), land)
        ).otherwise(at)

    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(jumps, walker(unsigned(key), lit(0), lit(0)), jump).shard.cast(
        "int"
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """The shard of a key of any type. Only its text counts, so widening an id column moves nothing."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    rows: DataFrame, n_shards: int, key: str = "doc_id", identity: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, decided by ``key`` and ``n_shards`` alone, and ``slot``, gapless from 0 within the shard.

    Slots follow a hash of ``key`` and the ``identity`` columns, so each shard is shuffled in a repeatable
    way. Where many rows share a key, name in ``identity`` what tells them apart; that also spreads their
    numbering over the cluster. No task ever sees a whole shard: each is cut into stripes of the hash, which
    are counted in one pass and numbered in a second.

    Null is a key like any other. Repeated rows share a shard and get neighbouring slots. An empty table
    stays empty, and columns named ``shard`` or ``slot`` are replaced.
    """
    shard, rank, stripe, first_slot = (temp_column_name() for _ in range(4))
    stripe_bits = max((_SLOT_GROUPS // max(n_shards, 1)).bit_length() - 1, 1)
    placed = rows.withColumns(
        {shard: shard_for_key(col(key), n_shards), rank: xxhash64(key, *identity)}
    )
    placed = placed.withColumn(stripe, shiftright(rank, 64 - stripe_bits))

    rows_so_far = F.sum("count").over(Window.partitionBy(shard).orderBy(stripe))
    stripes = placed.groupBy(shard, stripe).count()
    stripes = stripes.select(
        shard, stripe, (rows_so_far - col("count")).alias(first_slot)
    )
    stripes = broadcast_if_fits(stripes, n_shards << stripe_bits)

    slot = (
        col(first_slot)
        + row_number().over(Window.partitionBy(shard, stripe).orderBy(rank))
        - 1
    )
    numbered = placed.join(stripes, [shard, stripe]).withColumns(
        {"shard": col(shard), "slot": slot}
    )
    return numbered.drop(shard, rank, stripe, first_slot)


def find_rows_to_reshard(
    rows: DataFrame, n_shards: int, n_shards_after: int, key: str = "doc_id"
) -> DataFrame:
    """The rows whose shard changes with the number of shards, with their ``shard`` and ``new_shard``."""
    shards = {
        "shard": shard_for_key(col(key), n_shards),
        "new_shard": shard_for_key(col(key), n_shards_after),
    }
    return rows.withColumns(shards).filter(col("shard") != col("new_shard"))
