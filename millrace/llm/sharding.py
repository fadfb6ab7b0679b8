"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

Each key seeds an increasing pseudorandom sequence of shards that it would jump to as shards are added. The key is
assigned to the last one below the shard count. No lookup table is needed, and adding a shard takes an equal share
from each existing shard without moving any other rows.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import named
from millrace.llm.frames import unique_column_name
from millrace.session import materialize

# The algorithm's 64-bit linear congruential generator. Uses decimals because the product would overflow a bigint.
MULTIPLIER = Decimal(2862933555777941757)
MODULUS = Decimal(2**64)
STATE = "decimal(20, 0)"
# A key jumps about ln(num_shards) times. The chance that any of the 2 ** 64 keys reaches this limit is below 1e-30.
MAX_JUMPS = 128
# monotonically_increasing_id() numbers the rows of partition p starting at p * 2 ** 33.
ROW_NUMBER_BITS = 33


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer key, interpreted as unsigned, to a shard from 0 to `num_shards` - 1."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def make_accumulator(state: Column, shard: Column, next_shard: Column) -> Column:
        return struct(
            state.alias("state"),
            shard.cast("bigint").alias("shard"),
            next_shard.cast("bigint").alias("next"),
        )

    def jump(acc: Column, _: Column) -> Column:
        state = ((acc["state"] * MULTIPLIER + 1) % MODULUS).cast(STATE)
        next_shard = (acc["next"] + 1) * (
            2.0**31 / (call_function("div", state, lit(2**33)) + 1)
        )
        return when(
            acc["next"] < num_shards, make_accumulator(state, acc["next"], next_shard)
        ).otherwise(acc)

    initial = make_accumulator(
        pmod(key.cast(STATE), lit(MODULUS)).cast(STATE), lit(0), lit(0)
    )
    return aggregate(array_repeat(lit(0), min(num_shards, MAX_JUMPS)), initial, jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening the type moves no rows."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", then_by: tuple[str, ...] = ()
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index in the shard ordered by `key` and `then_by`.

    To avoid sorting a whole shard in one task, rows are range-partitioned, numbered within each partition and
    offset by the row counts of earlier partitions. Rows with the same key, including null, share a shard, and ties
    get consecutive slots in arbitrary order. Existing `shard` and `slot` columns are replaced; all others are kept.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("number", "cut", "shift")
    )
    # Materialize because range partitioning samples its input first. The row ids let it split even identical rows.
    sharded = materialize(
        df.withColumns(
            {
                "shard": shard_for_key(named(key), num_shards),
                id_col: monotonically_increasing_id(),
            }
        )
    )
    sort_cols = [named(name) for name in ("shard", key, *then_by, id_col)]
    ranked = sharded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranked = materialize(ranked.withColumn(id_col, monotonically_increasing_id()))
    ranked = ranked.withColumn(partition_col, shiftright(id_col, ROW_NUMBER_BITS))

    # Small enough to broadcast: there are fewer groups than shards plus shuffle partitions.
    partition_stats = ranked.groupBy("shard", partition_col).agg(
        count("*").alias("rows"), F.max(id_col).alias("last")
    )
    last_slot = (
        F.sum("rows").over(Window.partitionBy("shard").orderBy(partition_col)) - 1
    )
    offsets = partition_stats.select(
        "shard", partition_col, (last_slot - col("last")).alias(offset_col)
    )
    passthrough_cols = [named(name) for name in df.drop("shard", "slot").columns]
    slot = (col(id_col) + col(offset_col)).alias("slot")
    return ranked.join(broadcast(offsets), ["shard", partition_col]).select(
        *passthrough_cols, "shard", slot
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with their `shard` and `new_shard`."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(named(key), num_shards),
            "new_shard": shard_for_key(named(key), new_num_shards),
        }
    )
    return sharded.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, location: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet files partitioned by shard to a new location. Large shards are written by multiple tasks."""
    sharded = df.withColumn("shard", shard_for_key(named(key), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
