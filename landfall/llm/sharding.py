"""Sharding by jump consistent hashing.

A key walks a fixed chain of jumps to ever higher shard numbers, drawn from
hashes of the key and the step; its shard is the last stop below the number of
shards.  There is no ring or table to keep, and a shard added at the end takes
rows only into itself, because the chains do not depend on the number of shards.

Rows with the same key share a shard.  A null key is replaced by a hash of the
text, so that rows without a key do not gather in one shard.  Extra columns are
kept; those named like a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.text import carried

#: Jumps tried at once.  A chain is about ln(shards) long, so a second round is rare.
STRIDE = 24
RESULTS = ("shard", "slot", "grown_shard")
#: Rows of a shard that one task numbers, about.
ROWS_PER_GROUP = 50_000


def _jumps(state: Column, key: Column, first: int, steps: int, shards: int) -> Column:
    """``state`` after further jumps, standing still once the next stop is out of range."""

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        landed = F.floor((at["next"] + 1) / draw)
        return F.when(
            at["next"] < shards, F.struct(at["next"].alias("shard"), landed.cast("long").alias("next"))
        ).otherwise(at)

    return F.aggregate(F.sequence(F.lit(first), F.lit(first + steps - 1)), state, jump)


def jump(key: Column, shards: int) -> Column:
    """A struct of ``shard`` and ``next``, the first stop of the key at or beyond ``shards``.

    Only keys with ``next == shards`` move when one shard is appended.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = _jumps(start, key, 0, min(STRIDE, shards), shards)
    if shards > STRIDE:  # a chain has at most as many jumps as there are shards
        state = F.transform(
            F.array(state),
            lambda at: F.when(at["next"] >= shards, at).otherwise(
                _jumps(at, key, STRIDE, shards - STRIDE, shards)
            ),
        )[0]
    return state


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Rows are ordered
    within hash ranges of each shard, and each range starts after the rows of
    the earlier ones, so no task orders a whole shard.  ``grown_shard`` is the row's shard with one more shard appended.
    """
    groups = 8 + docs.count() // (shards * ROWS_PER_GROUP)
    stable = F.coalesce(F.col(key).cast("string"), F.xxhash64(text).cast("string"))
    placed = (
        docs.select(F.struct("*").alias("row"), F.xxhash64(stable, F.lit("slot"), text).alias("_order"), jump(stable, shards).alias("_at"))
        .withColumn("shard", F.col("_at.shard").cast("int"))
        .withColumn("grown_shard", F.when(F.col("_at.next") == shards, shards).otherwise(F.col("shard")).cast("int"))
        .withColumn("_group", F.pmod("_order", F.lit(groups)).cast("int"))
        .drop("_at")
    )
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_group")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("shard", "_group").orderBy("_order", F.col("row")[key].cast("string"))
    return (
        placed.withColumn("_rank", F.row_number().over(within))
        .join(offsets, ["shard", "_group"])
        .withColumn("slot", (F.col("_before") + F.col("_rank") - 1).cast("long"))
        .select(*carried(docs, RESULTS), *RESULTS)
    )
