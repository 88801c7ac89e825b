"""Join helpers for skewed keys and for sides of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import materialize

#: Rows of the many side that one salt of a hot key should receive.
DEFAULT_ROWS_PER_SALT = 100_000


def salted_expand(
    many: DataFrame, few: DataFrame, key: str, row_id: str, rows_per_salt: int = DEFAULT_ROWS_PER_SALT
) -> DataFrame:
    """Inner equi-join where ``many`` may hold a third of its rows on one key.

    ``few`` has a handful of rows per key (for example the members of one
    archive) and ``many`` has one row per ``row_id`` (for example requests,
    one url of which may be named by a large share of them).  Rows per key
    of ``many`` are counted first (a partial aggregate, so a hot key costs
    one row per task); a key gets ``ceil(rows / rows_per_salt)`` salts.  Its
    rows of ``many`` spread over those salts by a hash of ``row_id`` and its
    rows of ``few`` are copied to each.  Only keys with more than one salt are
    broadcast, fewer than ``rows / rows_per_salt``; no join moves the rows of a
    hot key to one task.  The result is the plain inner join.
    """
    counts = many.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_salt)
    hot = F.broadcast(counts.select(key, F.ceil(F.col("_rows") / F.lit(rows_per_salt)).cast("int").alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1))
    salted_many = many.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(row_id), salts).cast("int"))
    salted_few = few.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted_many.drop("_salts").join(salted_few.drop("_salts"), [key, "_salt"], "inner").drop("_salt")


def stored_side(df: DataFrame) -> DataFrame:
    """``df`` written once as a table, so that Spark knows its bytes when it plans a join.

    A side below Spark's broadcast threshold then spares the other side its
    shuffle; a larger one is shuffled, and skewed partitions are split.
    """
    return materialize(df, "join-side")
