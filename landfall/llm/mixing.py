"""Mixing sources to target weights by systematic sampling.

Each source gets a target in words.  Its documents are laid out in order of
size, each as long as its expected number of copies, and the mix takes one copy
for every integer boundary crossed, from one random offset.  A document is thus
taken its expected number of times, rounded up or down, and because neighbours
are of like size the words taken come near the target.

A prefix sum over a source would order all its documents in one task.  Instead
the documents are ranked within size classes and hash ranges, and each such
group starts where the counts of the earlier ones end.

Edge cases: a null or empty text has size 0 and adds no words; a null source is
a source of its own, ordered last; equal rows are separate documents; a source
without words has target 0; an empty table gives an empty result.  Columns of
the input named ``size``, ``source_size``, ``target`` or ``copies`` are replaced, all
others kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.text import carried, word_count
from landfall.session import materialize

RESULTS = ("size", "source_size", "target", "copies")
#: Relative width of a size class: each doubling of the size is split in eight.
CLASSES_PER_DOUBLING = 8
#: A size class of one source is split in so many hash ranges that none gets more rows.
ROWS_PER_GROUP = 50_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float = 1.5, most_copies: float = 2.0
) -> DataFrame:
    """Targets for a table of ``source`` and ``source_size``.

    The sources, by code point with null last, take ``weights`` in turn and
    share ``share`` times all words by them.  No target exceeds ``most_copies``
    times its source; what is cut off is shared again by weight among the rest.
    That ends with ``min(limit, level * weight)`` for one common level: sources
    are filled in order of limit per weight, and the level follows from what
    the full ones leave.
    """
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("source").isNull(), F.col("source"))
    by_limit = every.orderBy("_full_at", F.col("source").isNull(), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", most_copies * F.col("source_size"))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
        # The first source that is not filled sets the level for all that follow.
        .withColumn("_level", F.max(F.when(F.col("_full_at") > F.col("_level"), F.col("_level"))).over(every))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * CLASSES_PER_DOUBLING).cast("int")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most_copies: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document; the same input gives
    the same copies however it is partitioned.
    """
    groups = 4 + docs.count() // ROWS_PER_GROUP
    whole = docs.select(
        F.struct("*").alias("row"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.col(key).cast("string"), F.lit(seed), text).alias("_order"),
        F.col(key).cast("string").alias("_key"),
        # A null source is joined as a value of its own: '' for null, '=' before a name.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
    )
    sized = whole.withColumn("_class", _size_class(F.col("size"))).withColumn("_group", F.pmod("_order", F.lit(groups)).cast("int"))
    place = ["_source", "_class", "_group"]
    counts = materialize(
        sized.groupBy(*place).agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_words")), "group-sizes"
    )
    totals = counts.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    named = totals.withColumn("source", F.when(F.col("_source") != "", F.expr("substr(_source, 2)")))
    targets = source_targets(named.select("source", "source_size"), weights, share, most_copies).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"), "source_size", "target"
    )
    earlier = Window.partitionBy("_source").orderBy("_class", "_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*place, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")).join(
        targets, "_source"
    )
    within = Window.partitionBy(*place).orderBy("_order", "_key")
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("_before") + F.col("_rank")
    crossed = F.floor(rank * expected + offset) - F.floor((rank - 1) * expected + offset)
    return (
        sized.withColumn("_rank", F.row_number().over(within))
        .join(starts, place)
        .select(*carried(docs, RESULTS), "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    whole = mixed.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return whole.select(*carried(mixed))
