"""Combinations of visit attributes that are frequent among readmitted patients.

Readmitted visits are dealt to groups of bounded size.  A combination that is
frequent overall is frequent in at least one group, so the groups together name
every candidate; one more pass counts the candidates over all visits.  Inside a
task each 'attribute=value' is a row of bits, one for each visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.encounters import ATTRIBUTES, READMITTED, VISIT_FIELDS
from landfall.session import materialize, ship_package

#: Visits whose bits a task holds at once, and candidates that one pass over the visits counts.
GROUP_VISITS = 50_000
PASS_CANDIDATES = 200_000
#: Fewer readmitted visits than this make no pattern.
LEAST_VISITS = 10
COUNTED = "pattern array<string>, visit_count long, readmitted_count long"

Values = dict[str, list[str]]


def _frequent_values(readmitted: DataFrame, least: int) -> Values:
    """The values of each attribute that enough visits have; at most visits / least of them."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])
    counts = readmitted.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("attribute", "value").count()
    values: Values = {a: [] for a in ATTRIBUTES}
    for row in counts.where(F.col("count") >= least).collect():
        values[row.attribute].append(row.value)
    return {a: sorted(found) for a, found in values.items()}


def _bits(visits: pa.Table, values: Values) -> np.ndarray:
    """A row of bits for each value of each attribute, in that order, packed into 64-bit words."""
    words = -(-visits.num_rows // 64)
    bits = np.zeros((sum(map(len, values.values())), words * 8), np.uint8)
    at = 0
    for attribute, known in values.items():
        codes = pc.index_in(visits[attribute], value_set=pa.array(known, pa.string())).fill_null(-1).to_numpy()
        for code in range(len(known)):
            packed = np.packbits(codes == code)
            bits[at, : len(packed)] = packed
            at += 1
    return bits.view(np.uint64)


def _count(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def frequent_sets(bits: np.ndarray, attribute: np.ndarray, least: int) -> Iterator[tuple[list[int], list[int]]]:
    """Sets of rows of ``bits`` that share at least ``least`` bits, one row for each attribute at most.

    Sets that differ in their last row come together, as what they share and their last rows.
    """
    everything = np.full(bits.shape[1], ~np.uint64(0))
    open_sets = [([], np.arange(len(bits)), everything)]
    while open_sets:
        first, rows, held = open_sets.pop()
        shared = bits[rows] & held
        enough = _count(shared) >= least
        rows, shared = rows[enough], shared[enough]
        if first and len(rows):
            yield first, rows.tolist()
        for row, both in zip(rows, shared, strict=True):
            later = rows[attribute[rows] > attribute[row]]
            if len(later):
                open_sets.append(([*first, int(row)], later, both.copy()))


def _candidates(readmitted: DataFrame, values: Values, total: int, least: int) -> DataFrame:
    """``first`` and ``last``: sets of values that are frequent in some group of readmitted visits."""
    attribute = np.repeat(np.arange(len(values)), [len(v) for v in values.values()])

    def mine(visits: pa.Table) -> pa.Table:
        # A group's share of the least number of visits, rounded up.
        found = list(frequent_sets(_bits(visits, values), attribute, -(-least * visits.num_rows // total)))
        return pa.table({"first": pa.array([f for f, _ in found], pa.list_(pa.int32())), "last": pa.array([n for _, n in found], pa.list_(pa.int32()))})

    group = F.pmod(F.col("spread"), F.lit(-(-total // GROUP_VISITS)))
    found = readmitted.groupBy(group.alias("group")).applyInArrow(mine, "first array<int>, last array<int>")
    # Each list holds values of bounded number, so a group of equal beginnings is small.
    return found.select("first", F.explode("last").alias("last")).groupBy("first").agg(F.sort_array(F.collect_set("last")).alias("last"))


def _count_sets(visits: DataFrame, values: Values, sets: list[tuple[list[int], list[int]]]) -> DataFrame:
    """``pattern``, ``visit_count`` and ``readmitted_count`` of the given sets over all visits."""
    names = [f"{a}={v}" for a, known in values.items() for v in known]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2, len(last)), np.int64) for _, last in sets]

        def add(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held)
            returned = table["readmitted"].to_numpy()
            for side, part in enumerate((table.filter(pa.array(~returned)), table.filter(pa.array(returned)))):
                bits = _bits(part, values)
                for (first, last), total in zip(sets, totals, strict=True):
                    total[side] += _count(bits[last] & np.bitwise_and.reduce(bits[first], axis=0))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP_VISITS:
                add(held)
                held = []
        if held:
            add(held)
        for (first, last), (others, returned) in zip(sets, totals, strict=True):
            patterns = [[names[i] for i in (*first, end)] for end in last]
            yield pa.RecordBatch.from_arrays(
                [pa.array(patterns, pa.list_(pa.string())), pa.array(others + returned), pa.array(returned)],
                ["pattern", "visit_count", "readmitted_count"],
            )

    parts = visits.mapInArrow(count, COUNTED)
    return parts.groupBy("pattern").agg(F.sum("visit_count").alias("visit_count"), F.sum("readmitted_count").alias("readmitted_count"))


def readmission_patterns(visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every combination of two or more attribute values that ``min_share`` of the readmitted visits have.

    Visits equal in all fields are one visit.  A missing value is part of no
    pattern.  Columns: pattern ('attribute=value' in the order of a visit's
    columns), visit_count, readmitted_count, readmitted_share, and lift, the
    share over that of all visits.  How many patterns there can be depends on
    ``min_share``, not on the number of visits.
    """
    spark = visits.sparkSession
    ship_package(spark)
    coded = materialize(
        visits.select(*VISIT_FIELDS).distinct().select(
            F.coalesce(F.col("readmit_window") == READMITTED, F.lit(False)).alias("readmitted"),
            F.xxhash64(*VISIT_FIELDS).alias("spread"),
            *[F.col(a).cast("string").alias(a) for a in ATTRIBUTES],
        ),
        "distinct-visits",
    )
    readmitted = coded.where("readmitted")
    total, returned = coded.agg(F.count(F.lit(1)), F.count_if("readmitted")).first()
    least = max(LEAST_VISITS, math.ceil(Fraction(str(min_share)) * returned))
    patterns = spark.createDataFrame([], COUNTED)
    if returned >= least:
        values = _frequent_values(readmitted, least)
        found = materialize(_candidates(readmitted, values, returned, least), "pattern-candidates")
        passes = -(-(found.agg(F.sum(F.size("last"))).first()[0] or 0) // PASS_CANDIDATES)
        for k in range(passes):
            sets = found.where(F.pmod(F.xxhash64("first"), F.lit(passes)) == k).collect()
            counts = _count_sets(coded, values, [(r["first"], r["last"]) for r in sets])
            patterns = patterns.unionByName(materialize(counts, "pattern-counts"))
    share = F.col("readmitted_count") / F.col("visit_count")
    return (
        patterns.where(F.col("readmitted_count") >= least)
        .withColumn("readmitted_share", share)
        .withColumn("lift", share / F.lit(returned / total if returned else None).cast("double"))
    )
