"""Column profiles of encounter files that grow with each landing.

Every file has a profile of its own, stored as one row for each column with
counts, extremes and two sketches: one for distinct values, one for quantiles.
Profiles merge, so after a landing only new and changed files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.encounters import VISIT_FIELDS, load_encounters
from landfall.session import materialize

#: Sizes of the sketches: distinct counts within about 1 %, ranks within about 0.3 percentage points.
DISTINCT_BITS = 14
QUANTILE_SIZE = 1000
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
STORED = "object_key string, sha256 string, column_name string, row_count long, null_count long, distinct_sketch binary, min_value long, max_value long, quantile_sketch binary"


def file_profiles(visits: DataFrame) -> DataFrame:
    """A row for each ``object_key`` and column of its visits."""
    values = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("text"),
                (F.col(name) if kind == "bigint" else F.lit(None)).cast("long").alias("number"),
            )
            for name, kind in VISIT_FIELDS.items()
        ]
    )
    return visits.select("object_key", F.inline(values)).groupBy("object_key", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("text").isNull()).alias("null_count"),
        F.hll_sketch_agg("text", DISTINCT_BITS).alias("distinct_sketch"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.kll_sketch_agg_bigint("number", QUANTILE_SIZE).alias("quantile_sketch"),
    )


def update_profiles(objects: DataFrame, root: str, profiles: DataFrame | None, table: str) -> DataFrame:
    """Write the profiles of all encounter files to a new table, reading only files that changed.

    ``objects`` (object_key, size_bytes, sha256) is what the store at ``root`` holds
    now, ``profiles`` the table of the last run.  Files that are gone drop out.
    """
    spark, same = objects.sparkSession, ["object_key", "sha256"]
    known = profiles if profiles is not None else spark.createDataFrame([], STORED)
    changed = materialize(objects.join(known.select(*same).distinct(), same, "left_anti"), "changed-objects")
    fresh = file_profiles(load_encounters(changed, root).visits).join(changed.select(*same), "object_key")
    # A file without visits has a row as well, so that it is not read again.
    empty = changed.join(fresh.select("object_key").distinct(), "object_key", "left_anti").select(*same)
    kept = known.join(objects.select(*same), same, "left_semi")
    kept.unionByName(fresh).unionByName(empty, allowMissingColumns=True).write.parquet(table)
    return spark.read.schema(STORED).parquet(table)


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """The profile of all files together, one row for each column of a visit.

    Quartiles are values that occur.  They and the extremes are null for text.
    """
    names = profiles.sparkSession.createDataFrame([(n,) for n in VISIT_FIELDS], "column_name string")

    found = profiles.where("column_name IS NOT NULL").groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint("quantile_sketch", QUANTILE_SIZE).alias("quantile_sketch"),
    )
    whole = names.join(found, "column_name", "left")
    quartiles = [
        F.when(F.col("min_value").isNotNull(), F.kll_sketch_get_quantile_bigint("quantile_sketch", F.lit(rank))).alias(name)
        for name, rank in QUARTILES.items()
    ]
    return whole.select(
        "column_name",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("row_count", "null_count")],
        F.coalesce(F.hll_sketch_estimate("distinct_sketch"), F.lit(0)).cast("long").alias("distinct_count"),
        "min_value",
        *quartiles,
        "max_value",
    )
