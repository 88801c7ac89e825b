"""Totals over an inventory listing of storage containers.

A listing can deliver a page twice, so rows repeated with the same
(container, blob_name) are one object.  Every total first collapses those
copies with an aggregate keyed by (container, blob_name), a key with many
distinct values, so no container, however large, lands in one task.  The
second aggregate is per container (or per folder) and runs partially on
every task, so only a few rows per task reach the final shuffle.  Bytes are
summed first and rounded to MiB once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import top_folder
from landfall.operators.writes import totals


def distinct_objects(listing: DataFrame) -> DataFrame:
    """One row per (container, blob_name) with its size_bytes."""
    return listing.groupBy("container", "blob_name").agg(F.max("size_bytes").alias("size_bytes"))


def inventory_totals(listing: DataFrame) -> DataFrame:
    """file_count, total_bytes, total_mib of a whole listing (0, 0, 0.0 when empty)."""
    return totals(distinct_objects(listing))


def zero_filled(containers: DataFrame, per_container: DataFrame) -> DataFrame:
    """One row per known container; containers without objects get 0, 0, 0.0."""
    known = containers.select("container").distinct()
    joined = known.join(per_container, "container", "left")
    return joined.select(
        "container",
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("total_mib", F.lit(0.0)).alias("total_mib"),
    )


def container_totals(listing: DataFrame, containers: DataFrame) -> DataFrame:
    """Objects and bytes per known container, from the listing.

    Folder entries and empty objects count as files; listing rows of
    containers missing from ``containers`` are ignored.
    Columns: container, file_count, total_bytes, total_mib.
    """
    per = totals(distinct_objects(listing), "size_bytes", "container")
    return zero_filled(containers, per)


def prefix_totals(listing: DataFrame) -> DataFrame:
    """Objects and bytes per (container, top-level folder) present in the listing.

    top_folder is the name up to its first '/', or the whole name.
    Columns: container, top_folder, file_count, total_bytes, total_mib.
    """
    objects = distinct_objects(listing).withColumn("top_folder", top_folder("blob_name"))
    return totals(objects, "size_bytes", "container", "top_folder").select(
        "container", "top_folder", "file_count", "total_bytes", "total_mib"
    )
