"""Merge a run's final objects into a keyed object table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT_TABLE_KEY = ("container", "object_key")


def upsert(target: DataFrame, updates: DataFrame, keys: tuple[str, ...] = OBJECT_TABLE_KEY) -> DataFrame:
    """Replace target rows whose key is in ``updates``, add new keys, keep the rest.

    ``updates`` has one row per key.  Adds ``from_run``: true exactly for
    the rows that came from ``updates``, even when the bytes were equal.
    Merging the same updates again gives the same table.  Planned as an
    anti join of the target against the update keys plus a union, so only
    key columns of the updates are shuffled against the target.
    """
    cols = [c for c in updates.columns]
    kept = target.select(*cols).join(updates.select(*keys), list(keys), "left_anti")
    return kept.withColumn("from_run", F.lit(False)).unionByName(updates.withColumn("from_run", F.lit(True)))
