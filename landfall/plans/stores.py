"""Reports over stores on storage: one store per container below a base folder."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.inventory import zero_filled
from landfall.operators.writes import totals
from landfall.sources import store


def list_stores(spark: SparkSession, base: str) -> DataFrame:
    """Objects of every store below ``base``: container, object_key, size_bytes.

    Each top-level folder of ``base`` is a container's store; sizes come from
    listing metadata, no content is read.
    """
    listing = store.list_objects(spark, base)
    parts = F.split("object_key", "/", 2)
    return listing.where(F.size(parts) == 2).where(parts[1].substr(1, len(store.RESERVED) + 1) != store.RESERVED + "/").select(
        parts[0].alias("container"), parts[1].alias("object_key"), "size_bytes"
    )


def store_roots(spark: SparkSession, base: str) -> DataFrame:
    """Names of the store folders that exist below ``base``: container."""
    fs, path = store.filesystem(base)
    names = [
        info.path[len(path) + 1 :]
        for info in fs.get_file_info(pafs.FileSelector(path, recursive=False))
        if info.type == pafs.FileType.Directory and not info.path.endswith("/" + store.RESERVED)
    ]
    return spark.createDataFrame([(n,) for n in names], "container string")


def store_totals(spark: SparkSession, base: str, containers: DataFrame) -> DataFrame:
    """Objects and bytes of each container's store, as the listing summary reports them.

    Every object under every prefix counts, empty and hidden ones included;
    bytes are summed first and rounded once.  A container whose store has
    no objects gives 0, 0, 0.0; a container whose store root is missing
    raises FileNotFoundError.
    Columns: container, file_count, total_bytes, total_mib.
    """
    missing = containers.select("container").join(store_roots(spark, base), "container", "left_anti").limit(1).collect()
    if missing:
        raise FileNotFoundError(f"store root of container {missing[0]['container']!r} does not exist under {base}")
    per = totals(list_stores(spark, base), "size_bytes", "container")
    return zero_filled(containers, per)
