"""Session helpers: where reliable intermediate data goes, and code shipping.

landfall never invents a machine-local scratch folder.  Intermediate tables
and lineage cuts go under the checkpoint folder that the cluster names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), or under the
warehouse where none is named.  Either must be on storage that the driver and
all executors share.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

#: Session settings landfall is designed for.  AQE re-plans joins at run time:
#: a join side whose materialised size is below the broadcast threshold is
#: broadcast (a checked size), and oversized partitions of a skewed join key
#: are split.  Arrow batches sent to Python workers are already bounded by
#: bytes (``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MiB by default),
#: which keeps large archive bodies from piling up in one batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The session's checkpoint folder, or, where it names none, a folder in the
    warehouse, which the driver and all executors share as well.
    """
    named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/landfall-work"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for this run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/landfall/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Run ``df`` exactly once, store it under the checkpoint folder, read it back.

    Used after steps with side effects or expensive Python work (fetching,
    decompressing, writing).  A reliable RDD checkpoint would compute such a
    stage a second time to write it; writing a parquet table computes it once,
    and the stored result survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make landfall's functions runnable on Python workers.

    Executors may not have the library on their path, so functions and data
    source classes from this package are pickled by value instead of by
    module reference.  Idempotent.
    """
    import landfall

    cloudpickle.register_pickle_by_value(landfall)
