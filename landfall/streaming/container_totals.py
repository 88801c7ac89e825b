"""Per-container object counts and sizes kept current while listing rows stream in.

Listing pages can arrive twice, so rows are deduplicated by (container,
blob_name) with streaming state before they are counted; the count and the
byte sum are a streaming aggregate in complete mode.  Each micro-batch
overwrites one snapshot table, which is idempotent, so a restart from the
checkpoint neither loses nor double-counts rows, whatever the batch
boundaries.  Deduplication state holds every distinct object seen; it is
exact by design and belongs in a state store that scales with it (for
example RocksDB).
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.inventory import zero_filled
from landfall.functions.columns import size_mib
from landfall.sources.store import filesystem
from landfall.sources.tables import file_stream, table_files


def run_container_totals(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> str:
    """Process every listing file of ``folder`` that is not processed yet.

    Runs the stream with an available-now trigger and returns the path of
    the snapshot table (container, file_count, total_bytes).  Calling it
    again with the same ``state_dir`` resumes from the checkpoint.  Each
    micro-batch goes through every partition of the state, so many small files
    are better read by ``max_bytes_per_trigger``, which replaces the number of files.
    """
    files = table_files(folder, file_glob)
    rows = file_stream(spark, files, spark.read.parquet(files).schema, max_files_per_trigger, max_bytes_per_trigger)
    objects = rows.select("container", "blob_name", "size_bytes").dropDuplicates(["container", "blob_name"])
    per_container = objects.groupBy("container").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    snapshot = f"{state_dir.rstrip('/')}/totals"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # A folder for each batch: readers see the last complete one, never one that is being replaced.
        batch.write.mode("overwrite").parquet(f"{snapshot}/batch={batch_id}")

    query = (
        per_container.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshot


def current_totals(spark: SparkSession, snapshot: str, containers: DataFrame) -> DataFrame:
    """One row per known container from the latest complete snapshot, zeros when unseen.

    Raises FileNotFoundError when there is no complete snapshot.
    """
    fs, base = filesystem(snapshot)
    marks = [i.path.split("/")[-2] for i in fs.get_file_info(pafs.FileSelector(base, recursive=True)) if i.base_name == "_SUCCESS"]
    if not marks:
        raise FileNotFoundError(f"no complete snapshot in {snapshot}")
    newest = max(marks, key=lambda name: int(name.removeprefix("batch=")))
    totals = spark.read.parquet(f"{snapshot}/{newest}")
    per = totals.select(
        "container",
        "file_count",
        F.col("total_bytes").cast("long").alias("total_bytes"),
        size_mib("total_bytes").alias("total_mib"),
    )
    return zero_filled(containers, per)


def stream_container_totals(
    spark: SparkSession,
    folder: str,
    containers: DataFrame,
    state_dir: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a folder of listing files and return the per-container totals.

    Columns: container, file_count, total_bytes, total_mib; rows of
    containers missing from ``containers`` are ignored and containers never
    seen give 0, 0, 0.0.  Equals the batch container totals.
    """
    snapshot = run_container_totals(
        spark,
        folder,
        state_dir,
        file_glob=file_glob,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return current_totals(spark, snapshot, containers)
