"""Land archives continuously while request rows arrive as a stream.

The request stream is deduplicated by request_id with streaming state, so a
repeated row lands once.  Each micro-batch is a landing run of its own
requests (see :class:`landfall.plans.landing.Landing`) with one extra rule:
a ledger records the write order of the bytes each key holds, and a batch
writes a key only when its last write is later than the ledger's.  So a
late request with an older requested_at never replaces bytes written for
a later request, and the store converges to the batch result.  Where keys
clash as file and folder, the key that reached the store first stays; a
batch looks up only its own keys and their folders in the store.

The ledger is one parquet delta per micro-batch, written after the batch's
objects and keyed by batch id, plus a full snapshot every
:data:`COMPACT_EVERY` batches; a batch reads the latest snapshot before it
and the deltas after that snapshot, so the ledger read stays bounded as the
stream runs.  A batch replayed after a restart reads the same ledger, makes
the same decisions, rewrites the same bytes and replaces its own delta and
snapshot: nothing is skipped or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.fs as pafs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX
from landfall.operators.requests import REQUEST_FIELDS
from landfall.plans.ingest import store_listing, write_winners
from landfall.plans.landing import Landing
from landfall.session import materialize, work_dir
from landfall.sources import store
from landfall.sources.tables import file_stream, table_files

WebLoader = Callable[[SparkSession], object]


#: A full ledger snapshot is written after every this many micro-batches.
COMPACT_EVERY = 16


def _snapshot_ids(ledger: str) -> list[int]:
    """Batch ids of the full ledger snapshots (folder names only)."""
    fs, base = store.filesystem(f"{ledger.rstrip('/')}/full")
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return []
    ids = []
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=False)):
        name = info.path.rsplit("/", 1)[-1]
        if info.type == pafs.FileType.Directory and name.startswith("batch="):
            ids.append(int(name[len("batch=") :]))
    return ids


def _read_part(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been written; any other failure stops the batch."""
    fs, base = store.filesystem(path)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def _ledger_before(spark: SparkSession, ledger: str, batch_id: int, order_type) -> DataFrame:
    """The write order each key holds after every batch before ``batch_id``."""
    columns = f"object_key string, write_order {order_type.simpleString()}"
    snapshots = [i for i in _snapshot_ids(ledger) if i < batch_id]
    since = max(snapshots) if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.schema(columns).parquet(f"{ledger}/full/batch={since}"))
    deltas = _read_part(spark, f"{ledger}/delta", f"{columns}, batch int")
    if deltas is not None:
        parts.append(deltas.where((F.col("batch") > since) & (F.col("batch") < batch_id)).drop("batch"))
    if not parts:
        return spark.createDataFrame([], columns)
    held = parts[0]
    for part in parts[1:]:
        held = held.unionByName(part)
    return held.groupBy("object_key").agg(F.max("write_order").alias("write_order"))


def land_batch(
    batch: DataFrame, batch_id: int, web, store_root: str, ledger: str, prefix: str = RAW_PREFIX
) -> None:
    """Land one micro-batch of distinct requests, honouring the ledger."""
    spark = batch.sparkSession
    batch = materialize(batch, "stream-requests")  # read several times; each would go through the stream's state again
    landing = Landing(batch, web, prefix=prefix, durable=True, folder=work_dir(spark, "bodies"))
    winners = landing.winners
    order_type = winners.schema["write_order"].dataType
    previous = _ledger_before(spark, ledger, batch_id, order_type).withColumnRenamed("write_order", "_held")
    newer = winners.join(previous, "object_key", "left").where(
        F.col("_held").isNull() | (F.col("write_order") > F.col("_held"))
    ).drop("_held")
    newer = materialize(newer, "stream-winners")
    decided, written = write_winners(newer, store_root, landing.archives, landing.folder)
    delta = written.where(F.col("status") == "written").join(
        decided.select("url", "member_index", "object_key", "write_order"), ["url", "member_index", "object_key"]
    )
    delta.select("object_key", "write_order").write.mode("overwrite").parquet(f"{ledger}/delta/batch={batch_id}")
    if (batch_id + 1) % COMPACT_EVERY == 0:
        snapshot = _ledger_before(spark, ledger, batch_id + 1, order_type)
        snapshot.write.mode("overwrite").parquet(f"{ledger}/full/batch={batch_id}")


def run_stream_ingest(
    spark: SparkSession,
    folder: str,
    web_loader: WebLoader,
    store_root: str,
    state_dir: str,
    *,
    file_glob: str | None = None,
    prefix: str = RAW_PREFIX,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Land every request file of ``folder`` not processed yet, then stop.

    ``file_glob`` names the request table where ``folder`` holds others as well; it
    may match files, or folders of part files.  ``web_loader(session)`` returns the web (a response table or a
    transport) for the session that runs each micro-batch.  Calling it again
    with the same ``state_dir`` resumes from the checkpoint.  Each micro-batch is
    a landing run, which reads a response table as a whole, so many small files
    are better read by ``max_bytes_per_trigger``, which replaces the number of files.
    """
    store.ensure_root(store_root)
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in REQUEST_FIELDS.items())
    rows = file_stream(spark, table_files(folder, file_glob), schema, max_files_per_trigger, max_bytes_per_trigger)
    requests = rows.select("request_id", "url", "requested_at").dropDuplicates(["request_id"])
    ledger = f"{state_dir.rstrip('/')}/ledger"

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, web_loader(batch.sparkSession), store_root, ledger, prefix)

    query = (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest_requests(
    spark: SparkSession,
    folder: str,
    web_loader: WebLoader,
    store_root: str,
    state_dir: str,
    *,
    file_glob: str | None = None,
    prefix: str = RAW_PREFIX,
    max_files_per_trigger: int = 1,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the request files, land them, and list the store afterwards.

    Columns: object_key, size_bytes, size_mib, sha256.
    """
    run_stream_ingest(
        spark,
        folder,
        web_loader,
        store_root,
        state_dir,
        file_glob=file_glob,
        prefix=prefix,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return store_listing(spark, store_root)
