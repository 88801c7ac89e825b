"""Streaming jobs: batch boundaries, repeated rows, restarts, late requests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.operators import inventory
from landfall.plans import ingest, jobs
from landfall.sources import store
from landfall.streaming import container_totals as ct
from landfall.streaming import ingest_requests as si
from zipfixtures import make_zip

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def write_parquet(folder, name, columns, mtime):
    path = os.path.join(folder, name)
    pq.write_table(pa.table(columns), path)
    os.utime(path, (mtime, mtime))


def listing_file(folder, name, rows, mtime):
    write_parquet(
        folder,
        name,
        {
            "container": [r[0] for r in rows],
            "blob_name": [r[1] for r in rows],
            "size_bytes": pa.array([r[2] for r in rows], pa.int64()),
        },
        mtime,
    )


def test_container_totals_across_batches_and_restarts(spark, scratch):
    src = os.path.join(scratch, "listing")
    os.makedirs(src)
    page1 = [("c1", "a/x", 10), ("c1", "a/y", 20), ("c2", "z", 5)]
    page2 = [("c1", "a/x", 10), ("c1", "b", 1 << 33), ("gone", "q", 7)]
    page3 = [("c2", "z", 5), ("c2", "w", 0), ("c1", "b", 1 << 33)]
    listing_file(src, "part-1.parquet", page1, 1_000_000)
    listing_file(src, "part-2.parquet", page2, 1_000_100)
    containers = spark.createDataFrame([("c1",), ("c2",), ("empty",)], "container string")
    state = os.path.join(scratch, "state")
    first = {r.container: tuple(r)[1:] for r in ct.stream_container_totals(spark, src, containers, state).collect()}
    assert first == {"c1": (3, 30 + (1 << 33), round((30 + (1 << 33)) / 1048576, 1)), "c2": (1, 5, 0.0), "empty": (0, 0, 0.0)}
    # Restart without new files: nothing changes.
    again = {r.container: tuple(r)[1:] for r in ct.stream_container_totals(spark, src, containers, state).collect()}
    assert again == first
    # A page that repeats earlier rows arrives later: counted once.
    listing_file(src, "part-3.parquet", page3, 1_000_200)
    resumed = {r.container: tuple(r)[1:] for r in ct.stream_container_totals(spark, src, containers, state).collect()}
    batch_rows = spark.createDataFrame(page1 + page2 + page3, "container string, blob_name string, size_bytes long")
    batch = {r.container: tuple(r)[1:] for r in inventory.container_totals(batch_rows, containers).collect()}
    assert resumed == batch


# A made-up web for the stream: three releases of the same files.
WEB = {
    "http://w.test/r1.zip": make_zip([("enc.csv", b"release 1"), ("ids.csv", b"ids 1")]),
    "http://w.test/r2.zip": make_zip([("enc.csv", b"release 2"), ("new.csv", b"added in 2")]),
    "http://w.test/r3.zip": make_zip([("enc.csv", b"release 3")]),
}


def requests_file(folder, name, rows, mtime):
    write_parquet(
        folder,
        name,
        {
            "request_id": pa.array([r[0] for r in rows], pa.int64()),
            "url": [r[1] for r in rows],
            "source_name": pa.array([None] * len(rows), pa.string()),
            "trigger": ["manual"] * len(rows),
            "requested_at": pa.array([T0 + dt.timedelta(days=r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
        },
        mtime,
    )


def test_late_requests_never_overwrite_later_ones(spark, scratch):
    src = os.path.join(scratch, "requests")
    os.makedirs(src)
    # r3 (newest) arrives first; r1 and a repeated r3 row arrive later.
    requests_file(src, "a.parquet", [(30, "http://w.test/r3.zip", 30)], 2_000_000)
    requests_file(src, "b.parquet", [(10, "http://w.test/r1.zip", 10), (30, "http://w.test/r3.zip", 30)], 2_000_100)
    requests_file(src, "c.parquet", [(20, "http://w.test/r2.zip", 20), (40, None, 40)], 2_000_200)
    web = spark.createDataFrame(
        [(u, 200, b, None) for u, b in WEB.items()], "url string, status_code int, body binary, failure string"
    )
    root = os.path.join(scratch, "store")
    state = os.path.join(scratch, "state")
    got = {
        r.object_key: r.sha256
        for r in si.stream_ingest_requests(spark, src, lambda s: web, root, state).collect()
    }
    assert got["raw-data/enc.csv"] == hashlib.sha256(b"release 3").hexdigest()
    assert got["raw-data/new.csv"] == hashlib.sha256(b"added in 2").hexdigest()
    assert got["raw-data/ids.csv"] == hashlib.sha256(b"ids 1").hexdigest()
    # The same manifest landed as one batch gives the same store.
    manifest = spark.read.parquet(src)
    batch_root = os.path.join(scratch, "batch")
    batch = {r.object_key: r.sha256 for r in ingest.ingest_archives(manifest, web, batch_root).listing.collect()}
    assert got == batch
    # A restart with nothing new changes nothing.
    again = {r.object_key: r.sha256 for r in si.stream_ingest_requests(spark, src, lambda s: web, root, state).collect()}
    assert again == got
    assert store.list_objects(spark, root).count() == 3


def test_ledger_snapshots_keep_the_same_result(spark, scratch, monkeypatch):
    monkeypatch.setattr(si, "COMPACT_EVERY", 2)
    src = os.path.join(scratch, "requests")
    os.makedirs(src)
    # Five batches, newest first, so every later batch is late.
    rows = [(50 - i, f"http://w.test/r{3 - i % 3}.zip", 50 - i) for i in range(5)]
    for i, row in enumerate(rows):
        requests_file(src, f"{i}.parquet", [row], 3_000_000 + 100 * i)
    web = spark.createDataFrame(
        [(u, 200, b, None) for u, b in WEB.items()], "url string, status_code int, body binary, failure string"
    )
    root = os.path.join(scratch, "store")
    state = os.path.join(scratch, "state")
    got = {r.object_key: r.sha256 for r in si.stream_ingest_requests(spark, src, lambda s: web, root, state).collect()}
    assert os.path.isdir(os.path.join(state, "ledger", "full"))
    batch_root = os.path.join(scratch, "batch")
    batch = {
        r.object_key: r.sha256
        for r in ingest.ingest_archives(spark.read.parquet(src), web, batch_root).listing.collect()
    }
    assert got == batch
    assert got["raw-data/enc.csv"] == hashlib.sha256(b"release 3").hexdigest()


def test_streams_read_tables_in_part_files(spark, tables_root, scratch):
    """A table that Spark wrote is a folder of part files, beside other tables."""
    source = f"{tables_root}/sf0.001"
    requests, web = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("fetch_requests", "remote_files"))
    listing = spark.read.parquet(f"{source}/blob_listing.parquet")
    containers = spark.read.parquet(f"{source}/storage_containers.parquet")
    parts = {"fetch_requests": requests.orderBy("request_id"), "blob_listing": listing}
    for name, table in parts.items():
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    root, state = f"{scratch}/store", f"{scratch}/state"
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        streamed = si.stream_ingest_requests(spark, scratch, lambda s: web, root, state, file_glob="fetch_requests*.parquet")
        found = {tuple(r) for r in streamed.collect()}
        totals = ct.stream_container_totals(spark, scratch, containers, f"{scratch}/totals", file_glob="blob_listing*.parquet")
        assert {tuple(r) for r in totals.collect()} == {tuple(r) for r in inventory.container_totals(listing, containers).collect()}
    expected = ingest.ingest_archives(requests, web, f"{scratch}/batch").listing
    assert len(found) > 10 and found == {tuple(r) for r in expected.collect()}


def batches(state):
    return len([name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()])


def test_small_request_files_are_landed_together(spark, scratch):
    src = os.path.join(scratch, "requests")
    os.makedirs(src)
    for i in range(6):  # newest first
        requests_file(src, f"{i}.parquet", [(50 - i, f"http://w.test/r{3 - i % 3}.zip", 50 - i)], 4_000_000 + 100 * i)
    web = spark.createDataFrame([(u, 200, b, None) for u, b in WEB.items()], "url string, status_code int, body binary, failure string")
    root, state = f"{scratch}/store", f"{scratch}/state"
    streamed = si.stream_ingest_requests(spark, src, lambda s: web, root, state, max_bytes_per_trigger=1 << 20)
    got = {r.object_key: r.sha256 for r in streamed.collect()}
    assert got["raw-data/enc.csv"] == hashlib.sha256(b"release 3").hexdigest() and len(got) == 3
    assert batches(state) == 1


def test_small_listing_files_are_counted_together(spark, scratch, monkeypatch):
    rows = [("c1", f"a/{i % 50}", i % 50) for i in range(60)]
    listing = spark.createDataFrame(rows, "container string, blob_name string, size_bytes long")
    listing.repartition(6).write.parquet(f"{scratch}/blob_listing.parquet")
    spark.createDataFrame([("c1",), ("c2",)], "container string").write.parquet(f"{scratch}/storage_containers.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda session, purpose: f"{scratch}/state")
    totals = {tuple(r) for r in jobs.stream_container_totals(spark, scratch).collect()}
    assert totals == {("c1", 50, sum(range(50)), 0.0), ("c2", 0, 0, 0.0)}
    assert batches(f"{scratch}/state") == 1
