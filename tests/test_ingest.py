"""Landing runs into a store: results, failures, reruns and resumes."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import zipfile

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from landfall.plans import ingest
from landfall.session import materialize
from landfall.sources import store
from tablerows import model_inputs
from zipfixtures import corrupt_member, make_zip

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# A made-up web: archives, an error page, a damaged member, unsafe names.
WEB = [
    ("http://w.test/one.zip", 200, make_zip([("d/", None), ("d/a.txt", b"A1"), ("a", b"one"), ("b", b"x"), ("a", b"three")])),
    ("http://w.test/two.zip", 200, make_zip([("a", b"two"), ("../e", b"escape"), ("/abs", b"abs"), ("summary", b"s")])),
    ("http://w.test/three.zip", 200, make_zip([("summary/part-0.csv", b"p"), ("c", b"c")])),
    ("http://w.test/bad.zip", 200, b"<html>sign in</html>"),
    ("http://w.test/crc.zip", 200, corrupt_member(make_zip([("k1", b"keep"), ("k2", b"broken" * 5)]), "k2")),
    ("http://w.test/404.zip", 404, b"not found"),
    ("http://w.test/timeout.zip", None, None),
]
MANIFEST = [
    (1, "http://w.test/one.zip", 1),
    (2, "http://w.test/two.zip", 2),
    (3, "http://w.test/three.zip", 3),
    (4, "http://w.test/bad.zip", 4),
    (5, "http://w.test/crc.zip", 5),
    (6, "http://w.test/404.zip", 6),
    (7, "http://w.test/timeout.zip", 7),
    (8, None, 8),
    (9, "http://w.test/unknown.zip", 9),
    (2, "http://w.test/two.zip", 2),
    (10, "http://w.test/one.zip", 0),
]
STORE = [("other/x", b"unrelated"), ("raw-data/a", b"old"), ("raw-data/c/deep", b"folder below c")]


def frames(spark):
    web = spark.createDataFrame(
        [(u, s, b, None if s is not None else "timed out") for u, s, b in WEB],
        "url string, status_code int, body binary, failure string",
    )
    manifest = spark.createDataFrame(
        [(r, u, T0 + dt.timedelta(hours=h)) for r, u, h in MANIFEST], "request_id long, url string, requested_at timestamp"
    )
    return web, manifest


def model():
    web = {u: {"status_code": s, "body": b} for u, s, b in WEB}
    reqs = [{"request_id": r, "url": u, "requested_at": T0 + dt.timedelta(hours=h)} for r, u, h in MANIFEST]
    run = bf.Run(reqs, web, dict(STORE))
    run.land()
    return run


def make_store(spark, root, objects):
    store.ensure_root(root)
    if objects:
        df = spark.createDataFrame(objects, "object_key string, content binary")
        assert {r.status for r in materialize(store.write_objects(df, root)).collect()} == {"written"}


def snapshot(result):
    return {r.object_key: (r.size_bytes, r.size_mib, r.sha256) for r in result.listing.collect()}


def test_small_web_matches_model(spark, scratch):
    root = os.path.join(scratch, "store")
    make_store(spark, root, STORE)
    web, manifest = frames(spark)
    result = ingest.ingest_archives(manifest, web, root)
    run = model()
    assert snapshot(result) == run.listing()
    assert sorted(map(repr, (tuple(r) for r in result.errors.collect()))) == sorted(map(repr, run.errors))
    listing = snapshot(result)
    assert listing["raw-data/a"][2] == hashlib.sha256(b"two").hexdigest()
    assert "other/x" in listing and "raw-data/d/a.txt" in listing
    assert not any(k.endswith("/e") or k.endswith("/abs") for k in listing)
    assert not os.path.exists(os.path.join(scratch, "e"))
    # The stored file raw-data/c has keys below it, so the run's 'c' is skipped.
    assert "raw-data/c" not in listing
    # A rerun changes nothing.
    again = ingest.ingest_archives(manifest, web, root)
    assert snapshot(again) == listing


def test_strict_run_writes_nothing_on_a_failed_fetch(spark, scratch):
    root = os.path.join(scratch, "store")
    make_store(spark, root, STORE)
    web, manifest = frames(spark)
    before = {r.object_key: r.sha256 for r in store.list_objects(spark, root, digest=True).collect()}
    with pytest.raises(ingest.LandingError, match="request"):
        ingest.ingest_archives(manifest, web, root, strict=True)
    after = {r.object_key: r.sha256 for r in store.list_objects(spark, root, digest=True).collect()}
    assert before == after
    good = manifest.where(F.col("request_id").isin(1, 3))
    result = ingest.ingest_archives(good, web, root, strict=True)
    assert snapshot(result)["raw-data/a"][2] == hashlib.sha256(b"three").hexdigest()
    with pytest.raises(ingest.LandingError, match="unreadable"):
        ingest.ingest_archives(manifest.where(F.col("request_id") == 5), web, root, strict=True)


def test_one_url(spark, scratch):
    root = os.path.join(scratch, "store")
    web, _ = frames(spark)
    listing = snapshot(ingest.ingest_one_url(spark, "http://w.test/one.zip", web, root))
    assert set(listing) == {"raw-data/d/a.txt", "raw-data/a", "raw-data/b"}
    for url in (None, "  ", "http://w.test/404.zip", "http://w.test/bad.zip", "http://w.test/nowhere"):
        with pytest.raises(ingest.LandingError):
            ingest.ingest_one_url(spark, url, web, os.path.join(scratch, "other"))


def test_workload_tables_and_resume(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.001"
    requests, web_rows, patient = model_inputs(folder)
    run = bf.Run(requests, web_rows, patient)
    run.land()
    expected = run.listing()
    manifest = spark.read.parquet(f"{folder}/fetch_requests.parquet")
    web = spark.read.parquet(f"{folder}/remote_files.parquet")
    # A store left by a stopped run: half the final keys, some with earlier bytes.
    root = os.path.join(scratch, "store")
    partial = list(patient.items())
    for i, (key, w) in enumerate(sorted(run.last_writes().items())):
        if i % 3 == 0 and key in expected:
            partial.append((key, w[2]))
        elif i % 3 == 1 and key in expected:
            partial.append((key, b"bytes of an earlier write"))
    make_store(spark, root, [(k, v) for k, v in dict(partial).items()])
    os.makedirs(os.path.join(root, store.RESERVED), exist_ok=True)
    with open(os.path.join(root, store.RESERVED, "interrupted"), "wb") as fh:
        fh.write(b"half")
    assert snapshot(ingest.resume_ingest(manifest, web, root)) == expected
    assert snapshot(ingest.resume_ingest(manifest, web, root)) == expected


def test_land_stored_archives(spark, scratch):
    folder = os.path.join(scratch, "archives")
    os.makedirs(folder)
    named = {}
    for url, status, body in WEB:
        if status == 200 and body is not None:
            name = hashlib.sha256(url.encode()).hexdigest() + ".zip"
            named[name] = body
            with open(os.path.join(folder, name), "wb") as fh:
                fh.write(body)
    with open(os.path.join(folder, "0" * 64 + ".zip"), "wb") as fh:
        pass
    named["0" * 64 + ".zip"] = b""
    reqs = [{"request_id": i, "url": n, "requested_at": 0} for i, n in enumerate(sorted(named))]
    web = {n: {"status_code": 200, "body": b} for n, b in named.items()}
    run = bf.Run(reqs, web, {})
    run.land()
    root = os.path.join(scratch, "store")
    result = ingest.land_stored_archives(spark, folder, root)
    assert snapshot(result) == run.listing()
    names = sorted(named)
    got = sorted(map(repr, ((r.url, r.stage, r.member_index, r.member_name) for r in result.errors.collect())))
    assert got == sorted(repr((names[rid], stage, index, name)) for rid, stage, _, index, name in run.errors)
    assert {stage for _, stage, *_ in run.errors} == {"archive", "member", "key"}


def test_stored_archives_report_every_file_not_written(spark, scratch):
    folder = os.path.join(scratch, "archives")
    os.makedirs(folder)
    for name, members in (("a.zip", ["x", "../up"]), ("b.zip", ["x/below", "n" * 300])):
        with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
            for member in members:
                z.writestr(member, member)
    errors = ingest.land_stored_archives(spark, folder, os.path.join(scratch, "store")).errors
    got = {(r.url, r.stage, r.member_index) for r in errors.collect()}
    assert got == {("a.zip", "key", 1), ("b.zip", "key", 0), ("b.zip", "key", 1)}


def test_unchanged_urls_are_told_by_tags_or_else_by_length_and_time(spark):
    state = "url string, etag string, content_length long, last_modified string"
    now = [("tag", 'W/"1"', 1, None), ("new tag", '"2"', 5, "t"), ("length", None, 5, "t"), ("no time", None, 5, None), ("unlogged", '"1"', 5, "t")]
    then = [("tag", '"1"', 9, "t", 2), ("tag", '"0"', 9, "t", 1), ("new tag", '"1"', 5, "t", 1), ("length", '"1"', 5, "t", 1), ("no time", None, 5, None, 1), ("gone", '"1"', 5, "t", 1)]
    found = ingest.unchanged_urls(spark.createDataFrame(now, state), spark.createDataFrame(then, state + ", downloaded_at int"))
    assert {r.url for r in found.collect()} == {"tag", "length"}


def test_refresh_downloads_only_what_changed(spark, scratch):
    web, manifest = frames(spark)
    root, log_path = os.path.join(scratch, "store"), os.path.join(scratch, "log")
    make_store(spark, root, STORE)
    state = "url string, etag string, content_length long, last_modified timestamp"
    headers = spark.createDataFrame([(u, f'"{u}"', 1, None) for u, _, _ in WEB], state)
    log = headers.where(F.col("url").endswith("/one.zip")).withColumn("downloaded_at", F.lit(T0))
    result = ingest.refresh_archives(manifest, web, headers, log, root, log_path)
    run = bf.Run(
        [{"request_id": r, "url": u, "requested_at": h} for r, u, h in MANIFEST if u != WEB[0][0]],
        {u: {"status_code": s, "body": b} for u, s, b in WEB},
        dict(STORE),
    )
    run.land()
    assert snapshot(result) == run.listing()
    logged = spark.read.parquet(log_path)
    assert {r.url.rsplit("/", 1)[1] for r in logged.collect()} == {"two.zip", "three.zip", "crc.zip"}
    again = ingest.refresh_archives(manifest, web, headers, log.unionByName(logged), root, log_path + "-2")
    assert again.writes.count() == 0 and snapshot(again) == run.listing()
