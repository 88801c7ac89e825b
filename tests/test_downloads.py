"""Downloads into files: streams, broken connections, pieces kept for a later run, large archives."""

from __future__ import annotations

import hashlib
import io
import os
import sys
import urllib.request

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from landfall.operators import archives, fetch
from landfall.plans import ingest
from landfall.sources import downloads, store
from zipfixtures import corrupt_member, make_zip

#: Tasks get the made-up webs below by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
BODY = os.urandom(100_000)
ZIPPED = make_zip([("a", b"one"), ("b", BODY)])


class Answer(io.BytesIO):
    """A made-up response that breaks off after some bytes."""

    def __init__(self, data, status, headers, most=None):
        super().__init__(data)
        self.status, self.headers, self.most = status, headers, most

    def read(self, size=-1):
        if self.most is not None and self.tell() >= self.most:
            raise ConnectionError("connection reset")
        return super().read(min(size, self.most - self.tell()) if self.most is not None else size)


def _serve(monkeypatch, tag, later_tag=None):
    """Serves BODY, breaking off at the first request; returns the ranges asked for."""
    asked = []

    def urlopen(request, timeout):
        asked.append(request.get_header("Range"))
        start = int((asked[-1] or "bytes=0-")[6:-1])
        if start and later_tag is None:
            return Answer(BODY[start:], 206, {"ETag": tag})
        return Answer(BODY, 200, {"ETag": tag, "Content-Length": str(len(BODY))}, 30_000)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return asked


def _read(url, **options):
    status, body, failure = fetch.http_download(timeout=1, **options)(url)
    assert (status, failure) == (200, None)
    return b"".join(iter(lambda: body.read(7_000), b""))


def test_a_broken_connection_goes_on_where_it_stopped(monkeypatch):
    asked = _serve(monkeypatch, '"v1"')
    assert _read("http://made-up.test/x") == BODY
    assert asked == [None, "bytes=30000-"]


@pytest.mark.parametrize(("tag", "later"), [('W/"v1"', None), (None, None), ('"v1"', '"v2"')])
def test_content_that_may_have_changed_is_not_continued(monkeypatch, tag, later):
    _serve(monkeypatch, tag, later)
    with pytest.raises(ConnectionError):
        _read("http://made-up.test/x")


def _answer(url):
    """A made-up web of streams."""
    if url.endswith("/broken"):
        return 200, Answer(BODY, 200, {}, 10), None
    if url.endswith("/missing"):
        return 404, b"no", None
    return 200, io.BytesIO(ZIPPED), None


def test_streamed_bodies_are_landed(spark, scratch):
    rows = [(1, "http://made-up.test/zip"), (2, "http://made-up.test/broken"), (3, "http://made-up.test/missing"), (4, " ")]
    manifest = spark.createDataFrame(rows, "request_id long, url string").withColumn("requested_at", F.current_timestamp())
    result = ingest.ingest_archives(manifest, _answer, f"{scratch}/store")
    assert {r.object_key: r.sha256 for r in result.listing.collect()} == {
        "raw-data/a": hashlib.sha256(b"one").hexdigest(),
        "raw-data/b": hashlib.sha256(BODY).hexdigest(),
    }
    assert {(r.request_id, r.stage, r.status_code) for r in result.errors.collect()} == {(2, "fetch", None), (3, "fetch", 404), (4, "request", None)}
    got = {r.request_id: r.body_bytes for r in fetch.fetch_urls(manifest, _answer).collect()}
    assert got[1] > len(BODY) and got[3] == 2 and got[2] is None


def test_no_row_holds_a_body_and_written_objects_are_not_read_again(spark, scratch, monkeypatch):
    web = spark.createDataFrame([("u", 200, bytearray(make_zip([("a", b"one")])), None)], fetch.RESPONSE_SCHEMA)
    manifest = spark.createDataFrame([(1, "u")], "request_id long, url string").withColumn("requested_at", F.current_timestamp())
    landing = ingest.Landing(manifest, web, folder=f"{scratch}/bodies", durable=True)
    assert "body" not in landing.responses.columns + landing.archives.columns
    monkeypatch.setattr(store, "walk_tree", lambda *_: pytest.fail("the store was listed"))
    result = ingest.land(landing, f"{scratch}/store")
    assert result.errors.count() == 0
    monkeypatch.undo()
    with open(f"{scratch}/store/raw-data/a", "wb") as changed:  # of the same length, so only reading would tell
        changed.write(b"two")
    assert [r.sha256 for r in result.listing.collect()] == [hashlib.sha256(b"one").hexdigest()]


def test_a_large_archive_is_read_by_several_tasks(spark, scratch):
    members = [("d/", None), *((f"f{i % 7}", bytes([i]) * (1000 + i)) for i in range(40)), ("empty", b""), ("bad", b"damaged" * 50)]
    bodies = {"large": corrupt_member(make_zip(members), "bad"), "small": make_zip([("x", b"1"), ("x", b"2")]), "none": b"no archive", "empty": make_zip([]), "nothing": b""}
    for name, body in bodies.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(body)
    paths = spark.createDataFrame([(name, name) for name in bodies], "url string, path string")
    whole = archives.scan_stored_archives(paths, scratch).collect()
    split = archives.scan_stored_archives(paths, scratch, most_bytes=5_000).collect()
    assert sorted(map(repr, split)) == sorted(map(repr, whole)) and len(split) == len(members) + 7
    assert {r.url for r in split if r.archive_error} == {"none", "nothing"}


def test_later_runs_fetch_only_what_is_missing(spark, scratch):
    served = f"{scratch}/served"
    putter = store.Putter(served)
    targets = [("same", '"1"', len(BODY)), ("new", '"2"', len(BODY) + 1), ("weak", 'W/"1"', None), ("untagged", None, 5), ("gone", '"1"', 1)]
    for url, *_ in targets[:-1]:
        putter.put(downloads.body_path(url), downloads._fill(iter([BODY])))
    opener = downloads.stored_bodies(served)

    def broken(url, start):
        body = opener(url, start)
        return Answer(body.read(), 200, {}, 40_000)

    table = spark.createDataFrame(targets, "url string, etag string, content_length long")
    folder = f"{scratch}/downloads"
    stopped = {r.url: r for r in downloads.finish_downloads(table, broken, folder).collect()}
    assert all(r.failure and r.size_bytes is None for r in stopped.values())
    changed = table.withColumn("etag", F.when(F.col("url") == "new", F.lit('"3"')).otherwise(F.col("etag")))
    done = {r.url: r for r in downloads.finish_downloads(changed, opener, folder).collect()}
    digest = hashlib.sha256(BODY).hexdigest()
    assert {u: (r.resumed, r.fetched_bytes, r.complete) for u, r in done.items() if r.sha256 == digest} == {
        "same": (True, 60_000, True),
        "new": (False, 100_000, False),
        "weak": (False, 100_000, None),
        "untagged": (False, 100_000, False),
    }
    assert done["gone"].failure
    for url in ("same", "new", "weak", "untagged"):
        with open(f"{folder}/{downloads.body_path(url)}", "rb") as body:
            assert body.read() == BODY
