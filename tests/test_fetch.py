"""Fetching through a response table and through a transport."""

from __future__ import annotations

import hashlib

from landfall.operators import fetch


def test_table_web_and_status_split(spark):
    web = spark.createDataFrame(
        [
            ("http://h.test/ok", 200, b"PK body", None),
            ("http://h.test/empty", 204, b"", None),
            ("http://h.test/part", 206, b"PK", None),
            ("http://h.test/gone", 404, b"<html>not found</html>", None),
            ("http://h.test/down", None, None, "read timed out"),
            ("   ", 200, b"blank url row", None),
        ],
        "url string, status_code int, body binary, failure string",
    )
    reqs = spark.createDataFrame(
        [
            (1, "http://h.test/ok"),
            (2, "http://h.test/empty"),
            (3, "http://h.test/part"),
            (4, "http://h.test/gone"),
            (5, "http://h.test/down"),
            (6, "HTTP://H.TEST/OK"),
            (7, " http://h.test/ok"),
            (8, None),
            (9, "   "),
            (10, "http://h.test/ok"),
        ],
        "request_id long, url string",
    )
    got = {r.request_id: r for r in fetch.fetch_urls(reqs, web).collect()}
    assert got[1].status_code == 200 and got[1].body_bytes == 7
    assert got[1].body_sha256 == hashlib.sha256(b"PK body").hexdigest()
    assert got[2].status_code == 204 and got[2].body_bytes == 0
    assert got[4].status_code == 404 and not got[4].transport_error
    for rid in (5, 6, 7, 8, 9):
        assert got[rid].status_code is None and got[rid].transport_error and got[rid].body_sha256 is None
    tagged = {r.request_id: r.accepted for r in fetch.tag_by_status(fetch.fetch_urls(reqs, web)).collect()}
    assert tagged == {1: True, 10: True, **{k: False for k in (2, 3, 4, 5, 6, 7, 8, 9)}}
    accepted, rejected = fetch.split_by_status(fetch.fetch_urls(reqs, web))
    assert accepted.count() + rejected.count() == 10
    counts = {r.status_code: (r.request_count, r.accepted) for r in fetch.fetch_status_counts(fetch.fetch_urls(reqs, web)).collect()}
    assert counts == {200: (2, True), 204: (1, False), 206: (1, False), 404: (1, False), None: (5, False)}


def test_transport_fetches_each_url_once(spark):
    def fake_transport(url):
        """A made-up web for the test: no network is used."""
        if url.endswith("/boom"):
            raise ConnectionError("connection refused")
        if url.endswith("/missing"):
            return 404, b"no", None
        return 200, ("body of " + url).encode(), None

    reqs = spark.createDataFrame(
        [(1, "http://x.test/a"), (2, "http://x.test/a"), (3, "http://x.test/boom"), (4, "http://x.test/missing"), (5, "")],
        "request_id long, url string",
    )
    resp = fetch.responses(reqs, fake_transport)
    assert resp.count() == 3
    got = {r.request_id: (r.status_code, r.transport_error) for r in fetch.fetch_urls(reqs, resp).collect()}
    assert got == {1: (200, False), 2: (200, False), 3: (None, True), 4: (404, False), 5: (None, True)}


def test_downloads_are_spread_and_each_url_is_fetched_once(spark, scratch):
    from landfall.operators import fetch

    def transport(url):
        import os
        import uuid

        from pyspark import TaskContext

        with open(os.path.join(scratch, uuid.uuid4().hex), "w") as out:
            out.write(url)
        return 200, str(TaskContext.get().partitionId()).encode(), None

    requests = spark.range(5000).selectExpr("id as request_id", "concat('http://made-up.test/', id % 1000) as url")
    got = fetch.responses(requests, transport)
    assert got.count() == 1000 and got.select("body").distinct().count() >= 4
    import os

    fetched = [open(os.path.join(scratch, name)).read() for name in os.listdir(scratch)]
    assert len(fetched) == len(set(fetched)) == 1000


def test_http_transport_keeps_statuses_and_reports_failures(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    from landfall.operators.fetch import http_transport

    class Answer(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        if "missing" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 404, "not found", {}, io.BytesIO(b"gone"))
        if "slow" in request.full_url:
            raise TimeoutError("timed out")
        return Answer(b"body")

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    get = http_transport(timeout=1)
    assert get("http://made-up.test/x") == (200, b"body", None)
    assert get("http://made-up.test/missing") == (404, b"gone", None)
    assert get("http://made-up.test/slow")[:2] == (None, None)
