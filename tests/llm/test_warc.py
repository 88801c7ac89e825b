"""Archives survive the way to disk and back, and damage is noticed."""

from __future__ import annotations

import hashlib
import io
import random

import pytest

from landfall.llm import warc


def test_pages_round_trip(spark, scratch):
    r = random.Random(5)
    long = "<p>" + "é" * 100_000 + str(r.random()) + "</p>"
    pages = [(1, "http://a.test/\r\nx y", "<a>" * 50), (2, None, "<a>" * 50), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    pages += [(7, "u", long), (8, "u", long), (None, "u", "<a>" * 50), (9, "u", "\r\n\r\n" * 40)]
    pages += [(100 + i, "u", "<b>" * 40) for i in range(40)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, size int").repartition(3)
    archives = warc.write_archives(table, scratch)
    assert sum(x.records for x in archives.collect()) == len(pages)
    found = {x.record_id: x for x in warc.read_archives(archives, scratch).collect()}
    assert len(found) == len(pages)
    for key, _, html in pages:
        payload = (html or "").encode()
        same = [k for k, _, h in pages if h == html and k is not None]
        first = min(same) if len(payload) >= 100 else key
        row = found[f"urn:page:{'' if key is None else key}"]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        expected = ("response", None) if first == key else ("revisit", f"urn:page:{first}")
        assert (row.record_type, row.refers_to) == expected
    nothing = warc.write_archives(table.where("false"), scratch + "/none")
    assert warc.read_archives(nothing, scratch + "/none").count() == 0


def test_damaged_archives_are_refused():
    payload = b"x" * 300_000
    digest = hashlib.sha256(payload).hexdigest()
    good = warc.record("urn:page:1", "u", payload, len(payload), digest, None)
    assert [r[0] for r in warc.read_records(io.BytesIO(good + good))] == ["urn:page:1"] * 2
    wrong = warc.record("urn:page:1", "u", payload[:-1] + b"y", len(payload), digest, None)
    for damaged in (wrong, good[:-20], good + good[:50]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))
