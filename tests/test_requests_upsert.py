"""Manifest checks and object-table merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from landfall.operators.requests import ManifestSchemaError, validate_requests, write_validated
from landfall.operators.upsert import upsert

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "request_id long, url string, source_name string, trigger string, requested_at timestamp"


def test_validate_refuses_bad_schema(spark):
    wrong = spark.createDataFrame([(1, "u", T0)], "request_id int, url string, requested_at timestamp")
    with pytest.raises(ManifestSchemaError, match="request_id is int"):
        validate_requests(wrong)


def test_validate_and_quarantine(spark, scratch):
    rows = [
        (1, "https://a.test/x.zip", None, "manual", T0),
        (1, "https://a.test/x.zip", None, "manual", T0),
        (2, None, None, "retry", T0),
        (3, " \t", None, "retry", T0),
        (4, "HTTPS://A.TEST/X.ZIP ", None, "retry", T0),
        (5, "", None, "retry", T0),
    ]
    validated = validate_requests(spark.createDataFrame(rows, SCHEMA))
    got = {r.request_id: (r.valid, r.reason) for r in validated.collect()}
    assert got == {1: (True, None), 2: (False, "missing_url"), 3: (False, "blank_url"), 4: (True, None), 5: (False, "blank_url")}
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    write_validated(validated, clean, quarantine)
    assert sorted(r.request_id for r in spark.read.parquet(clean).collect()) == [1, 4]
    assert sorted((r.request_id, r.reason) for r in spark.read.parquet(quarantine).collect()) == [
        (2, "missing_url"),
        (3, "blank_url"),
        (5, "blank_url"),
    ]


def test_upsert_replaces_adds_keeps_and_is_idempotent(spark):
    cols = "container string, object_key string, size_bytes long, sha256 string"
    target = spark.createDataFrame([("p", "a", 1, "x"), ("p", "b", 2, "y"), ("q", "a", 3, "z")], cols)
    run = spark.createDataFrame([("p", "a", 1, "x"), ("p", "c", 5, "w")], cols)
    once = upsert(target, run)
    got = {(r.container, r.object_key): tuple(r)[2:] for r in once.collect()}
    assert got == {
        ("p", "a"): (1, "x", True),
        ("p", "b"): (2, "y", False),
        ("q", "a"): (3, "z", False),
        ("p", "c"): (5, "w", True),
    }
    twice = {(r.container, r.object_key): tuple(r)[2:] for r in upsert(once.drop("from_run"), run).collect()}
    assert twice == got
