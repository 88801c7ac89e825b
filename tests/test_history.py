"""Visit histories and column profiles over releases of invented encounter files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from landfall.operators import fetch, profiles
from landfall.operators.encounters import VISIT_FIELDS
from landfall.plans import history
from landfall.plans.landing import Landing
from landfall.sources import store
from test_encounters import HEAD, visit
from zipfixtures import make_zip

T0 = dt.datetime(2026, 1, 1)


def lines(*visits):
    return b"\n".join([HEAD, *visits])


#: Releases of a.csv, by the hour of the request and its number.
RELEASES = {
    "one": lines(visit(1), visit(2), visit(2)),
    "two": lines(visit(2), visit(3), visit(1, sex="?")),
    "none": b"no visits here",
}
REQUESTS = [(1, "one", 1), (2, "two", 2), (3, "one", 2), (4, "two", 3), (5, "two", 4), (6, "none", 5), (7, "two", 6), (8, "gone", 7)]


def test_history_holds_the_visits_of_every_time(spark, scratch):
    bodies = {name: make_zip([("a.csv", b"older"), ("a.csv", data), (f"{name}/b.csv", lines(visit(9)))]) for name, data in RELEASES.items()}
    web = spark.createDataFrame([(u, 200, bytearray(b), None) for u, b in bodies.items()], fetch.RESPONSE_SCHEMA)
    rows = [(r, u, T0 + dt.timedelta(hours=h)) for r, u, h in REQUESTS]
    manifest = spark.createDataFrame(rows, "request_id long, url string, requested_at timestamp")
    found = history.visit_history(manifest, web, f"{scratch}/history").collect()
    assert found[0].__fields__ == ["object_key", "valid_from", "valid_to", *VISIT_FIELDS]
    for hour in range(9):
        now, held = T0 + dt.timedelta(hours=hour), defaultdict(set)
        for request, url, at in sorted(REQUESTS, key=lambda r: (r[2], r[0])):
            if at <= hour and url in bodies:
                held["raw-data/a.csv"] = {v[2:] for v in bf.visits({"raw-data/a.csv": RELEASES[url]}, VISIT_FIELDS)[0]}
                held[f"raw-data/{url}/b.csv"] = {v[2:] for v in bf.visits({"raw-data/b.csv": lines(visit(9))}, VISIT_FIELDS)[0]}
        got = defaultdict(set)
        for r in found:
            if r.valid_from <= now and (r.valid_to is None or r.valid_to > now):
                assert tuple(r)[3:] not in got[r.object_key]
                got[r.object_key].add(tuple(r)[3:])
        assert dict(got) == {k: v for k, v in held.items() if v}
    # Visit 2 stays from the first release on, until a release without visits.
    assert sorted(r.valid_from.hour for r in found if r.visit_id == 2) == [1, 6]


def test_only_contents_that_a_key_held_are_parsed(spark, scratch):
    body = make_zip([("a.csv", lines(visit(5))), ("a.csv", lines(visit(1)))])  # the second replaces the first at once
    web = spark.createDataFrame([("one", 200, bytearray(body), None)], fetch.RESPONSE_SCHEMA)
    manifest = spark.createDataFrame([(1, "one", T0)], "request_id long, url string, requested_at timestamp")
    landing = Landing(manifest, web, durable=True, folder=f"{scratch}/bodies")
    visits = history.visits_by_content(landing, history.content_changes(landing).select("sha256"))
    assert [r.visit_id for r in visits.collect()] == [1]


def _write(spark, root, files):
    store.write_objects(spark.createDataFrame(list(files.items()), "object_key string, content binary"), root).collect()


def _check(found, files):
    rows = bf.visits(files, VISIT_FIELDS)[0]
    assert [r.column_name for r in sorted(found, key=lambda r: list(VISIT_FIELDS).index(r.column_name))] == list(VISIT_FIELDS)
    for r in found:
        column = [v[2 + list(VISIT_FIELDS).index(r.column_name)] for v in rows]
        values = sorted(v for v in column if v is not None)
        assert (r.row_count, r.null_count) == (len(rows), len(rows) - len(values))
        assert r.distinct_count == pytest.approx(len(set(values)), rel=0.05)
        if VISIT_FIELDS[r.column_name] == "bigint" and values:
            assert (r.min_value, r.max_value) == (values[0], values[-1])
            for value, rank in ((r.q25, 0.25), (r.median, 0.5), (r.q75, 0.75)):
                assert value in values
                assert sum(v < value for v in values) <= (rank + 0.01) * len(values)
                assert sum(v > value for v in values) <= (1.01 - rank) * len(values)
        else:
            assert (r.min_value, r.q25, r.median, r.q75, r.max_value) == (None,) * 5


def test_profiles_grow_with_the_store(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    files = {f"raw-data/{k}.csv": lines(*(visit(k * 500 + i, stay_days=str(i % 17), sex="?", patient_ref=str(i * i)) for i in range(500))) for k in range(5)}
    _write(spark, root, files | {"raw-data/readme": b"text"})
    first = profiles.update_profiles(store.list_objects(spark, root, digest=True), root, None, f"{scratch}/first")
    _check(profiles.merge_profiles(first).collect(), files)
    more = {"raw-data/1.csv": lines(visit(7, lab_tests="?")), "raw-data/new.csv": lines(*map(visit, range(40)))}
    _write(spark, root, more)
    read = []
    load = profiles.load_encounters
    monkeypatch.setattr(profiles, "load_encounters", lambda objects, where: read.extend(r.object_key for r in objects.collect()) or load(objects, where))
    second = profiles.update_profiles(store.list_objects(spark, root, digest=True), root, first, f"{scratch}/second")
    _check(profiles.merge_profiles(second).collect(), files | more)
    assert sorted(read) == sorted(more)
    nothing = profiles.merge_profiles(second.where(F.lit(False))).collect()
    assert len(nothing) == len(VISIT_FIELDS) and all(r.row_count == r.distinct_count == 0 for r in nothing)
