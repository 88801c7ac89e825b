"""Inventory totals and request checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from landfall.operators import inventory
from landfall.plans import jobs, jobs_sql
from tablerows import duck


def normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else (v.isoformat()[:19] if hasattr(v, "isoformat") else v) for v in r))
    return sorted(out, key=repr)


CASES = [
    ("inventory_totals", jobs.inventory_totals, jobs_sql.INVENTORY_TOTALS_SQL),
    ("container_totals", jobs.container_totals, jobs_sql.CONTAINER_TOTALS_SQL),
    ("prefix_totals", jobs.prefix_totals, jobs_sql.PREFIX_TOTALS_SQL),
    ("validate_requests", jobs.validate_requests, jobs_sql.VALIDATE_REQUESTS_SQL),
    ("fetch_urls", jobs.fetch_urls, jobs_sql.FETCH_URLS_SQL),
    ("split_by_status", jobs.split_by_status, jobs_sql.SPLIT_BY_STATUS_SQL),
    ("fetch_status_counts", jobs.fetch_status_counts, jobs_sql.FETCH_STATUS_COUNTS_SQL),
    ("failed_url_history", jobs.failed_url_history, jobs_sql.FAILED_URL_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    con = duck(folder)
    for name, job, sql in CASES:
        got = normalise(job(spark, folder).collect())
        exp = normalise(con.execute(sql).fetchall())
        assert got == exp, name


def test_empty_listing_totals(spark):
    empty = spark.createDataFrame([], "container string, blob_name string, size_bytes long")
    assert [tuple(r) for r in inventory.inventory_totals(empty).collect()] == [(0, 0, 0.0)]
    containers = spark.createDataFrame([("a",), ("b",)], "container string")
    got = sorted(tuple(r) for r in inventory.container_totals(empty, containers).collect())
    assert got == [("a", 0, 0, 0.0), ("b", 0, 0, 0.0)]


def test_repeated_pages_count_once(spark):
    listing = spark.createDataFrame(
        [("c", "x/a", 40000), ("c", "x/a", 40000)] + [("c", f"y/{i}", 40000) for i in range(30)] + [("gone", "z", 5)],
        "container string, blob_name string, size_bytes long",
    )
    containers = spark.createDataFrame([("c",), ("empty",)], "container string")
    got = {r.container: tuple(r)[1:] for r in inventory.container_totals(listing, containers).collect()}
    assert got == {"c": (31, 31 * 40000, 1.2), "empty": (0, 0, 0.0)}
    prefixes = {(r.container, r.top_folder): r.file_count for r in inventory.prefix_totals(listing).collect()}
    assert prefixes == {("c", "x"): 1, ("c", "y"): 30, ("gone", "z"): 1}
