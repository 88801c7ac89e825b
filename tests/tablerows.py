"""Read the workload tables into Python rows for the brute-force model."""

from __future__ import annotations

import math

import duckdb


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(folder: str, table: str, columns: str = "*"):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {columns} FROM '{folder}/{table}.parquet'")
    names = [d[0] for d in cur.description]
    return [{n: _clean(v) for n, v in zip(names, r)} for r in cur.fetchall()]


def model_inputs(folder: str):
    """(requests, web by url, patient-data store) for bruteforce.Run."""
    requests = rows(folder, "fetch_requests", "request_id, url, requested_at")
    web = {r["url"]: r for r in rows(folder, "remote_files", "url, status_code, body")}
    patient = {
        r["object_key"]: r["content"]
        for r in rows(folder, "landed_objects", "container, object_key, content")
        if r["container"] == "patient-data"
    }
    return requests, web, patient


def duck(folder: str):
    """A DuckDB connection with the workload tables registered as views."""
    con = duckdb.connect()
    for t in ("storage_containers", "fetch_requests", "remote_files", "landed_objects", "blob_listing"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
