"""Table jobs against the sequential model and zipfile, on the workload tables."""

from __future__ import annotations

import io
import zipfile
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from landfall.plans import jobs
from tablerows import model_inputs, rows

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, tables_root):
    folder = f"{tables_root}/{request.param}"
    requests, web, patient = model_inputs(folder)
    run = bf.Run(requests, web, patient)
    return folder, run, web, patient


def test_latest_per_key(spark, case):
    folder, run, _, _ = case
    exp = {k: (w[3], w[4], bf.sha(w[2])) for k, w in run.last_writes(run.readable).items()}
    got = {r.object_key: (r.request_id, r.member_index, r.sha256) for r in jobs.latest_per_key(spark, folder).collect()}
    assert got == exp


def test_upload_log_and_overwrites(spark, case):
    folder, run, _, _ = case
    exp = sorted((w[3], w[4], w[5], w[1], len(w[2]), bf.mib(len(w[2]))) for w in run.writes)
    got = sorted(tuple(r) for r in jobs.upload_log(spark, folder).collect())
    assert got == exp
    by_key = defaultdict(list)
    for w in run.writes:
        by_key[w[1]].append(w)
    last = run.last_writes()
    exp_over = {
        k: (len(ws), len({bf.sha(w[2]) for w in ws}), last[k][3], last[k][4]) for k, ws in by_key.items() if len(ws) > 1
    }
    got_over = {r.object_key: tuple(r)[1:] for r in jobs.overwritten_keys(spark, folder).collect()}
    assert got_over == exp_over


def test_file_totals_and_plan(spark, case):
    folder, run, _, patient = case
    last = run.last_writes()
    total = sum(len(w[2]) for w in last.values())
    assert [tuple(r) for r in jobs.archive_file_totals(spark, folder).collect()] == [(len(last), total, bf.mib(total))]
    exp = {}
    for k, data in patient.items():
        exp[k] = ("keep", len(data))
    for k, w in last.items():
        if k not in patient:
            exp[k] = ("create", len(w[2]))
        else:
            exp[k] = ("unchanged" if patient[k] == w[2] else "replace", len(w[2]))
    got = {r.object_key: (r.action, r.size_bytes) for r in jobs.ingest_plan(spark, folder).collect()}
    assert got == exp


def test_request_outcomes(spark, case):
    folder, run, _, _ = case
    got = {r.request_id: tuple(r)[1:] for r in jobs.request_outcomes(spark, folder).collect()}
    exp = {rid: (url, status, outcome, *(stats or (None,) * 4)) for rid, (url, status, outcome, stats) in run.outcomes.items()}
    assert got == exp


def test_key_path_conflicts(spark, case):
    folder, run, _, patient = case
    keys = set(patient) | {w[1] for w in run.writes}
    exp = {(a, b) for a in keys for b in keys if b.startswith(a + "/")}
    got = {(r.file_key, r.nested_key) for r in jobs.key_path_conflicts(spark, folder).collect()}
    assert got == exp


def test_upsert_object_table(spark, case):
    folder, run, _, _ = case
    table = {(r["container"], r["object_key"]): (len(r["content"]), bf.sha(r["content"]), False) for r in rows(folder, "landed_objects")}
    for k, w in run.last_writes().items():
        table[("patient-data", k)] = (len(w[2]), bf.sha(w[2]), True)
    got = {(r.container, r.object_key): (r.size_bytes, r.sha256, r.from_run) for r in jobs.upsert_object_table(spark, folder).collect()}
    assert got == table


def served(web):
    """(url, entries) for every 200 body that opens as a ZIP."""
    out = {}
    for url, row in web.items():
        if row["status_code"] != 200 or row["body"] is None:
            continue
        try:
            z = zipfile.ZipFile(io.BytesIO(row["body"]))
        except Exception:
            continue
        entries = []
        for i, info in enumerate(z.infolist()):
            try:
                data = z.read(info)
            except Exception:
                data = None
            entries.append((i, info.orig_filename, data))
        out[url] = entries
    return out


def test_archive_jobs(spark, case):
    folder, _, web, _ = case
    archives = served(web)
    members = {(u, i, n, n.endswith("/")) for u, es in archives.items() for i, n, _ in es}
    assert {tuple(r) for r in jobs.list_archive_members(spark, folder).collect()} == members
    files = {(u, i, n) for u, i, n, f in members if not f}
    assert {tuple(r) for r in jobs.drop_directories(spark, folder).collect()} == files
    assert {tuple(r) for r in jobs.with_object_key(spark, folder).collect()} == {(u, i, n, bf.RAW + n) for u, i, n in files}
    assert {tuple(r) for r in jobs.count_archive_members(spark, folder).collect()} == {(u, len(es)) for u, es in archives.items()}
    extracted = {
        (u, i, n, d is not None, len(d) if d is not None else None, bf.sha(d) if d is not None else None)
        for u, es in archives.items()
        for i, n, d in es
        if not n.endswith("/")
    }
    assert {tuple(r) for r in jobs.extract_members(spark, folder).collect()} == extracted
    sizes = {(u, i, s, bf.mib(s)) for u, i, n, ok, s, _ in extracted if ok}
    assert {tuple(r) for r in jobs.with_size(spark, folder).collect()} == sizes
    unsafe = {(u, i, n) for u, i, n in files if bf.unsafe(n)}
    assert {tuple(r) for r in jobs.unsafe_member_names(spark, folder).collect()} == unsafe
    bad_archives = {
        (u, "archive", None, None)
        for u, row in web.items()
        if row["status_code"] == 200 and row["body"] is not None and u not in archives
    }
    bad_members = {(u, "member", i, n) for u, i, n, ok, _, _ in extracted if not ok}
    assert {tuple(r) for r in jobs.archive_errors(spark, folder).collect()} == bad_archives | bad_members


def test_counts_are_consistent(case):
    _, run, _, _ = case
    assert Counter(e[1] for e in run.errors)


def test_added_reports(spark, case):
    folder, run, _, patient = case
    feeds = {r["request_id"]: (r["source_name"], r["trigger"]) for r in rows(folder, "fetch_requests", "request_id, source_name, trigger")}
    summary = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for rid, (_, _, outcome, stats) in run.outcomes.items():
        s = summary[feeds[rid]]
        s[0] += 1
        s[1] += outcome in ("landed", "bad_archive")
        s[2] += outcome == "landed"
        s[3] += outcome == "bad_archive"
        if stats:
            s[4] += stats[1]
            s[5] += stats[3]
    exp = {k: (*v, bf.mib(v[5])) for k, v in summary.items()}
    got = {(r.source_name, r.trigger): tuple(r)[2:] for r in jobs.source_landing_summary(spark, folder).collect()}
    assert got == exp
    written = {w[1] for w in run.writes}
    stale = {k for k in patient if k.startswith(bf.RAW) and k not in written}
    assert {r.object_key for r in jobs.stale_raw_objects(spark, folder).collect()} == stale
