"""A sequential, single-process model of a landing run, for checking the Spark jobs.

It follows the rules one request and one member at a time, exactly as a
script would, so it is slow and only meant for the small test tables.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile

RAW = "raw-data/"


def blank(url):
    return url is None or re.fullmatch(r"[ \t\n\x0b\f\r]*", url) is not None


def unsafe(name):
    return any(s in ("", ".", "..") for s in name.split("/"))


def mib(n):
    return round(n / 1048576, 1) if n is not None else None


def sha(data):
    return hashlib.sha256(data).hexdigest()


def distinct_requests(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["request_id"], r)
    return list(seen.values())


def read_archive(body):
    """[(index, name, data or None)] or None when the body is not a ZIP."""
    try:
        z = zipfile.ZipFile(io.BytesIO(body))
    except Exception:
        return None
    out = []
    for index, info in enumerate(z.infolist()):
        try:
            data = z.read(info)
        except Exception:
            data = None
        out.append((index, info.orig_filename, data))
    return out


def clashes(key, keys):
    return any(k.startswith(key + "/") or key.startswith(k + "/") for k in keys)


class Run:
    """Sequential landing over request rows, a url->row web and a store dict."""

    def __init__(self, requests, web, store):
        self.requests = distinct_requests(requests)
        self.web = web
        self.store = dict(store)
        self.errors = []
        self.writes = []
        self.readable = []
        self.outcomes = {}
        for r in sorted(self.requests, key=lambda r: (r["requested_at"], r["request_id"])):
            self._request(r)

    def _request(self, r):
        url = r["url"]
        rid = r["request_id"]
        if blank(url):
            self.errors.append((rid, "request", None, None, None))
            self.outcomes[rid] = (url, None, "invalid_url", None)
            return
        resp = self.web.get(url)
        if resp is None or resp["status_code"] is None:
            self.errors.append((rid, "fetch", None, None, None))
            self.outcomes[rid] = (url, None, "transport_failure", None)
            return
        if resp["status_code"] != 200:
            self.errors.append((rid, "fetch", resp["status_code"], None, None))
            self.outcomes[rid] = (url, resp["status_code"], "rejected", None)
            return
        members = read_archive(resp["body"] or b"")
        if members is None:
            self.errors.append((rid, "archive", 200, None, None))
            self.outcomes[rid] = (url, 200, "bad_archive", None)
            return
        files = [m for m in members if not m[1].endswith("/")]
        stats = (
            len(members),
            len(files),
            sum(1 for m in files if m[2] is None),
            sum(len(m[2]) for m in files if m[2] is not None),
        )
        self.outcomes[rid] = (url, 200, "landed", stats)
        for index, name, data in files:
            if data is not None:
                self.readable.append(((r["requested_at"], rid, index), RAW + name, data, rid, index, name))
            if data is None:
                self.errors.append((rid, "member", 200, index, name))
            elif unsafe(name):
                self.errors.append((rid, "key", 200, index, name))
            else:
                self.writes.append(((r["requested_at"], rid, index), RAW + name, data, rid, index, name))

    def last_writes(self, writes=None):
        last = {}
        for w in self.writes if writes is None else writes:
            if w[1] not in last or w[0] > last[w[1]][0]:
                last[w[1]] = w
        return last

    def land(self):
        keys = set(self.store)
        for w in sorted(self.last_writes().values(), key=lambda w: w[0]):
            if w[1] not in keys and clashes(w[1], keys):
                self.errors.append((w[3], "key", 200, w[4], w[5]))
                continue
            self.store[w[1]] = w[2]
            keys.add(w[1])
        return self.store

    def listing(self):
        return {k: (len(v), mib(len(v)), sha(v)) for k, v in self.store.items()}


def file_lines(data):
    """Lines as bytes, ended by LF or CR LF."""
    parts = data.split(b"\n")
    ended = [p[:-1] if p.endswith(b"\r") else p for p in parts[:-1]]
    return ended + ([parts[-1]] if parts[-1] else [])


def text_or_none(line):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def visits(store, fields):
    """(visit rows, places of lines that do not fit) of every encounter file under raw-data/."""
    found, refused = [], []
    for key, data in store.items():
        lines = file_lines(data)
        if not key.startswith(RAW) or not lines or lines[0] != ",".join(fields).encode():
            continue
        for number, line in enumerate(lines[1:], 2):
            values = (text_or_none(line) or "").split(",")
            row = [None if v in ("", "?") else v for v in values]
            for i, kind in enumerate(fields.values()):
                if kind == "bigint" and len(row) == len(fields) and row[i] is not None:
                    good = re.fullmatch("[0-9]+", row[i]) and int(row[i]) < 1 << 63
                    row[i] = int(row[i]) if good else "bad"
            fits = len(row) == len(fields) and not any(
                v == "bad" for v, kind in zip(row, fields.values()) if kind == "bigint"
            )
            if text_or_none(line) is None or not fits:
                refused.append((key, number))
            else:
                found.append((key, number, *row))
    return found, refused


def labels(store):
    """{(folder, field, code): label} of every code list under raw-data/."""
    found = {}
    for key, data in store.items():
        folder, _, name = key.rpartition("/")
        if not key.startswith(RAW) or name != "id_mapping.csv":
            continue
        field = None
        for line in map(text_or_none, file_lines(data)):
            if line == "code,description":
                field = "admit_kind"
            elif line == "code,discharge description":
                field = "discharge_kind"
            elif field and line and re.match("[0-9]+,", line):
                code, _, label = line.partition(",")
                found.setdefault((folder, field, int(code)), label)
    return found


def rates(rows, fields):
    """{(attribute, value): (visits, readmitted)} over distinct visits."""
    found = {}
    for row in {r[2:] for r in rows}:
        for name, value in list(zip(fields, row))[2:-1]:
            n, back = found.get((name, value if value is None else str(value)), (0, 0))
            found[name, value if value is None else str(value)] = (n + 1, back + (row[-1] == "within_30d"))
    return found
