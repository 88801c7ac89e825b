"""Encounter files against a line-by-line model, on an invented store with odd lines."""

from __future__ import annotations

import io

import pytest

import bruteforce as bf
from landfall.operators import encounters as enc
from landfall.session import materialize
from landfall.sources import lines, store

HEAD = ",".join(enc.VISIT_FIELDS).encode()


def visit(number, **changed):
    """A line of an invented visit."""
    values = {n: "7" if kind == "bigint" else f"{n}-ä" for n, kind in enc.VISIT_FIELDS.items()}
    return ",".join((values | {"visit_id": str(number), "readmit_window": "within_30d"} | changed).values()).encode()


STORE = {
    "raw-data/a/visits.csv": b"\r\n".join(
        [
            HEAD,
            visit(1),
            visit(2, admit_kind="?", sex="", discharge_kind="008"),
            visit(3, lab_tests="x"),
            visit(4, lab_tests=str(1 << 63)),
            visit(5, lab_tests=str((1 << 63) - 1), sex=" ? ", readmit_window="none"),
            visit(6, stay_days="7\u0085"),
            visit(7, stay_days=" 7"),
            visit(8) + b",",
            visit(9)[:-3] + b"\xff",
            b"",
            visit(1),
        ]
    ),
    "raw-data/a/id_mapping.csv": (
        b"5,before any section\ncode,description\n7,First, with comma \n07,Second\n,\nx,1\n\xff\n"
        b"code,discharge description\r\n8,\n7,Out\r\n99999999999999999999,Too large\n"
    ),
    "raw-data/.hidden": HEAD + b"\n" + visit(1) + b"\n",
    "raw-data/only head": HEAD,
    "raw-data/longer": HEAD + b",more\n" + visit(1),
    "raw-data/empty": b"",
    "curated/visits.csv": HEAD + b"\n" + visit(1),
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    rows = spark.createDataFrame([(k, bytearray(v)) for k, v in STORE.items()], "object_key string, content binary")
    materialize(store.write_objects(rows, root)).count()
    return store.list_objects(spark, root), root


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_pieces_hold_each_line_once(size):
    for data in (b"", b"\n", b"a", b"a\n\nbb\r\nccc\r", b"\r\n\n" + b"x" * 20 + b"\nend\n"):
        found = [line for at in range(0, len(data), size) for line in lines.piece_lines(io.BytesIO(data), at, size)]
        assert found == bf.file_lines(data)


def test_lines_are_numbered_across_pieces(spark, landed):
    objects, root = landed
    got = sorted((r.object_key, r.line_number, bytes(r.line)) for r in lines.read_lines(objects, root, piece_bytes=50).collect())
    assert got == sorted((k, n, x) for k, v in STORE.items() for n, x in enumerate(bf.file_lines(v), 1))


def test_visits_and_quarantine(spark, landed):
    found = enc.load_encounters(*landed)
    visits, refused = bf.visits(STORE, enc.VISIT_FIELDS)
    assert sorted(map(repr, map(tuple, found.visits.collect()))) == sorted(map(repr, visits))
    assert sorted((r.object_key, r.line_number) for r in found.quarantine.collect()) == sorted(refused)
    assert len(visits) == 5 and len(refused) == 7


def test_codes_and_rates(spark, landed):
    visits = enc.load_encounters(*landed).visits
    rows, _ = bf.visits(STORE, enc.VISIT_FIELDS)
    labels = bf.labels(STORE)
    got = {(r.object_key, r.line_number): (r.admit_label, r.discharge_label) for r in enc.decode_visits(visits, enc.code_labels(*landed)).collect()}
    assert got == {
        (r[0], r[1]): tuple(labels.get((r[0].rpartition("/")[0], f, r[i])) for f, i in (("admit_kind", 7), ("discharge_kind", 8)))
        for r in rows
    }
    assert ("First, with comma ", "Out") in got.values()
    rates = {(r.attribute, r.value): (r.visit_count, r.readmitted_count) for r in enc.readmission_rates(visits).collect()}
    assert rates == bf.rates(rows, enc.VISIT_FIELDS)
