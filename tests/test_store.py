"""The object store: exact-key writes, replacement, refusals, listing."""

from __future__ import annotations

import hashlib
import os

import pytest

from landfall.session import materialize
from landfall.sources import store

NAMES = ["empty", ".dot", "_under.txt", "__MACOSX/x.txt", "sp ace é%.txt", "é.txt", "é.txt", "a/b/c.bin"]


def objects(spark, rows):
    return spark.createDataFrame(rows, "object_key string, content binary")


def listing(spark, root, digest=False):
    return {r.object_key: tuple(r)[1:] for r in store.list_objects(spark, root, digest=digest).collect()}


def test_round_trip_odd_names(spark, scratch):
    root = os.path.join(scratch, "store")
    rows = [(n, (n.encode() * 3) if n != "empty" else b"") for n in NAMES]
    result = materialize(store.write_objects(objects(spark, rows), root)).collect()
    assert {r.status for r in result} == {"written"}
    got = listing(spark, root, digest=True)
    assert got == {k: (len(v), hashlib.sha256(v).hexdigest()) for k, v in rows}


def test_replace_keep_and_refuse(spark, scratch):
    root = os.path.join(scratch, "store")
    materialize(store.write_objects(objects(spark, [("other/x", b"keep"), ("raw-data/a", b"old")]), root)).collect()
    result = {
        r.object_key: r.status
        for r in store.write_objects(
            objects(spark, [("raw-data/a", b"new"), ("../e", b"no"), ("/abs", b"no"), ("a//b", b"no"), (".landfall-tmp/x", b"no"), ("other/x/y", b"no")]),
            root,
        ).collect()
    }
    assert result == {
        "raw-data/a": "written",
        "../e": "unsafe",
        "/abs": "unsafe",
        "a//b": "unsafe",
        ".landfall-tmp/x": "unsafe",
        "other/x/y": "clash",
    }
    got = listing(spark, root, digest=True)
    assert got == {
        "other/x": (4, hashlib.sha256(b"keep").hexdigest()),
        "raw-data/a": (3, hashlib.sha256(b"new").hexdigest()),
    }
    assert not os.path.exists(os.path.join(scratch, "e"))


def test_missing_and_empty_root(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.list_objects(spark, os.path.join(scratch, "missing"))
    empty = os.path.join(scratch, "empty")
    store.ensure_root(empty)
    store.ensure_root(empty)
    assert store.list_objects(spark, empty).count() == 0


def test_temporary_files_are_not_listed(spark, scratch):
    root = os.path.join(scratch, "store")
    os.makedirs(os.path.join(root, store.RESERVED))
    with open(os.path.join(root, store.RESERVED, "partial"), "wb") as fh:
        fh.write(b"half")
    with open(os.path.join(root, "real"), "wb") as fh:
        fh.write(b"whole")
    assert listing(spark, root) == {"real": (5,)}


def test_read_objects_keeps_empty_and_hidden(spark, scratch):
    for name, data in [("a.zip", b"PK"), (".h", b"x"), ("_u", b""), ("z", b"")]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    got = {r.object_key: bytes(r.content) for r in store.read_objects(spark, scratch).collect()}
    assert got == {"a.zip": b"PK", ".h": b"x", "_u": b"", "z": b""}


def test_data_source_writer(spark, scratch):
    root = os.path.join(scratch, "store")
    store.register(spark)
    df = objects(spark, [("k/a", b"1"), ("k/b", b""), (".h", b"h")])
    df.write.format("landfall_objects").mode("append").save(root)
    objects(spark, [("k/a", b"22")]).write.format("landfall_objects").mode("append").save(root)
    assert listing(spark, root) == {"k/a": (2,), "k/b": (0,), ".h": (1,)}
    with pytest.raises(Exception, match="refused"):
        objects(spark, [("../up", b"x")]).write.format("landfall_objects").mode("append").save(root)
    with pytest.raises(Exception, match="never clears"):
        df.write.format("landfall_objects").mode("overwrite").save(root)
    assert listing(spark, root) == {"k/a": (2,), "k/b": (0,), ".h": (1,)}


def test_only_real_clashes_are_reported_as_such(scratch, monkeypatch):
    import pytest

    from landfall.sources import store

    putter = store.Putter(scratch)
    fill = store._bytes_filler(b"x")
    assert putter.put("a/b", fill)[2] == "written"
    assert putter.put("a", fill)[2] == putter.put("a/b/c", fill)[2] == "clash"
    assert putter.put("n" * 300, fill)[2] == "unnameable"

    class Refusing:
        """A file system whose moves fail."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def move(self, *_):
            raise OSError("throttled")

    putter.fs = Refusing(putter.fs)
    with pytest.raises(OSError, match="throttled"):
        putter.put("later", fill)


def test_looking_up_keys_decides_like_a_full_listing(spark, scratch):
    from landfall.operators.keys import resolve_clashes

    root = f"{scratch}/store"
    stored = [("a/b", b"1"), ("c", b"2"), ("other/x", b"3"), ("raw/deep/er/y", b"4")]
    store.write_objects(spark.createDataFrame(stored, "object_key string, content binary"), root).collect()
    names = ["a", "a/b", "a/new", "c", "c/d", "raw/deep", "raw/z", "fresh/f", "fresh", "n" * 300]
    keys = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "object_key string, write_order int")
    around = store.keys_around(keys, root)
    assert {r.object_key for r in around.collect()} == {"a/", "a/b", "c", "raw/", "raw/deep/"}

    def decisions(existing):
        return {r.object_key: r.decision for r in resolve_clashes(keys, existing).collect()}

    found = decisions(around)
    assert found == decisions(store.store_keys(spark, root))
    assert [n for n in names if found[n] == "clash"] == ["a", "c/d", "raw/deep", "fresh"]
