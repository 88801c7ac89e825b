"""Archive scanning and extraction against zipfile, on archives built here."""

from __future__ import annotations

import hashlib
import zipfile

import pytest
from pyspark.sql import functions as F

from landfall.operators import archives as arch
from zipfixtures import corrupt_member, make_zip

# Made-up archive contents for the tests.
GOOD = make_zip(
    [
        ("d/", None),
        ("d/a.txt", b"alpha"),
        ("a", b"one"),
        ("b", b"x"),
        ("a", b"three"),
        (".meta", b""),
        ("__MACOSX/._a", b"junk"),
        ("nested.zip", make_zip([("in.txt", b"inner")])),
        ("latin1.csv", "café".encode("latin-1")),
        ("../e", b"escape"),
    ]
)
EMPTY = make_zip([])
BZIP = make_zip([("b.txt", b"bzip2 data" * 50)], compression=zipfile.ZIP_BZIP2)
LZMA = make_zip([("l.txt", b"lzma data" * 50)], compression=zipfile.ZIP_LZMA)
DAMAGED = corrupt_member(make_zip([("ok1", b"fine"), ("bad", b"will break" * 10), ("ok2", b"fine too")]), "bad")
HTML = b"<html><body>Please sign in</body></html>"
TRUNCATED = GOOD[: len(GOOD) // 2]


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        ("good", GOOD),
        ("empty", EMPTY),
        ("bzip", BZIP),
        ("lzma", LZMA),
        ("damaged", DAMAGED),
        ("html", HTML),
        ("zero", b""),
        ("truncated", TRUNCATED),
        ("none", None),
    ]
    return spark.createDataFrame(rows, "url string, body binary")


def expected_entries(body):
    z = zipfile.ZipFile(__import__("io").BytesIO(body))
    return [(i, info.orig_filename) for i, info in enumerate(z.infolist())]


def test_list_members_matches_zipfile(spark, archives):
    rows = arch.list_archive_members(archives).collect()
    got = {}
    for r in rows:
        got.setdefault(r.url, []).append((r.member_index, r.member_name, r.is_folder))
    for url, body in [("good", GOOD), ("bzip", BZIP), ("lzma", LZMA), ("damaged", DAMAGED)]:
        exp = [(i, n, n.endswith("/")) for i, n in expected_entries(body)]
        assert sorted(got[url]) == exp
    assert set(got) == {"good", "bzip", "lzma", "damaged"}


def test_counts_and_errors(spark, archives):
    scan = arch.scan_archives(archives)
    counts = {r.url: r.entry_count for r in arch.count_archive_members(scan).collect()}
    assert counts == {"good": 10, "empty": 0, "bzip": 1, "lzma": 1, "damaged": 3}
    errors = {(r.url, r.kind, r.member_index, r.member_name) for r in arch.archive_errors(scan).collect()}
    assert errors == {
        ("html", "archive", None, None),
        ("zero", "archive", None, None),
        ("truncated", "archive", None, None),
        ("none", "archive", None, None),
        ("damaged", "member", 1, "bad"),
    }


def test_extract_digests_and_content(spark, archives):
    digests = {(r.url, r.member_index): r for r in arch.extract_members(archives).collect()}
    content = {(r.url, r.member_index): r for r in arch.extract_members(archives, with_content=True).collect()}
    assert set(digests) == set(content)
    for url, body in [("good", GOOD), ("bzip", BZIP), ("lzma", LZMA)]:
        z = zipfile.ZipFile(__import__("io").BytesIO(body))
        for i, info in enumerate(z.infolist()):
            if info.orig_filename.endswith("/"):
                assert (url, i) not in digests
                continue
            data = z.read(info)
            d = digests[(url, i)]
            assert d.readable and d.size_bytes == len(data)
            assert d.sha256 == hashlib.sha256(data).hexdigest()
            assert bytes(content[(url, i)].content) == data
    bad = digests[("damaged", 1)]
    assert bad.readable is False and bad.size_bytes is None and bad.sha256 is None
    # A repeated name gives one row per entry, each with its own bytes.
    assert bytes(content[("good", 2)].content) == b"one" and bytes(content[("good", 4)].content) == b"three"


def test_skip_and_fail_modes(spark, archives):
    skipped = arch.extract_members(archives, on_error="skip").where(F.col("url") == "damaged").collect()
    assert sorted(r.member_name for r in skipped) == ["ok1", "ok2"]
    with pytest.raises(Exception, match="unreadable"):
        arch.extract_members(archives.where(F.col("url") == "damaged"), on_error="fail").collect()
    with pytest.raises(Exception, match="unreadable archive"):
        arch.extract_members(archives.where(F.col("url") == "html"), on_error="fail").collect()


def test_drop_directories_keeps_index_gaps(spark, archives):
    files = arch.drop_directories(arch.list_archive_members(archives.where(F.col("url") == "good"))).collect()
    assert [r.member_index for r in sorted(files, key=lambda r: r.member_index)] == list(range(1, 10))


def test_compression_report_states_directory_sizes(spark):
    import io
    import zipfile

    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("a", b"x" * 1000, zipfile.ZIP_STORED)
        z.writestr("b", b"x" * 1000, zipfile.ZIP_DEFLATED)
        z.writestr("f/", b"")
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    rows = [("u", held.getvalue()), ("none", empty.getvalue()), ("bad", b"no archive"), ("null", None)]
    from landfall.operators.archives import compression_report

    got = {(r.url, r.method): tuple(r)[2:] for r in compression_report(spark.createDataFrame(rows, "url string, body binary")).collect()}
    with zipfile.ZipFile(held) as z:
        stored = z.getinfo("b").compress_size
    assert got == {("u", 0): (2, 1000, 1000), ("u", 8): (1, stored, 1000)}
