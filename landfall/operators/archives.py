"""Unpack ZIP archives held in a DataFrame, one archive per unit of work.

The input is any DataFrame with an identity column (a URL or a path) and a
binary body.  :func:`scan_archives` runs one Python pass per archive on the
executors and returns one *archive row* (``member_index`` null) plus one row
per central-directory entry.  Every other operator here is a filter or a
projection of that frame, so a pipeline scans each archive once and reuses
the (checkpointed) result.

Member content never travels through these frames unless asked for with
``with_content=True``; the landing plan streams member bytes straight from
the archive into the store instead (see :mod:`landfall.sources.store`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import zipread
from landfall.functions.columns import is_folder_name, size_mib
from landfall.session import materialize, ship_package
from landfall.sources.store import archive_bodies

SCAN_SCHEMA = (
    "url string, entry_count int, archive_error string, member_index int, "
    "member_name string, is_folder boolean, readable boolean, size_bytes long, "
    "sha256 string, member_error string, name_count int, last_of_name boolean"
)

CONTENT_SCHEMA = (
    "url string, member_index int, member_name string, readable boolean, "
    "size_bytes long, sha256 string, member_error string, content binary"
)

_SCAN_FIELDS = [
    ("url", pa.string()),
    ("entry_count", pa.int32()),
    ("archive_error", pa.string()),
    ("member_index", pa.int32()),
    ("member_name", pa.string()),
    ("is_folder", pa.bool_()),
    ("readable", pa.bool_()),
    ("size_bytes", pa.int64()),
    ("sha256", pa.string()),
    ("member_error", pa.string()),
    ("name_count", pa.int32()),
    ("last_of_name", pa.bool_()),
]
_SCAN_ARROW = pa.schema(_SCAN_FIELDS)
_CONTENT_ARROW = pa.schema(
    [
        ("url", pa.string()),
        ("member_index", pa.int32()),
        ("member_name", pa.string()),
        ("readable", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("member_error", pa.string()),
        ("content", pa.binary()),
    ]
)

#: Output batches are flushed at this many bytes of member content.
BATCH_BYTES = 32 << 20
BATCH_ROWS = 4096

ON_ERROR_MODES = ("skip", "record", "fail")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")


def _archive_input(archives: DataFrame, id_col: str, body_col: str) -> DataFrame:
    return archives.select(F.col(id_col).cast("string").alias("url"), F.col(body_col).alias("body"))


def _scan_partition(digest: bool, on_error: str, folder: str | None = None, most_bytes: float = float("inf")):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {name: [] for name, _ in _SCAN_FIELDS}

        def emit(**values):
            for name, _ in _SCAN_FIELDS:
                rows[name].append(values.get(name))

        def flush():
            batch = pa.RecordBatch.from_pydict(rows, schema=_SCAN_ARROW)
            for name in rows:
                rows[name] = []
            return batch

        for batch in batches:
            for url, body in archive_bodies(batch, folder):
                try:
                    archive = zipread.open_archive(body)
                except zipread.ArchiveError as exc:
                    if on_error == "fail":
                        raise RuntimeError(f"unreadable archive {url}: {exc}") from exc
                    emit(url=url, archive_error=str(exc))
                    continue
                with archive:
                    infos = list(zipread.entries(archive))
                    emit(url=url, entry_count=len(infos))
                    pending = []
                    whole = sum(info.file_size for _, info, _ in infos) <= most_bytes
                    for index, info, name in infos:
                        is_folder = name.endswith("/")
                        row = dict(
                            url=url,
                            entry_count=len(infos),
                            member_index=index,
                            member_name=name,
                            is_folder=is_folder,
                        )
                        if not whole:
                            row.update(size_bytes=info.file_size)  # as declared; read later, by several tasks
                        elif digest and not is_folder:
                            try:
                                size, sha = zipread.digest_member(archive, info)
                                row.update(readable=True, size_bytes=size, sha256=sha)
                            except zipread.MemberError as exc:
                                if on_error == "fail":
                                    raise RuntimeError(
                                        f"unreadable member {index} {name!r} of {url}: {exc}"
                                    ) from exc
                                row.update(readable=False, member_error=str(exc))
                        pending.append(row)
                    if digest:
                        _mark_last_of_name(pending)
                    for row in pending:
                        emit(**row)
                if len(rows["url"]) >= BATCH_ROWS:
                    yield flush()
        if rows["url"]:
            yield flush()

    return scan


def _mark_last_of_name(rows: list[dict]) -> None:
    """Flag, per name, the last readable file entry and count the readable ones.

    All entries of an archive are in one task, so what a later aggregate
    per (archive, name) would compute is done here without a shuffle.
    """
    counts: dict[str, int] = {}
    last: dict[str, int] = {}
    for position, row in enumerate(rows):
        if row.get("readable"):
            name = row["member_name"]
            counts[name] = counts.get(name, 0) + 1
            last[name] = position
    for position, row in enumerate(rows):
        if row.get("readable"):
            name = row["member_name"]
            row["name_count"] = counts[name]
            row["last_of_name"] = last[name] == position


def scan_archives(
    archives: DataFrame,
    *,
    id_col: str = "url",
    body_col: str = "body",
    digest: bool = True,
    on_error: str = "record",
) -> DataFrame:
    """One archive row and one row per central-directory entry of each archive.

    Archive rows have ``member_index`` null and carry ``entry_count`` (0 for an
    empty archive) or ``archive_error`` (the body is not a readable ZIP).
    Entry rows carry the 0-based ``member_index`` (folders counted), the exact
    ``member_name`` and ``is_folder``.  With ``digest=True`` every file entry is
    decompressed in a stream and gets ``readable``, ``size_bytes`` and
    ``sha256``, or ``readable = false`` and ``member_error`` when its data
    fails to decompress or to match its CRC.  With ``digest=False`` only the
    central directory is read.

    ``on_error='fail'`` raises at the first unreadable archive or member
    instead of recording it.
    """
    _check_mode(on_error)
    ship_package(archives.sparkSession)
    return _archive_input(archives, id_col, body_col).mapInArrow(
        _scan_partition(digest, "fail" if on_error == "fail" else "record"), SCAN_SCHEMA
    )


#: An archive that expands to more is read by several tasks.
BYTES_PER_SCAN = 256 << 20
_DIGEST_SQL = "url string, member_index int, readable boolean, size_bytes long, sha256 string, member_error string"
_DIGEST_ARROW = pa.schema([f for f in _SCAN_ARROW if f.name in ("url", "member_index", "readable", "size_bytes", "sha256", "member_error")])


def _digest_ranges(folder: str):
    """Digests the files of an archive from entry ``first`` to entry ``last``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = zip(batch.column("first").to_pylist(), batch.column("last").to_pylist(), strict=True)
            for (url, body), (first, last) in zip(archive_bodies(batch, folder), spans, strict=True):
                rows = []
                with zipread.open_archive(body) as archive:
                    for index, info, name in list(zipread.entries(archive))[first : last + 1]:
                        if name.endswith("/"):
                            continue
                        row = {"url": url, "member_index": index, "readable": True}
                        try:
                            row["size_bytes"], row["sha256"] = zipread.digest_member(archive, info)
                        except zipread.MemberError as exc:
                            row.update(readable=False, member_error=str(exc))
                        rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema=_DIGEST_ARROW)

    return digest


def by_bytes(files: DataFrame, most_bytes: int) -> Column:
    """A number for each run of an archive's files that has about ``most_bytes``."""
    so_far = Window.partitionBy("url").orderBy("member_index").rowsBetween(Window.unboundedPreceding, -1)
    return F.floor(F.coalesce(F.sum("size_bytes").over(so_far), F.lit(0)) / most_bytes).alias("part")


def scan_stored_archives(archives: DataFrame, folder: str, most_bytes: int = BYTES_PER_SCAN) -> DataFrame:
    """:func:`scan_archives` for archives that lie at ``path`` below ``folder``, opened in place; a stored table.

    An archive that expands to more than ``most_bytes`` is read by several tasks,
    each taking a run of its entries.
    """
    spark = archives.sparkSession
    ship_package(spark)
    located = archives.select("url", "path")
    scan = materialize(located.mapInArrow(_scan_partition(True, "record", folder, most_bytes), SCAN_SCHEMA), "scan")
    # Only files of large archives have a size, but were not read.
    unread = F.col("size_bytes").isNotNull() & F.col("readable").isNull()
    large = scan.where(unread)
    if large.isEmpty():
        return scan
    runs = (
        large.select("url", "member_index", "size_bytes", by_bytes(large, most_bytes))
        .groupBy("url", "part")
        .agg(F.min("member_index").alias("first"), F.max("member_index").alias("last"))
    )
    runs = materialize(runs.join(located, "url"), "scan-runs")
    digests = materialize(runs.repartition(runs.count(), "url", "part").mapInArrow(_digest_ranges(folder), _DIGEST_SQL), "scan-digests")
    entries = large.drop("readable", "size_bytes", "sha256", "member_error", "name_count", "last_of_name")
    readable = Window.partitionBy("url", "member_name", F.col("readable"))
    marked = entries.join(digests, ["url", "member_index"], "left").withColumns(
        {
            "name_count": F.when(F.col("readable"), F.count(F.lit(1)).over(readable).cast("int")),
            "last_of_name": F.when(F.col("readable"), F.col("member_index") == F.max("member_index").over(readable)),
        }
    )
    return scan.where(~unread).unionByName(marked.select(*scan.columns))


def entry_rows(scan: DataFrame) -> DataFrame:
    """The entry rows of a scan (archive rows removed)."""
    return scan.where(F.col("member_index").isNotNull())


def list_archive_members(archives: DataFrame, *, id_col: str = "url", body_col: str = "body") -> DataFrame:
    """Every central-directory entry in archive order, folders included.

    Reads only the central directory; nothing is decompressed.  Bodies that
    are not readable ZIPs and archives without entries give no rows.
    Columns: url, member_index, member_name, is_folder.
    """
    scan = scan_archives(archives, id_col=id_col, body_col=body_col, digest=False)
    return entry_rows(scan).select("url", "member_index", "member_name", "is_folder")


def drop_directories(entries: DataFrame) -> DataFrame:
    """Drop folder entries (names ending in '/'); indexes keep their gaps."""
    return entries.where(~is_folder_name("member_name"))


def count_archive_members(scan: DataFrame) -> DataFrame:
    """Entries per readable archive, folders and repeated names included.

    Takes a scan (see :func:`scan_archives`); an empty archive gives 0 and an
    unreadable body gives no row.  No aggregation is needed because the scan
    emits the count on each archive row.  Columns: url, entry_count.
    """
    return scan.where(F.col("member_index").isNull() & F.col("archive_error").isNull()).select(
        "url", F.col("entry_count").cast("long").alias("entry_count")
    )


def compression_report(archives: DataFrame, *, id_col: str = "url", body_col: str = "body") -> DataFrame:
    """Entries of each readable archive by compression method, to size the work of unpacking.

    Sizes are those that the central directory states; nothing is decompressed.
    Columns: url, method, entry_count, stored_bytes, expanded_bytes.
    """
    ship_package(archives.sparkSession)
    schema = "url string, method int, stored_bytes long, expanded_bytes long"

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                try:
                    entries = zipread.open_archive(body.as_py()).infolist()
                except zipread.ArchiveError:
                    continue
                columns = [[url] * len(entries), *zip(*((e.compress_type, e.compress_size, e.file_size) for e in entries), strict=True)]
                if entries:
                    types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        ["url", "method", "stored_bytes", "expanded_bytes"],
                    )

    return (
        _archive_input(archives, id_col, body_col)
        .mapInArrow(sizes, schema)
        .groupBy("url", "method")
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.sum("stored_bytes").alias("stored_bytes"),
            F.sum("expanded_bytes").alias("expanded_bytes"),
        )
    )


def member_digests(scan: DataFrame) -> DataFrame:
    """File entries of a digested scan with readability, size and SHA-256."""
    return entry_rows(scan).where(~F.col("is_folder")).select(
        "url", "member_index", "member_name", "readable", "size_bytes", "sha256", "member_error"
    )


def archive_errors(scan: DataFrame) -> DataFrame:
    """Unreadable archives (kind 'archive') and unreadable members (kind 'member').

    Columns: url, kind, member_index, member_name, error.
    """
    broken_archives = scan.where(F.col("archive_error").isNotNull()).select(
        "url",
        F.lit("archive").alias("kind"),
        F.lit(None).cast("int").alias("member_index"),
        F.lit(None).cast("string").alias("member_name"),
        F.col("archive_error").alias("error"),
    )
    broken_members = scan.where(F.col("readable") == F.lit(False)).select(
        "url",
        F.lit("member").alias("kind"),
        "member_index",
        "member_name",
        F.col("member_error").alias("error"),
    )
    return broken_archives.unionByName(broken_members)


def with_size(files: DataFrame) -> DataFrame:
    """Add ``size_mib``: ``size_bytes`` / 1048576 to one decimal, ties to even."""
    return files.withColumn("size_mib", size_mib("size_bytes"))


def _extract_partition(on_error: str):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {name: [] for name in _CONTENT_ARROW.names}
        held = 0

        def flush():
            batch = pa.RecordBatch.from_pydict(rows, schema=_CONTENT_ARROW)
            for name in rows:
                rows[name] = []
            return batch

        for batch in batches:
            urls = batch.column("url").to_pylist()
            bodies = batch.column("body")
            for i, url in enumerate(urls):
                try:
                    archive = zipread.open_archive(bodies[i].as_py())
                except zipread.ArchiveError as exc:
                    if on_error == "fail":
                        raise RuntimeError(f"unreadable archive {url}: {exc}") from exc
                    continue
                with archive:
                    for index, info, name in zipread.entries(archive):
                        if name.endswith("/"):
                            continue
                        try:
                            data = zipread.read_member(archive, info)
                            values = (True, len(data), hashlib.sha256(data).hexdigest(), None, data)
                        except zipread.MemberError as exc:
                            if on_error == "fail":
                                raise RuntimeError(
                                    f"unreadable member {index} {name!r} of {url}: {exc}"
                                ) from exc
                            values = (False, None, None, str(exc), None)
                        for key, value in zip(
                            ("url", "member_index", "member_name", "readable", "size_bytes", "sha256", "member_error", "content"),
                            (url, index, name) + values,
                        ):
                            rows[key].append(value)
                        held += values[1] or 0
                        if held >= BATCH_BYTES or len(rows["url"]) >= BATCH_ROWS:
                            yield flush()
                            held = 0
        if rows["url"]:
            yield flush()

    return extract


def extract_members(
    archives: DataFrame,
    *,
    id_col: str = "url",
    body_col: str = "body",
    with_content: bool = False,
    on_error: str = "record",
) -> DataFrame:
    """Decompress every file entry (name not ending in '/') byte for byte.

    One row per file entry: url, member_index (0-based, folders counted),
    member_name, readable, size_bytes, sha256 and member_error.  A member
    whose data fails to decompress or to match its checksum is marked
    ``readable = false`` with null size and hash; ``on_error='fail'`` raises
    instead, and ``'skip'`` drops such members.  Unreadable archives give no
    rows (or raise under ``'fail'``).

    ``with_content=True`` adds the decompressed bytes as ``content``; output
    batches are then bounded by bytes so large members do not pile up in
    memory.  Without it only digests are computed and memory stays bounded
    by one chunk per member.
    """
    _check_mode(on_error)
    ship_package(archives.sparkSession)
    if with_content:
        out = _archive_input(archives, id_col, body_col).mapInArrow(_extract_partition(on_error), CONTENT_SCHEMA)
    else:
        out = member_digests(
            scan_archives(archives, id_col=id_col, body_col=body_col, digest=True, on_error=on_error)
        )
    if on_error == "skip":
        out = out.where(F.col("readable"))
    return out
