"""An object store rooted at a folder or object-store URI.

Keys are '/'-separated paths below the root.  Writes happen on executors,
each object under its exact key: the bytes go to a temporary file in the
reserved folder :data:`RESERVED` and are then moved into place, so a retried
or interrupted task never leaves a partial object under a real key.  Nothing
is ever deleted or cleared; writing a key replaces only that object.

Listing walks the tree in rounds, the folders of a round spread over tasks, and reads no content unless a digest is asked for.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from landfall.functions import zipread
from landfall.functions.columns import key_ancestors
from landfall.session import materialize, ship_package

#: Folder under the root that holds in-flight writes; never a key, never listed.
RESERVED = ".landfall-tmp"

WRITE_SCHEMA = "object_key string, size_bytes long, sha256 string, status string, error string"
LAND_SCHEMA = (
    "url string, member_index int, object_key string, size_bytes long, sha256 string, "
    "status string, error string"
)
_WRITE_ARROW = pa.schema(
    [
        ("object_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
        ("status", pa.string()),
        ("error", pa.string()),
    ]
)
_LAND_ARROW = pa.schema([("url", pa.string()), ("member_index", pa.int32())] + list(_WRITE_ARROW))


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow file system and base path of a root folder or URI."""
    if root.startswith("file:"):
        root = "/" + root[len("file:") :].lstrip("/")
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/") or "/"
    fs, base = pafs.FileSystem.from_uri(root)
    return fs, base.rstrip("/")


def unsafe_key(key: str | None) -> str | None:
    """Why a key is refused, or None when it is safe to write.

    A key is refused when, split on '/', it has an empty, '.' or '..'
    segment (it could escape the root or alias another key), or when it
    lies in the reserved folder.
    """
    if key is None:
        return "null key"
    segments = key.split("/")
    if any(s in ("", ".", "..") for s in segments):
        return "empty, '.' or '..' segment"
    if segments[0] == RESERVED:
        return "reserved folder"
    return None


def ensure_root(root: str) -> None:
    """Create the store root if it is missing; an existing root is fine."""
    fs, base = filesystem(root)
    fs.create_dir(base, recursive=True)


def require_root(root: str) -> None:
    """Raise FileNotFoundError when the store root does not exist."""
    fs, base = filesystem(root)
    info = fs.get_file_info(base)
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(f"store root does not exist: {root}")


class Putter:
    """Writes objects under one root from inside a task."""

    def __init__(self, root: str):
        self.fs, self.base = filesystem(root)
        self.tmp_dir = f"{self.base}/{RESERVED}"
        self.fs.create_dir(self.tmp_dir, recursive=True)

    def put(self, key: str, fill) -> tuple[int | None, str | None, str, str | None]:
        """Write one object; ``fill(out)`` writes the bytes and returns (size, sha).

        Returns (size, sha256, status, error) with status 'written', 'unsafe',
        'clash' (the key would have to be a file and a folder at once),
        'unnameable' (the file system cannot hold so long a name) or
        'unreadable' (``fill`` raised a MemberError).
        """
        reason = unsafe_key(key)
        if reason:
            return None, None, "unsafe", reason
        tmp = f"{self.tmp_dir}/{uuid.uuid4().hex}"
        moved = False
        try:
            try:
                with self.fs.open_output_stream(tmp) as out:
                    size, sha = fill(out)
            except zipread.MemberError as exc:
                return None, None, "unreadable", str(exc)
            target = f"{self.base}/{key}"
            parent = target.rsplit("/", 1)[0]
            try:
                if self.fs.get_file_info(target).type == pafs.FileType.Directory:
                    raise IsADirectoryError(target)
                self.fs.create_dir(parent, recursive=True)
                self.fs.move(tmp, target)
                moved = True
            except (OSError, pa.ArrowException) as exc:
                if "File name too long" in str(exc):
                    return None, None, "unnameable", zipread.describe(exc)
                if not self._clashes(key):
                    raise  # a refused or interrupted move: the task is repeated
                return None, None, "clash", zipread.describe(exc)
            return size, sha, "written", None
        finally:
            if not moved and self.fs.get_file_info(tmp).type != pafs.FileType.NotFound:
                self.fs.delete_file(tmp)

    def _clashes(self, key: str) -> bool:
        """Whether the key is a folder by now, or a folder above it is a file."""
        parts = key.split("/")
        above = ["/".join(parts[:k]) for k in range(1, len(parts))]
        kinds = self.fs.get_file_info([f"{self.base}/{k}" for k in (*above, key)])
        return kinds[-1].type == pafs.FileType.Directory or any(i.type == pafs.FileType.File for i in kinds[:-1])


def _bytes_filler(data: bytes):
    def fill(out):
        out.write(data)
        return len(data), hashlib.sha256(data).hexdigest()

    return fill


def _write_partition(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        putter = Putter(root)
        for batch in batches:
            out = {name: [] for name in _WRITE_ARROW.names}
            keys = batch.column("object_key").to_pylist()
            contents = batch.column("content")
            for i, key in enumerate(keys):
                data = contents[i].as_py()
                if data is None:
                    size, sha, status, error = None, None, "unreadable", "no content"
                else:
                    size, sha, status, error = putter.put(key, _bytes_filler(data))
                for name, value in zip(_WRITE_ARROW.names, (key, size, sha, status, error)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=_WRITE_ARROW)

    return write


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each (object_key, content) row under its exact key; lazy.

    Creates the root if missing, replaces an existing object with the same
    key and never deletes anything else.  Unsafe keys are refused (status
    'unsafe') and keys that would need a file to be a folder are reported
    as 'clash'.  Returns one result row per input row: object_key,
    size_bytes, sha256, status, error.  Run it once through an action, for
    example :func:`landfall.session.materialize`; writes are idempotent, so
    a retried task rewrites the same bytes.
    """
    ensure_root(root)
    ship_package(objects.sparkSession)
    return objects.select("object_key", "content").mapInArrow(_write_partition(root), WRITE_SCHEMA)


class _Seekable(io.RawIOBase):
    """A stored file that refuses to go before its start as Python's own files do; ``zipfile`` relies on that."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        place = offset + (0, self.file.tell(), self.file.size())[whence]
        if place < 0:
            raise OSError("before the start of the file")
        self.file.seek(place)
        return place

    def tell(self) -> int:
        return self.file.tell()


def archive_bodies(batch: pa.RecordBatch, folder: str | None) -> Iterator[tuple[str, bytes | BinaryIO | None]]:
    """Each archive of a batch: its ``url``, and its ``body`` or, with a folder, the open file at its ``path``."""
    if folder is None:
        for url, body in zip(batch.column("url"), batch.column("body"), strict=True):
            yield url.as_py(), body.as_py()
        return
    fs, base = filesystem(folder)
    for url, path in zip(batch.column("url").to_pylist(), batch.column("path").to_pylist(), strict=True):
        if path is None:
            yield url, None
            continue
        with fs.open_input_file(f"{base}/{path}") as body:
            yield url, io.BufferedReader(_Seekable(body), 1 << 16)


def _land_partition(root: str, folder: str | None):
    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        putter = Putter(root)
        for batch in batches:
            picks = batch.column("picks").to_pylist()
            for i, (url, body) in enumerate(archive_bodies(batch, folder)):
                out = {name: [] for name in _LAND_ARROW.names}
                wanted = {p["member_index"]: p["object_key"] for p in picks[i] or []}
                try:
                    archive = zipread.open_archive(body)
                except zipread.ArchiveError as exc:
                    for index, key in wanted.items():
                        for name, value in zip(
                            _LAND_ARROW.names, (url, index, key, None, None, "unreadable", str(exc))
                        ):
                            out[name].append(value)
                    yield pa.RecordBatch.from_pydict(out, schema=_LAND_ARROW)
                    continue
                with archive:
                    infos = archive.infolist()
                    for index, key in sorted(wanted.items()):
                        info = infos[index]
                        size, sha, status, error = putter.put(
                            key, lambda o, info=info: zipread.copy_member(archive, info, o)
                        )
                        for name, value in zip(_LAND_ARROW.names, (url, index, key, size, sha, status, error)):
                            out[name].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=_LAND_ARROW)

    return land


def land_members(assignments: DataFrame, root: str, folder: str | None = None) -> DataFrame:
    """Stream chosen archive members straight into the store; lazy.

    ``assignments`` has one row per archive: ``url``, ``body`` and ``picks``,
    an array of (member_index, object_key).  With ``folder``, ``path`` is where
    the archive lies below it, and takes the place of ``body``.  Each member is decompressed in chunks into a temporary file and moved under its key, so member content
    never becomes a Spark row.  Returns one row per pick: url, member_index,
    object_key, size_bytes, sha256, status, error.
    """
    ensure_root(root)
    ship_package(assignments.sparkSession)
    needed = ["url", "path", "picks"] if folder is not None else ["url", "body", "picks"]
    return assignments.select(*needed).mapInArrow(_land_partition(root, folder), LAND_SCHEMA)


def _file_digest(fs: pafs.FileSystem, path: str) -> str:
    h = hashlib.sha256()
    with fs.open_input_stream(path) as src:
        while True:
            chunk = src.read(zipread.CHUNK)
            if not chunk:
                return h.hexdigest()
            h.update(chunk)


class _WriteSummary(WriterCommitMessage):
    def __init__(self, written: int, refused: list[tuple[str, str]]):
        self.written = written
        self.refused = len(refused)
        self.examples = refused[:1]


class StoreWriteError(RuntimeError):
    """Some rows of a ``landfall_objects`` write were refused."""


class _ObjectWriter(DataSourceWriter):
    def __init__(self, root: str):
        self.root = root

    def write(self, rows) -> WriterCommitMessage:
        putter = Putter(self.root)
        written = 0
        refused: list[tuple[str, str]] = []
        for row in rows:
            key, data = row["object_key"], row["content"]
            if data is None:
                refused.append((key, "no content"))
                continue
            _, _, status, error = putter.put(key, _bytes_filler(bytes(data)))
            if status == "written":
                written += 1
            else:
                refused.append((key, f"{status}: {error}"))
        return _WriteSummary(written, refused)

    def commit(self, messages) -> None:
        refused = sum(m.refused for m in messages if m is not None)
        if refused:
            key, reason = next(m.examples[0] for m in messages if m is not None and m.examples)
            raise StoreWriteError(f"{refused} objects refused, e.g. {key!r}: {reason}")


class ObjectStoreSource(DataSource):
    """``df.write.format("landfall_objects").mode("append").save(root)``.

    Writes each (object_key, content) row under its exact key, replacing an
    equal key; unsafe or clashing keys make the write fail after the other rows
    are written.  To read a store, use :func:`list_objects` and :func:`read_objects`,
    which spread its folders and files over tasks.
    """

    @classmethod
    def name(cls) -> str:
        return "landfall_objects"

    def schema(self) -> str:
        return "object_key string, content binary"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("landfall_objects never clears a store; write with mode('append')")
        root = self.options["path"]
        ensure_root(root)
        return _ObjectWriter(root)


def register(spark: SparkSession) -> None:
    """Register the ``landfall_objects`` data source with a session."""
    ship_package(spark)
    spark.dataSource.register(ObjectStoreSource)


_LEVEL_ARROW = pa.schema([("path", pa.string()), ("is_dir", pa.bool_()), ("size_bytes", pa.int64())])
_CONTENT_ARROW = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64()), ("content", pa.binary())])
#: Content that a task holds before it passes it on.
BATCH_BYTES = 32 << 20
_DIGEST_ARROW = pa.schema([("object_key", pa.string()), ("size_bytes", pa.int64()), ("sha256", pa.string())])


#: Rows that a listing task passes on at once.
LISTED_ROWS = 10_000
#: Folders that a task lists below each of its own before it leaves the rest to other tasks.
FOLDERS_AT_ONCE = 50


def _list_folders(root: str):
    """Files below each folder, and the folders that were not listed any more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for top in batch.column("dir").to_pylist():
                waiting = deque([top])
                for _ in range(FOLDERS_AT_ONCE):
                    if not waiting:
                        break
                    folder = waiting.popleft()
                    found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}" if folder else base, recursive=False))
                    files = []
                    for info in found:
                        path = info.path[len(base) + 1 :]
                        if info.type != pafs.FileType.Directory:
                            files.append({"path": path, "is_dir": False, "size_bytes": info.size})
                        elif path != RESERVED:
                            waiting.append(path)
                    for begin in range(0, len(files), LISTED_ROWS):
                        yield pa.RecordBatch.from_pylist(files[begin : begin + LISTED_ROWS], schema=_LEVEL_ARROW)
                yield pa.RecordBatch.from_pylist([{"path": path, "is_dir": True} for path in waiting], schema=_LEVEL_ARROW)

    return run


def _digest_files(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            keys = batch.column("object_key").to_pylist()
            sizes = batch.column("size_bytes").to_pylist()
            shas = [_file_digest(fs, f"{base}/{key}") for key in keys]
            yield pa.RecordBatch.from_pydict({"object_key": keys, "size_bytes": sizes, "sha256": shas}, schema=_DIGEST_ARROW)

    return run


#: Bytes and rows that one task works on, about.
BYTES_PER_TASK = 128 << 20
ROWS_PER_TASK = 10_000


def tasks_for(spark: SparkSession, rows: int, size: int = 0) -> int:
    """Tasks over which to spread ``rows`` folders or files of ``size`` bytes in all.

    There is work for every core, and more tasks as rows and bytes grow.  The
    explicit count keeps adaptive execution from putting a few rows of heavy
    work (a folder listing, a file digest) into one task.
    """
    wanted = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK, size // BYTES_PER_TASK)
    return max(1, min(rows, wanted))


def spread_files(files: DataFrame, key_col: str = "object_key", size_col: str = "size_bytes") -> DataFrame:
    """``files``, a stored table, spread over tasks by their number and bytes."""
    rows, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(size_col), F.lit(0))).first()
    return files.repartition(tasks_for(files.sparkSession, rows, size), key_col)


def walk_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every object of a store with its size: object_key, size_bytes.

    Each task lists some folders below its own and hands the others on; these are
    spread over tasks again.  So a small tree takes one round, a large one is
    listed by all cores, and only one flat folder is a single listing.  Each round
    is stored once.
    """
    require_root(root)
    ship_package(spark)
    folders, count, files = spark.createDataFrame([("",)], "dir string"), 1, None
    while count:
        spread = folders.repartition(tasks_for(spark, count), "dir")
        level = materialize(spread.mapInArrow(_list_folders(root), "path string, is_dir boolean, size_bytes long"), "listing")
        found = level.where(~F.col("is_dir")).select(F.col("path").alias("object_key"), "size_bytes")
        files = found if files is None else files.unionByName(found)
        folders = level.where("is_dir").select(F.col("path").alias("dir"))
        count = folders.count()
    return files


def list_objects(spark: SparkSession, root: str, *, digest: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Every object of the store under every prefix, with its size.

    Sizes come from listing metadata (see :func:`walk_tree`); content is read
    only when ``digest`` is true, to add ``sha256``, in a separate pass whose
    files are hash-spread over tasks.  Empty and hidden objects are listed
    under their exact keys.  ``known`` has digests that need not be taken again
    (object_key, size_bytes, sha256), for example of objects just written.
    Raises FileNotFoundError for a missing root.
    Columns: object_key, size_bytes[, sha256].
    """
    listing = walk_tree(spark, root)
    if not digest:
        return listing
    same, taken = ["object_key", "size_bytes"], None
    if known is not None:
        taken = listing.join(known.select(*same, "sha256"), same)
        listing = materialize(listing.join(known, same, "left_anti"), "undigested")
    digested = spread_files(listing).mapInArrow(_digest_files(root), "object_key string, size_bytes long, sha256 string")
    return digested if taken is None else digested.unionByName(taken)


def _read_contents(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            held, size = [], 0
            for row in batch.to_pylist():
                with fs.open_input_stream(f"{base}/{row['object_key']}") as src:
                    held.append({**row, "content": src.read()})
                size += len(held[-1]["content"])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema=_CONTENT_ARROW)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema=_CONTENT_ARROW)

    return run


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object of a folder with its bytes: object_key, size_bytes, content.

    Unlike Spark's ``binaryFile`` source this keeps empty files and names
    starting with '.' or '_'.  Raises FileNotFoundError for a missing root.
    """
    return spread_files(walk_tree(spark, root)).mapInArrow(
        _read_contents(root), "object_key string, size_bytes long, content binary"
    )


def store_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keys of a store (creating an empty root if missing)."""
    ensure_root(root)
    return list_objects(spark, root).select("object_key")


def _look_up(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)

        def kind(path: str) -> pafs.FileType:
            try:
                return fs.get_file_info(f"{base}/{path}").type
            except OSError as exc:
                if "File name too long" in str(exc):
                    return pafs.FileType.NotFound
                raise

        for batch in batches:
            kinds = [(path, kind(path)) for path in batch.column("path").to_pylist()]
            held = [path + "/" * (k == pafs.FileType.Directory) for path, k in kinds if k != pafs.FileType.NotFound]
            yield pa.RecordBatch.from_pydict({"object_key": held}, schema=pa.schema([("object_key", pa.string())]))

    return run


def keys_around(keys: DataFrame, root: str) -> DataFrame:
    """What a store holds at the ``object_key`` values of ``keys`` and on the way to them.

    Looks up each key and each of its folders, and lists nothing, so the cost
    follows ``keys`` and not the store.  A folder is returned with a '/' at its
    end, which no object's key has: it stands for whatever lies below.
    """
    ship_package(keys.sparkSession)
    paths = keys.select(F.explode(F.concat(key_ancestors("object_key"), F.array("object_key"))).alias("path")).distinct()
    return paths.mapInArrow(_look_up(root), "object_key string")


def objects_from_rows(rows: DataFrame, key_col: str = "object_key", content_col: str = "content") -> DataFrame:
    """Rename a table of keyed bytes to the (object_key, content) writer input."""
    return rows.select(F.col(key_col).alias("object_key"), F.col(content_col).alias("content"))
