"""Response bodies as files.

A body goes from the network, or from a table of captured responses, into a file
piece by piece.  Later steps open the file where it lies, so an archive larger
than memory can be landed, and no shuffle ever moves an archive.

A download that stops keeps what it has.  Such pieces are filed under the entity
tag they were served with, so a later run continues exactly those whose content
is still the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import zipread
from landfall.session import materialize, ship_package
from landfall.sources import store

RESPONSE_SQL = "url string, status_code int, path string, body_bytes long, failure string"
_RESPONSE = pa.schema(
    [("url", pa.string()), ("status_code", pa.int32()), ("path", pa.string()), ("body_bytes", pa.int64()), ("failure", pa.string())]
)
FINISHED_SQL = "url string, resumed boolean, fetched_bytes long, size_bytes long, sha256 string, complete boolean, failure string"
_FINISHED = pa.schema(
    [("url", pa.string()), ("resumed", pa.bool_()), ("fetched_bytes", pa.int64()), ("size_bytes", pa.int64())]
    + [("sha256", pa.string()), ("complete", pa.bool_()), ("failure", pa.string())]
)
#: Folder of unfinished downloads, beside the finished files.
PARTS = "parts"

#: Opens a url's body at a byte; raises if that fails.
Opener = Callable[[str, int], BinaryIO]


def body_path(url: str) -> str:
    """Where the body of a url lies below its folder."""
    name = hashlib.sha256(url.encode()).hexdigest()
    return f"{name[:3]}/{name}"


def _chunks(body: BinaryIO) -> Iterator[bytes]:
    """The rest of a stream; a failure to read is told apart from one to write."""
    while True:
        try:
            chunk = body.read(zipread.CHUNK)
        except Exception as exc:
            raise zipread.MemberError(zipread.describe(exc)) from exc
        if not chunk:
            return
        yield chunk


def _fill(chunks: Iterator[bytes]):
    def fill(out: BinaryIO) -> tuple[int, str]:
        digest, size = hashlib.sha256(), 0
        for chunk in chunks:
            out.write(chunk)
            digest.update(chunk)
            size += len(chunk)
        return size, digest.hexdigest()

    return fill


def store_answers(folder: str, answers: Callable[[pa.RecordBatch], Iterator[tuple]], accepted: int):
    """A task that files the bodies answered with status ``accepted``, and drops all others.

    ``answers`` gives url, status, body (bytes, a stream or None) and failure for each row of a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        putter = store.Putter(folder)
        for batch in batches:
            rows = []
            for url, status, body, failure in answers(batch):
                path = size = None
                if status == accepted and body is not None:
                    path = body_path(url)
                    chunks = iter([body]) if isinstance(body, bytes) else _chunks(body)
                    size, _, outcome, error = putter.put(path, _fill(chunks))
                    if outcome != "written":  # the connection broke off
                        status, path, failure = None, None, error
                if hasattr(body, "close"):
                    body.close()
                rows.append({"url": url, "status_code": status, "path": path, "body_bytes": size, "failure": failure})
            yield pa.RecordBatch.from_pylist(rows, schema=_RESPONSE)

    return run


def stored_bodies(folder: str) -> Opener:
    """Opens the files that :func:`store_answers` left in a folder."""

    def open_at(url: str, start: int) -> BinaryIO:
        fs, base = store.filesystem(folder)
        body = fs.open_input_file(f"{base}/{body_path(url)}")
        body.seek(start)
        return body

    return open_at


def strong_tag(etag: str | None) -> bool:
    """Whether an entity tag vouches for equal bytes."""
    return bool(etag) and not etag.startswith("W/")


def part_path(url: str, etag: str, start: int) -> str:
    """Where the bytes of an unfinished download from ``start`` on lie below the folder."""
    tag = hashlib.sha256(etag.encode()).hexdigest()[:16]
    return f"{PARTS}/{body_path(url)}/{tag}/{start:020d}"


class _Unfinished:
    """The pieces of one url's content that earlier runs have fetched, in order and without a gap."""

    def __init__(self, fs: pafs.FileSystem, base: str, url: str, etag: str):
        self.fs, self.base, self.url, self.etag = fs, base, url, etag
        folder = f"{base}/{part_path(url, etag, 0)}".rsplit("/", 1)[0]
        found = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        self.pieces, self.size, self.begun = [], 0, bool(found)
        for info in sorted(found, key=lambda i: i.path):
            if int(info.path.rsplit("/", 1)[1]) == self.size and info.size:
                self.pieces.append(info.path)
                self.size += info.size

    def fetch(self, body: BinaryIO) -> int:
        """Add the rest as a piece of its own, which stays if the connection breaks off."""
        path = f"{self.base}/{part_path(self.url, self.etag, self.size)}"
        self.fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.pieces.append(path)
        fetched = 0
        with self.fs.open_output_stream(path) as out:
            for chunk in _chunks(body):
                out.write(chunk)
                fetched += len(chunk)
        return fetched

    def read(self) -> Iterator[bytes]:
        for path in self.pieces:
            with self.fs.open_input_stream(path) as piece:
                yield from _chunks(piece)


def _finish(folder: str, opener: Opener):
    def finish(putter: store.Putter, url: str, etag: str | None) -> dict:
        if not strong_tag(etag):
            with opener(url, 0) as body:
                size, sha256, outcome, error = putter.put(body_path(url), _fill(_chunks(body)))
            if outcome != "written":
                raise zipread.MemberError(error)
            return {"resumed": False, "fetched_bytes": size, "size_bytes": size, "sha256": sha256}
        held = _Unfinished(putter.fs, putter.base, url, etag)
        with opener(url, held.size) as body:
            fetched = held.fetch(body)
        size, sha256, outcome, error = putter.put(body_path(url), _fill(held.read()))
        if outcome != "written":
            raise zipread.MemberError(error)
        return {"resumed": held.begun, "fetched_bytes": fetched, "size_bytes": size, "sha256": sha256}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        putter = store.Putter(folder)
        for batch in batches:
            rows = []
            for target in batch.to_pylist():
                url, length = target["url"], target["content_length"]
                try:
                    done = finish(putter, url, target["etag"])
                    done["complete"] = None if length is None else done["size_bytes"] == length
                except Exception as exc:
                    done = {"failure": zipread.describe(exc)}
                rows.append({"url": url} | done)
            yield pa.RecordBatch.from_pylist(rows, schema=_FINISHED)

    return run


#: Urls that one task downloads, about.
URLS_PER_TASK = 200


def finish_downloads(targets: DataFrame, opener: Opener, folder: str) -> DataFrame:
    """Download each url into a file of ``folder``, going on where an earlier run stopped.

    ``targets`` has one row for each url: ``url``, and the ``etag`` and
    ``content_length`` it is served with now.  Only content under the same strong
    tag is continued; everything else is fetched from the start.  Returns for each
    url: ``resumed``, ``fetched_bytes``, ``size_bytes``, ``sha256``, ``complete``
    (null where no length is declared), and ``failure`` where the download stopped
    again; what it has by then is kept.
    """
    ship_package(targets.sparkSession)
    store.ensure_root(folder)
    chosen = materialize(targets.select("url", "etag", "content_length"), "download-targets")
    tasks = max(targets.sparkSession.sparkContext.defaultParallelism, chosen.count() // URLS_PER_TASK)
    return materialize(chosen.repartition(tasks, F.xxhash64("url")).mapInArrow(_finish(folder, opener), FINISHED_SQL), "downloads")
