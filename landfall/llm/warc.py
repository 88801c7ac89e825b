"""Web archives: pages written as WARC records and read back in sequence.

Each record is a gzip member of its own.  The reader unpacks a file piece by
piece, takes a record's length from its headers, and checks the digest of every
payload, so it never holds more than one piece and one record's headers.

A payload that occurs more than once is stored once, in the record with the
smallest id; the others are revisit records that refer to it.

Edge cases: a null page has an empty payload; rows equal in id and payload are
written alike; a page with a null id comes after all others with its payload;
an empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import materialize, ship_package
from landfall.sources.store import filesystem

#: Payloads below this size are always stored in full.
LEAST_SHARED_BYTES = 100
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 32 << 20
PIECE = 1 << 16
END = b"\r\n\r\n"
RECORDS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def record(record_id: str, uri: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # A line break in an address would end the header.
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in uri),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to:
        headers["WARC-Refers-To"] = f"<{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + END) + packer.flush()


class _Reading:
    """A record whose bytes arrive piece by piece."""

    def __init__(self):
        self.held, self.headers, self.http = b"", None, None
        self.left, self.size, self.hash = 0, 0, hashlib.sha256()

    @staticmethod
    def _fields(head: bytes) -> dict[str, str]:
        lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in lines}

    def feed(self, data: bytes) -> None:
        if self.headers is None:
            self.held += data
            head, found, data = self.held.partition(END)
            if not found:
                return
            self.headers, self.held = self._fields(head), b""
            self.left = int(self.headers["content-length"])
            if "application/http" not in self.headers.get("content-type", ""):
                self.http = {"content-length": str(self.left)}
        block, rest = data[: self.left], data[self.left :]
        self.left -= len(block)
        if self.http is None and block:
            self.held += block
            head, found, block = self.held.partition(END)
            if found:
                self.http, self.held = self._fields(head), b""
            else:
                block = b""
        self.size += len(block)
        self.hash.update(block)
        if not self.left:
            self.held += rest

    def result(self) -> tuple[str, str, str | None, int, str]:
        """The record's row, once its member has ended."""
        if self.headers is None or self.http is None or self.left or self.held != END:
            raise ValueError("archive record is cut short or longer than it says")
        kind = self.headers["warc-type"]
        digest = self.headers.get("warc-payload-digest", self.hash.hexdigest()).removeprefix("sha256:")
        size = int(self.http["content-length"])
        if kind != "revisit" and (self.hash.hexdigest(), self.size) != (digest, size):
            raise ValueError(f"payload of {self.headers['warc-record-id']} does not match its digest")
        refers_to = self.headers.get("warc-refers-to")
        return self.headers["warc-record-id"][1:-1], kind, refers_to and refers_to[1:-1], size, digest


def read_records(stream: BinaryIO) -> Iterator[tuple[str, str, str | None, int, str]]:
    """The records of one archive in order, as rows of :data:`RECORDS`."""
    packed = stream.read(PIECE)
    while packed:
        member, reading = zlib.decompressobj(31), _Reading()
        while not member.eof:
            if not packed:
                raise ValueError("archive ends within a record")
            reading.feed(member.decompress(packed, PIECE))
            packed = member.unused_data or member.unconsumed_tail or (b"" if member.eof else stream.read(PIECE))
        packed = packed or stream.read(PIECE)
        yield reading.result()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` as archives in ``folder`` and return their ``path`` and ``records``.

    A task writes each archive under a temporary name and then moves it to a
    name made from its partition, so a repeated task replaces its own archives.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    full = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(uri), F.lit("")).alias("uri"), payload.alias("payload"))
    full = full.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    shared = (
        full.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("digest", "first")
    )
    placed = full.join(materialize(shared, "shared-payloads"), "digest", "left")
    revisits = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = placed.select("id", "uri", F.when(~revisits, F.col("payload")).alias("payload"), "size", "digest", F.when(revisits, F.col("first")).alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        fs, base = filesystem(folder)
        fs.create_dir(base, recursive=True)
        part, number, out, done, count = TaskContext.get().partitionId(), 0, None, 0, 0

        def close() -> pd.DataFrame:
            out.close()
            path = f"{base}/part-{part:05d}-{number:05d}.warc.gz"
            fs.move(waiting, path)
            return pd.DataFrame({"path": [path], "records": [count]})

        for batch in batches:
            for x in batch.itertuples(index=False):
                if out is None:
                    waiting = f"{base}/.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(waiting)
                first = None if pd.isna(x.first) else f"urn:page:{int(x.first)}"
                own = f"urn:page:{'' if pd.isna(x.id) else int(x.id)}"
                data = record(own, x.uri, x.payload or b"", x.size, x.digest, first)
                out.write(data)
                done, count = done + len(data), count + 1
                if done >= ARCHIVE_BYTES:
                    yield close()
                    number, out, done, count = number + 1, None, 0, 0
        if out is not None:
            yield close()

    # Ids as text: pandas would turn long integers beside nulls into floats.
    as_text = rows.withColumns({"id": F.col("id").cast("string"), "first": F.col("first").cast("string")})
    return materialize(as_text.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of all ``archives``, a table with ``path``, in ``folder``; one task reads whole files."""
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = filesystem(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                with fs.open_input_stream(path, compression=None) as stream:
                    held = []
                    for row in read_records(stream):
                        held.append(row)
                        if len(held) == 10_000:
                            yield pd.DataFrame(held, columns=names)
                            held = []
                    yield pd.DataFrame(held, columns=names)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)
