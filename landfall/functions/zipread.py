"""Per-archive ZIP helpers that run inside Spark tasks.

A ZIP archive is not a splittable Spark format, so one archive is one unit of
work: the operators hand each archive's bytes to these helpers on an
executor.  Member data is streamed in chunks, so memory stays bounded by the
archive body plus one chunk, whatever the size of a member.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

CHUNK = 1 << 20


class ArchiveError(Exception):
    """The body is not a readable ZIP archive (no valid central directory)."""


class MemberError(Exception):
    """A member's data fails to decompress or to match its checksum."""


def describe(exc: BaseException) -> str:
    """A short, stable description of an exception for an ``error`` column."""
    text = str(exc).strip()
    return f"{type(exc).__name__}: {text}" if text else type(exc).__name__


def open_archive(body: bytes | BinaryIO | None) -> zipfile.ZipFile:
    """Open a body or a seekable file as ZIP, reading only its central directory."""
    if body is None:
        raise ArchiveError("no body")
    try:
        return zipfile.ZipFile(io.BytesIO(body) if isinstance(body, bytes) else body)
    except Exception as exc:  # any failure to parse the directory
        raise ArchiveError(describe(exc)) from exc


def entry_name(info: zipfile.ZipInfo) -> str:
    """The entry name as stored: UTF-8 when flagged, else code page 437.

    ``orig_filename`` keeps the name exactly, before any clean-up.
    """
    return info.orig_filename


def entries(archive: zipfile.ZipFile) -> Iterator[tuple[int, zipfile.ZipInfo, str]]:
    """Central-directory entries in order: (0-based index, info, name)."""
    for index, info in enumerate(archive.infolist()):
        yield index, info, entry_name(info)


def stream_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield a member's decompressed bytes; the CRC is checked at the end."""
    try:
        with archive.open(info) as src:
            while True:
                chunk = src.read(CHUNK)
                if not chunk:
                    return
                yield chunk
    except Exception as exc:  # CRC mismatch, bad deflate/bzip2/LZMA data, ...
        raise MemberError(describe(exc)) from exc


def digest_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, str]:
    """Decompressed size and lower-case hex SHA-256 of one member."""
    h = hashlib.sha256()
    size = 0
    for chunk in stream_member(archive, info):
        h.update(chunk)
        size += len(chunk)
    return size, h.hexdigest()


def read_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bytes:
    """All decompressed bytes of one member (verified)."""
    return b"".join(stream_member(archive, info))


def copy_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, out: BinaryIO) -> tuple[int, str]:
    """Stream one member into ``out``; return its size and SHA-256."""
    h = hashlib.sha256()
    size = 0
    for chunk in stream_member(archive, info):
        out.write(chunk)
        h.update(chunk)
        size += len(chunk)
    return size, h.hexdigest()
