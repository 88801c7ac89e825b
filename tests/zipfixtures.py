"""Small ZIP archives built in memory for the tests (all content made up)."""

from __future__ import annotations

import io
import struct
import zipfile


def make_zip(entries, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """A ZIP of (name, bytes or None for a folder) in the given order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=compression) as z:
        for name, data in entries:
            if data is None:
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(zipfile.ZipInfo(name), data, compress_type=compression)
    return buf.getvalue()


def corrupt_member(body: bytes, name: str) -> bytes:
    """Flip one stored data byte of a member so its CRC no longer matches."""
    z = zipfile.ZipFile(io.BytesIO(body))
    info = z.getinfo(name)
    header = info.header_offset
    name_len, extra_len = struct.unpack("<HH", body[header + 26 : header + 30])
    start = header + 30 + name_len + extra_len
    data = bytearray(body)
    data[start] ^= 0xFF
    return bytes(data)
