"""Read the lines of stored text files with their numbers.

Spark's text reader skips hidden files, gives no line numbers and replaces
bytes that are not UTF-8.  Here files are cut into pieces that tasks read side
by side, lines stay bytes, and each line's number follows from the lines that
the earlier pieces of its file hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import materialize, ship_package
from landfall.sources.store import filesystem, tasks_for

#: A task reads a file in pieces of so many bytes, plus the rest of the last line.
PIECE_BYTES = 8 << 20
_PIECE_LINES = pa.schema([("object_key", pa.string()), ("start", pa.int64()), ("nth", pa.int64()), ("line", pa.binary())])


def piece_lines(src: BinaryIO, start: int, size: int) -> list[bytes]:
    """The lines that begin in ``size`` bytes from ``start`` on, without their LF or CR LF."""
    src.seek(max(0, start - 1))
    data = src.read(size + (start > 0))
    if start:  # a line begins after a line feed
        _, found, data = data.partition(b"\n")
        if not found:
            return []
    if not data:
        return []
    parts = [data]
    while not parts[-1].endswith(b"\n"):
        more = src.read(1 << 16)
        if not more:
            break
        rest, found, _ = more.partition(b"\n")
        parts.append(rest + found)
    *lines, last = b"".join(parts).split(b"\n")
    return [line.removesuffix(b"\r") for line in lines] + ([last] if last else [])


def _begins_with(src: BinaryIO, line: bytes) -> bool:
    head = src.read(len(line) + 2)
    return head == line or head.startswith((line + b"\n", line + b"\r\n"))


def _read_pieces(root: str, size: int, first_line: bytes | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(root)
        for batch in batches:
            for key, start in zip(*(batch.column(c).to_pylist() for c in ("object_key", "start")), strict=True):
                with fs.open_input_file(f"{base}/{key}") as src:
                    if first_line is not None and not _begins_with(src, first_line):
                        continue
                    lines = piece_lines(src, start, size)
                n = len(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * n), pa.array([start] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(lines, pa.binary())],
                    schema=_PIECE_LINES,
                )

    return read


def read_lines(objects: DataFrame, root: str, first_line: str | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every line of ``objects`` (object_key, size_bytes) below ``root``.

    Columns: object_key, line_number (from 1) and line, its bytes without the
    LF or CR LF at its end.  With ``first_line``, only files whose first line is
    exactly that are read further.  An empty file has no lines.
    """
    spark = objects.sparkSession
    ship_package(spark)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(piece_bytes).cast("long"))
    pieces = materialize(
        objects.where(F.col("size_bytes") > 0).select("object_key", "size_bytes", F.explode(starts).alias("start")), "pieces"
    )
    found = pieces.agg(F.count(F.lit(1)), F.sum(F.least(F.col("size_bytes") - F.col("start"), F.lit(piece_bytes)))).first()
    spread = pieces.select("object_key", "start").repartition(tasks_for(spark, found[0], found[1] or 0), "object_key", "start")
    wanted = first_line.encode() if first_line is not None else None
    lines = materialize(
        spread.mapInArrow(_read_pieces(root, piece_bytes, wanted), "object_key string, start long, nth long, line binary"), "lines"
    )
    earlier = Window.partitionBy("object_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        lines.groupBy("object_key", "start")
        .agg(F.count(F.lit(1)).alias("held"))
        .select("object_key", "start", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    )
    return lines.join(before, ["object_key", "start"]).select(
        "object_key", (F.col("before") + F.col("nth") + 1).alias("line_number"), "line"
    )
