"""Fill-in-the-middle examples: a text is cut in three, and its middle moves to the end.

Cuts fall between lines or between words.  The bytes of many texts get one class
each, and a wavelet matrix over the classes answers how many bytes of a class
stand before any position.  Such ranks add up to the number of units in a text
and to its code points, and bisection on them finds where a unit ends.  All
texts of a block are counted and cut at once.

Edge cases: a null text counts as empty; an empty text, or one that holds a
sentinel, stays plain; equal rows are cut alike; a null key is replaced by a
hash of the text; an empty table gives an empty result; input columns named
like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import carried
from landfall.llm.tokens import byte_table
from landfall.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RESULTS = ("n", "form", "prefix_chars", "middle_chars", "output")
#: Texts are put into one matrix up to so many bytes; a longer text has one of its own.
BLOCK_BYTES = 1 << 22

#: Classes of bytes.  White space is told apart by whether more of it follows.
OTHER, CONTINUED, SPACE, LAST_SPACE, NEWLINE, LAST_NEWLINE = range(6)
CLASS_BITS = 3
#: The classes that end a unit.  A word owns the white space after it.
UNITS = {"lines": (NEWLINE, LAST_NEWLINE), "words": (LAST_SPACE, LAST_NEWLINE)}
WHITE = byte_table((9, 13), (32, 32))
CONTINUATION = byte_table((0x80, 0xBF))


class WaveletMatrix:
    """Counts of each class before any position, in about half a byte for each position."""

    def __init__(self, codes: np.ndarray, bits: int = CLASS_BITS):
        self.bits, self.levels = bits, []
        for bit in range(bits - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((words, counts, len(codes) - int(np.count_nonzero(ones))))
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` positions have this class."""
        low, high = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for bit, (words, counts, zeros) in zip(range(self.bits - 1, -1, -1), self.levels, strict=True):
            ends = []
            for end in (low, high):
                inside = words[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
                ones = counts[end >> 6] + np.bitwise_count(inside)
                ends.append(zeros + ones if code >> bit & 1 else end - ones)
            low, high = ends
        return high - low

    def ranks(self, codes: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` positions have one of these classes."""
        return sum(self.rank(code, at) for code in codes)


@dataclass
class Cuts:
    """Units of each text, and the code points before its first cut and between its cuts."""

    units: np.ndarray
    prefix: np.ndarray
    middle: np.ndarray


def _classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    white = WHITE[data]
    last = white & ~np.append(white[1:], False)
    filled = ends[ends > 0]
    last[filled - 1] = white[filled - 1]  # white space of the next text does not follow this one's
    return np.where(white, np.where(data == 10, NEWLINE, SPACE) + last, CONTINUATION[data].astype(np.uint8)).astype(np.uint8)


def cut_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str) -> Cuts:
    """Cut the texts at ``data[starts:ends]``, which lie side by side.

    ``draws`` has two numbers for each text; their remainders by the number of
    units plus one say after how many units it is cut.
    """
    matrix, enders = WaveletMatrix(_classes(data, ends)), UNITS[unit]
    before = matrix.ranks(enders, starts)
    ended = matrix.ranks(enders, ends) - before
    last = np.maximum(ends - 1, starts)
    open_end = (ends > starts) & (matrix.ranks(enders, ends) == matrix.ranks(enders, last))
    units = ended + open_end
    wanted = np.sort(draws % (units + 1), axis=0)
    low, high = np.broadcast_to(starts, wanted.shape).copy(), np.broadcast_to(ends, wanted.shape).copy()
    while (searching := low < high).any():
        half = (low + high) // 2
        enough = matrix.ranks(enders, half) - before >= wanted
        high = np.where(searching & enough, half, high)
        low = np.where(searching & ~enough, half + 1, low)
    first, second = (cut - matrix.rank(CONTINUED, cut) for cut in low)
    return Cuts(units, first - (starts - matrix.rank(CONTINUED, starts)), second - first)


def text_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have up to ``size`` bytes together, or a single text that is longer."""
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield begin, end
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, and where each begins; one more offset ends the last."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), offsets


def cut_texts(texts: pa.Array, draws: np.ndarray, unit: str = "lines") -> Cuts:
    """Where to cut each of many texts; ``draws`` has a column of two numbers for each."""
    data, offsets = text_bytes(texts)
    found = [Cuts(*[np.zeros(0, np.int64)] * 3)]
    for begin, end in text_blocks(offsets):
        base = offsets[begin]
        found.append(
            cut_block(data[base : offsets[end]], offsets[begin:end] - base, offsets[begin + 1 : end + 1] - base, draws[:, begin:end], unit)
        )
    return Cuts(*(np.concatenate([getattr(f, name) for f in found]) for name in ("units", "prefix", "middle")))


def rearrange(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "lines",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` is the number of units.  ``output`` is the text as a model reads it:
    prefix, suffix, middle (``psm``), suffix, prefix, middle (``spm``), each part
    after its sentinel, or the text as it is (``plain``).  ``percent`` of the
    texts are rearranged, ``suffix_first_percent`` of those with the suffix first.
    All choices follow from the key and ``seed``.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("n long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = cut_texts(texts, np.stack([first.to_numpy(), second.to_numpy()]), unit)
        return pa.StructArray.from_arrays([found.units, found.prefix, found.middle], ["n", "prefix_chars", "middle_chars"])

    whole = F.coalesce(F.col(text), F.lit(""))
    stable = F.coalesce(F.col(key).cast("string"), F.xxhash64(text).cast("string"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), stable), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(sentinel))
    form = (
        F.when((whole == "") | marked | (draws[2] % 100 >= percent), PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    made = docs.select(
        F.struct("*").alias("row"), whole.alias("whole"), form.alias("form"), cut(whole, draws[0], draws[1]).alias("cuts")
    )
    kept, form, cuts = F.col("whole"), F.col("form"), F.col("cuts")
    before, inside = cuts["prefix_chars"].cast("int"), cuts["middle_chars"].cast("int")
    prefix = F.substring(kept, F.lit(1), before)
    middle = F.substring(kept, before + 1, inside)
    suffix = F.substring(kept, before + inside + 1, F.length(kept))
    output = (
        F.when(form == PLAIN, kept)
        .when(form == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return made.select(
        *carried(docs, RESULTS),
        cuts["n"].alias("n"),
        form.alias("form"),
        F.when(form != PLAIN, cuts["prefix_chars"]).alias("prefix_chars"),
        F.when(form != PLAIN, cuts["middle_chars"]).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
