"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are joined to blocks of bounded size, so a task's memory depends neither
on the number of rows in a batch nor on the length of a text.  A text longer
than a block is cut between words and goes on in the next one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes of text that are worked on at once.
BLOCK_BYTES = 1 << 20
#: Words in one sequence of a chain model.
SEQUENCE_WORDS = 256

_random = np.random.default_rng(20)
_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 1 << 63, 1024, np.uint64) | np.uint64(1)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in these inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_table((9, 13), (32, 32))
#: ASCII letters, and all bytes of characters beyond ASCII.
LETTER = byte_table((65, 90), (97, 122), (128, 255))
#: A-Z as a-z, everything else as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
DIGIT = byte_table((48, 57))
#: The class of each byte in a word's shape: a, A, 0, or the character itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91] = ord("A")
SHAPE[48:58] = ord("0")


@dataclass
class Block:
    """``data`` holds pieces of texts, each followed by a line feed."""

    data: np.ndarray
    rows: np.ndarray  #: for each piece, the row of its text
    begins: np.ndarray  #: for each piece, where it begins in ``data``
    skipped: np.ndarray  #: for each piece, the bytes of its text in earlier pieces

    def words(self, inside: np.ndarray = NOT_SPACE) -> Words:
        """Maximal runs of the bytes for which the table ``inside`` is true."""
        held = inside[self.data]
        edges = np.flatnonzero(np.diff(held, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        return Words(self, starts, ends, np.searchsorted(self.begins, starts, "right") - 1, np.flatnonzero(held))


@dataclass
class Words:
    block: Block
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    at: np.ndarray  #: positions of all bytes of words

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def firsts(self) -> np.ndarray:
        """Where each word begins within ``at``."""
        lengths = self.ends - self.starts
        return np.cumsum(lengths) - lengths

    def hashes(self, codes: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, of its bytes or of ``codes`` in their place."""
        if not len(self):
            return np.zeros(0, np.uint64)
        codes = self.block.data[self.at] if codes is None else codes
        firsts = self.firsts
        place = np.arange(len(self.at)) - np.repeat(firsts, self.ends - self.starts)
        return mix(np.add.reduceat(_VALUES[codes] * _PLACES[place & 1023], firsts))

    def count(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each word the table marks."""
        return np.add.reduceat(table[self.block.data[self.at]], self.firsts, dtype=np.int32) if len(self) else np.zeros(0, np.int32)

    def shapes(self) -> np.ndarray:
        """A hash of each word's shape: letters, capitals and digits as classes, runs of a class as one."""
        if not len(self):
            return np.zeros(0, np.uint64)
        codes = SHAPE[self.block.data[self.at]]
        firsts = self.firsts
        new = np.diff(codes, prepend=0) != 0
        new[firsts] = True
        place = np.cumsum(new)
        place -= np.repeat(place[firsts], self.ends - self.starts)
        return mix(np.add.reduceat(_VALUES[codes] * _PLACES[place & 1023] * new, firsts))

    def neighbour(self, values: np.ndarray, step: int) -> np.ndarray:
        """The value of the word ``step`` words later in the same text, 0 where there is none."""
        moved, piece = np.roll(values, -step), np.roll(self.piece, -step)
        place = np.arange(len(values)) + step
        moved[(piece != self.piece) | (place < 0) | (place >= len(values))] = 0
        return moved

    def sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and length of each run of up to :data:`SEQUENCE_WORDS` words of one text."""
        begins = np.flatnonzero(np.diff(self.piece, prepend=-1))
        lengths = np.diff(begins, append=len(self))
        parts = -(-lengths // SEQUENCE_WORDS)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        firsts = np.repeat(begins, parts) + nth * SEQUENCE_WORDS
        return firsts, np.minimum(np.repeat(begins + lengths, parts) - firsts, SEQUENCE_WORDS)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def _pieces(texts: Iterable[str | None], size: int) -> Iterator[tuple[int, int, bytes]]:
    for row, text in enumerate(texts):
        data = (text or "").encode()
        begin = 0
        while len(data) - begin > size:
            end = max(data.rfind(b" ", begin + 1, begin + size), data.rfind(b"\n", begin + 1, begin + size))
            if end < 0:  # one word longer than a block stays whole
                found = [x for x in (data.find(b" ", begin + size), data.find(b"\n", begin + size)) if x > 0]
                end = min(found, default=len(data))
            yield row, begin, data[begin:end]
            begin = end
        yield row, begin, data[begin:]


def blocks(texts: Iterable[str | None], size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, in blocks of about ``size`` bytes."""
    held: list[tuple[int, int, bytes]] = []
    total = 0
    for piece in _pieces(texts, size):
        if held and total + len(piece[2]) > size:
            yield _block(held)
            held, total = [], 0
        held.append(piece)
        total += len(piece[2]) + 1
    if held:
        yield _block(held)


def _block(held: list[tuple[int, int, bytes]]) -> Block:
    rows, skipped, parts = zip(*held, strict=True)
    lengths = np.array([len(p) + 1 for p in parts])
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    return Block(data, np.array(rows), np.cumsum(lengths) - lengths, np.array(skipped))
