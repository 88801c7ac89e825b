"""Finding sensitive spans by patterns and by a tagger that learns from them.

Patterns give exact spans.  A conditional random field tags the words of the
same texts as the beginning of a span, inside one, or outside.  It is fitted to
a small labelled table of made-up phrases, most of which no pattern accepts
(see :mod:`landfall.llm.examples`).  What it finds where no pattern matches is
added as kind ``other``.

Spans depend on the text alone, never on its neighbours in a batch.  Texts are
tagged in sequences of :data:`~landfall.llm.tokens.SEQUENCE_WORDS` words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.chain import Chain, Features, empty_chain, fit_chain
from landfall.llm.examples import labelled
from landfall.llm.tokens import Words, blocks
from landfall.session import ship_package

OTHER = "other"
OUTSIDE, BEGIN, INSIDE = range(3)
SPANS = "array<struct<kind string, start int, end int>>"

#: Finds the spans of one kind in a text, as code points with the end exclusive.
Finder = Callable[[str], list[tuple[int, int]]]


@dataclass
class Detector:
    """``finders`` by kind, in the order of kinds, with the chain and its features."""

    finders: Mapping[str, Finder]
    features: Callable[[Words], Features]
    chain: Chain

    def by_pattern(self, text: str) -> list[tuple[str, int, int]]:
        """The spans of all patterns by start, then by kind as listed."""
        found = [(start, rank, kind, end) for rank, (kind, find) in enumerate(self.finders.items()) for start, end in find(text)]
        return [(kind, start, end) for start, _, kind, end in sorted(found)]

    def find(self, texts: Sequence[str | None]) -> list[list[tuple[str, int, int]]]:
        """The spans of each text by start; those of the tagger come last among equal starts."""
        spans = [self.by_pattern(text) if text else [] for text in texts]
        for row, start, end in self._tagged(texts):
            text = texts[row]
            while start < end and not text[start].isalnum() and text[start] != "+":
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            if start < end and all(end <= s or e <= start for _, s, e in spans[row]):
                spans[row].append((OTHER, start, end))
        return [sorted(found, key=lambda s: s[1]) for found in spans]

    def _tagged(self, texts: Sequence[str | None]) -> list[tuple[int, int, int]]:
        """Row, start and end in code points of each run of tagged words."""
        found = []
        for block in blocks(texts):
            words = block.words()
            if not len(words):
                continue
            tags = self.chain.decode(self.chain.scores(self.features(words)), *words.sequences())
            for first in np.flatnonzero(tags == BEGIN):
                last = first
                while last + 1 < len(tags) and tags[last + 1] == INSIDE and words.piece[last + 1] == words.piece[first]:
                    last += 1
                piece = words.piece[first]
                row, begin = int(block.rows[piece]), int(block.begins[piece])
                before = _code_points(texts[row], int(block.skipped[piece]))
                start = before + _length(block.data[begin : words.starts[first]])
                found.append((row, start, start + _length(block.data[words.starts[first] : words.ends[last]])))
        return found


def _length(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return len(data) - int(np.count_nonzero((data & 0xC0) == 0x80))


def _code_points(text: str, skipped: int) -> int:
    return _length(np.frombuffer(text.encode()[:skipped], np.uint8)) if skipped else 0


def fit_detector(
    texts: Sequence[str], finders: Mapping[str, Finder], features: Callable[[Words], Features], forms: Sequence[str]
) -> Detector:
    """A detector whose tagger is fitted to ``texts`` with made-up ``forms`` among their words."""
    labels = ["outside", "begin", "inside"]
    detector = Detector(finders, features, empty_chain(labels))
    examples = labelled([text for text in texts if text], forms)
    if not examples:
        detector.chain.moves[:, BEGIN] = -1  # nothing learned, so nothing is tagged
        detector.chain.weights[:, OUTSIDE] = 1
        return detector
    (block,) = blocks([text for text, _ in examples], 1 << 40)
    words = block.words()
    truth = np.full(len(words), OUTSIDE)
    for row, (text, spans) in enumerate(examples):
        for start, end in [*spans, *(found[1:] for found in detector.by_pattern(text))]:
            first = block.begins[row] + len(text[:start].encode())
            last = first + len(text[start:end].encode())
            low, high = np.searchsorted(words.ends, first, "right"), np.searchsorted(words.starts, last, "left")
            truth[low:high] = INSIDE
            truth[low] = BEGIN
    detector.chain = fit_chain(labels, features(words), truth, *words.sequences())
    return detector


def with_spans(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of kind, start and end (a null text has none)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        found = detector.find([t if isinstance(t, str) else None for t in texts])
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], dtype=object)

    return docs.withColumn("spans", find(F.col(text)))


def digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
