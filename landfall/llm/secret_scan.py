"""Secrets in texts: assigned passwords and tokens, access keys, long hexadecimal strings.

The tagger knows the shape of a word, the words before and after it, and what
kind of file it stands in, judged by the share of digits and symbols.

Edge cases: a null or empty text has no spans; equal texts get equal spans.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from landfall.llm.chain import Features, bucket
from landfall.llm.examples import SECRET_FORMS
from landfall.llm.personal_data import shape_features, word_kinds
from landfall.llm.spans import Detector, fit_detector
from landfall.llm.text import sample_texts
from landfall.llm.tokens import DIGIT, LETTER, NOT_SPACE, Words

#: Letters match in either case, but only ASCII ones.
ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")


def assignments(text: str) -> list[tuple[int, int]]:
    if "=" not in text and ":" not in text:
        return []
    return [m.span() for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]


def access_keys(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in ACCESS_KEY.finditer(text)]


def hexadecimals(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in HEXADECIMAL.finditer(text)]


FINDERS = {"assign": assignments, "access": access_keys, "hex": hexadecimals}
SYMBOL = NOT_SPACE & ~LETTER & ~DIGIT


def secret_features(words: Words) -> Features:
    """Shapes, kinds and neighbouring words, and the shares of digits and symbols in the file."""
    lengths = np.maximum(words.ends - words.starts, 1)
    total = np.bincount(words.piece, lengths)

    def share(table: np.ndarray) -> np.ndarray:
        counted = np.bincount(words.piece, words.count(table)) / np.maximum(total, 1)
        return np.minimum(counted * 32, 7).astype(np.uint64)[words.piece]

    file = share(DIGIT) * np.uint64(8) + share(SYMBOL)
    kinds = word_kinds(words)
    columns = [kinds * np.uint64(64) + file, words.shapes() * np.uint64(31) + file]
    more = np.stack([bucket(column, salt) for salt, column in enumerate(columns, 21)], 1)
    return Features(np.concatenate([shape_features(words).fixed, more], 1))


def fit_secrets(docs: DataFrame, text: str = "text", rows: int = 400) -> Detector:
    """A detector whose tagger learns from made-up phrases among the words of at most ``rows`` texts."""
    return fit_detector(sample_texts(docs, text, rows), FINDERS, secret_features, SECRET_FORMS)
