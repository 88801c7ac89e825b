"""Personal data in texts: mail addresses, network addresses, card and phone numbers.

The tagger knows the shapes of words and what stands before them, so it finds
personal data that no pattern accepts, such as national phone numbers.

Edge cases: a null or empty text has no spans; equal texts get equal spans; a
number of any length is read in linear time.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from landfall.llm.chain import Features, bucket
from landfall.llm.examples import PERSONAL_FORMS
from landfall.llm.spans import Detector, fit_detector
from landfall.llm.text import sample_texts
from landfall.llm.tokens import DIGIT, LETTER, NOT_SPACE, Words, byte_table

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def mail_addresses(text: str) -> list[tuple[int, int]]:
    """Looks left and right of each @, so long words without one cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def network_addresses(text: str) -> list[tuple[int, int]]:
    def small(part: str) -> bool:
        part = part.lstrip("0")
        return len(part) < 4 and int(part or 0) <= 255

    return [m.span() for m in ADDRESS.finditer(text) if all(map(small, m.groups()))]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def card_numbers(text: str) -> list[tuple[int, int]]:
    return [
        m.span() for m in NUMBER.finditer(text) if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)
    ]


def phone_numbers(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]


FINDERS = {"email": mail_addresses, "ip": network_addresses, "card": card_numbers, "phone": phone_numbers}


UPPER, LOWER_CASE = byte_table((65, 90)), byte_table((97, 122), (128, 255))


def word_kinds(words: Words) -> np.ndarray:
    """Which classes of characters a word has, and about how long it is."""
    kinds = np.minimum((words.ends - words.starts) // 3, 15).astype(np.uint64)
    for bit, table in enumerate((UPPER, LOWER_CASE, DIGIT, NOT_SPACE & ~LETTER & ~DIGIT), 4):
        kinds |= (words.count(table) > 0).astype(np.uint64) << np.uint64(bit)
    return kinds + np.uint64(1)


def shape_features(words: Words) -> Features:
    """The shape and kind of a word, those of its neighbours, and the words before it."""
    shapes, own, kinds = words.shapes(), words.hashes(), word_kinds(words)
    digits = np.minimum(words.count(DIGIT), 31).astype(np.uint64)
    bytes_ = np.minimum(words.ends - words.starts, 63).astype(np.uint64)
    mixed, kind = shapes * np.uint64(31), kinds * np.uint64(0x9E3779B97F4A7C15)
    before, second, after = (words.neighbour(own, step) for step in (-1, -2, 1))
    columns = [
        *(shapes, mixed + digits, digits * np.uint64(64) + bytes_, kinds, own),
        *(mixed ^ words.neighbour(shapes, step) for step in (-1, 1)),
        *(kind ^ near for near in (before, second, after, words.neighbour(kinds, -1), words.neighbour(kinds, 1))),
    ]
    return Features(np.stack([bucket(column, salt) for salt, column in enumerate(columns, 1)], 1))


def fit_personal_data(docs: DataFrame, text: str = "text", rows: int = 400) -> Detector:
    """A detector whose tagger learns from made-up phrases among the words of at most ``rows`` texts."""
    return fit_detector(sample_texts(docs, text, rows), FINDERS, shape_features, PERSONAL_FORMS)
