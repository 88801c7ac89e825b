"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"
SYLLABLES = "an ber cho dra el fin gor hul ist jen kor lum mar nov ost pel".split()


def prose(random_, words):
    """Made-up prose of the given number of words."""
    made = ["".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(words)]
    return " ".join(w + (".\n" if i % 11 == 10 else "") for i, w in enumerate(made))


@pytest.fixture(scope="session")
def texts():
    """Prose with exact and near copies, repeats, a very long text, and odd ones."""
    r = random.Random(8)
    long = [prose(r, r.randint(25, 400)) for _ in range(30)]
    copies = [long[0]] * 12 + [long[1] + " end", long[1] + " END", "  " + long[2].upper()]
    odd = [None, "", " ", "\n\n", "one", "two words", "a b c", "é Ü ß 🎉 中文", "\x1c\x85\xa0 x", "the " * 60, "a\nb\na\nb\n\n"]
    return long + copies + odd + odd[:3] + [prose(r, 30_000), "x" * 200_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """One row for each text, with a column named like a result of the operators."""
    rows = [(i, t, "xx", [None, "", "b", "a", "a"][i % 5], len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
