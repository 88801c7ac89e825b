"""A quality classifier: a factorisation machine over words, text structure and metadata.

A text is described by its hashed words, weighted by how often it has them, by
measures of its structure and size in steps of a factor, and by the values of
the metadata columns that the machine is fitted with.  Besides a weight,
each feature has a short vector, and every pair of features in a text adds the
product of their vectors: ``half the square of the sum less the sum of the
squares``, so pairs cost no more than the features themselves.

Edge cases: a null or empty text is scored by its structure and metadata alone;
equal texts with equal metadata get equal scores; a missing metadata value is a
value of its own; extra columns are kept; without any label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from landfall.llm.tokens import DIGIT, LETTER, NOT_SPACE, blocks, byte_table
from landfall.session import ship_package

WORD_BITS = 16
FACTORS = 8
#: Steps in which a measure is told apart.
LEVELS = 16
COUNTED = (
    NOT_SPACE,
    byte_table((65, 90)),
    DIGIT,
    NOT_SPACE & ~LETTER & ~DIGIT,
    byte_table((10, 10)),
    byte_table((128, 255)),
)
#: Measures of a text: the counted bytes, words, distinct words, and words equal to the one before.
MEASURES = len(COUNTED) + 3
#: Characters of text that are scored at once, which bounds a task's memory.
SCORED_CHARS = 1 << 21
#: Longer texts are not learned from, so the sample that the driver gets has a bounded size.
LEARNED_BYTES = 1 << 15
#: Features that the values of metadata columns are hashed to, after those of words and measures.
METADATA_SLOTS = 1 << 12
FIRST_SLOT = (1 << WORD_BITS) + MEASURES * LEVELS


@dataclass
class Examples:
    """Features of texts in rows: ``ids`` and ``values``, each text's from ``firsts`` on."""

    ids: np.ndarray
    values: np.ndarray
    firsts: np.ndarray

    def take(self, rows: np.ndarray) -> Examples:
        lengths = np.diff(self.firsts, append=len(self.ids))[rows]
        firsts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.firsts[rows] - firsts, lengths)
        return Examples(self.ids[at], self.values[at], firsts)


def metadata_slots(docs: DataFrame, names: Sequence[str]) -> Column:
    """The feature of each metadata column's value: numbers in steps of a factor, others as they are."""

    def slot(name: str) -> Column:
        value = [docs[name].cast("string")]
        if isinstance(docs.schema[name].dataType, NumericType):
            number = docs[name].cast("double")
            value = [F.signum(number), F.floor(F.log2(1 + F.abs(number)) * 2)]
        return F.pmod(F.xxhash64(F.lit(name), *value), F.lit(METADATA_SLOTS)).cast("int")

    return F.array(*map(slot, names)).cast("array<int>")


def describe(texts: list[str | None], metadata: Sequence[Sequence[int]] | None = None) -> Examples:
    """The features of each text and its metadata slots; a text cut over blocks is put together again."""
    n = len(texts)
    slots = np.array([[]] * n if metadata is None else [list(m) for m in metadata], np.int64).reshape(n, -1)
    counts = np.zeros((MEASURES, n))
    sizes = np.zeros(n)
    keys, amounts = [np.zeros(0, np.int64)], [np.zeros(0)]
    for block in blocks(texts):
        ends = np.append(block.begins[1:], len(block.data)) - 1
        np.add.at(sizes, block.rows, ends - block.begins)
        for k, table in enumerate(COUNTED):
            # The line feed that ends each piece is not part of the text.
            np.add.at(counts[k], block.rows, np.add.reduceat(table[block.data], block.begins, dtype=np.int64) - table[10])
        words = block.words()
        if not len(words):
            continue
        row, own = block.rows[words.piece], words.hashes()
        counts[-3] += np.bincount(row, minlength=n)
        same = (own[1:] == own[:-1]) & (row[1:] == row[:-1])
        counts[-1] += np.bincount(row[1:][same], minlength=n)
        found, often = np.unique(row.astype(np.int64) << WORD_BITS | (own >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
        keys.append(found)
        amounts.append(often)
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    often = np.bincount(where, np.concatenate(amounts), len(found))
    row = found >> WORD_BITS
    counts[-2] = np.bincount(row, minlength=n)
    length = np.sqrt(np.bincount(row, often**2, n))
    # Shares of the size on a logarithmic scale, and the size itself in place of the first.
    shares = counts / np.maximum(np.where(np.arange(MEASURES)[:, None] < len(COUNTED), sizes, counts[-3]), 1)
    levels = np.log2(1 + shares * 4095) * (LEVELS / 12.01)
    levels[-3] = np.log2(1 + counts[-3]) / 2
    structure = (1 << WORD_BITS) + np.arange(MEASURES)[:, None] * LEVELS + np.clip(levels, 0, LEVELS - 1).astype(np.int64)
    ids = np.concatenate([found & ((1 << WORD_BITS) - 1), structure.T.ravel(), FIRST_SLOT + slots.ravel()])
    values = np.concatenate([often / length[row], np.ones(MEASURES * n + slots.size)])
    owner = np.concatenate([row, np.repeat(np.arange(n), MEASURES), np.repeat(np.arange(n), slots.shape[1])])
    order = np.argsort(owner, kind="stable")
    return Examples(ids[order], values[order].astype(np.float32), np.searchsorted(owner[order], np.arange(n)))


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    #: The metadata columns it was fitted with.
    metadata: tuple[str, ...] = ()

    def sums(self, x: Examples) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text before the logistic curve, and its sum of vectors."""
        linear = np.add.reduceat(self.weights[x.ids] * x.values, x.firsts)
        parts = self.vectors[x.ids] * x.values[:, None]
        total = np.add.reduceat(parts, x.firsts)
        squares = np.add.reduceat((parts**2).sum(1), x.firsts)
        return self.bias + linear + 0.5 * ((total**2).sum(1) - squares), total

    def score(self, texts: list[str | None], metadata: Sequence[Sequence[int]] | None = None) -> np.ndarray:
        """The chance of label 1 for each text with its metadata slots."""
        sizes = np.cumsum([0] + [len(t or "") for t in texts])
        found, begin = [np.zeros(0)], 0
        while begin < len(texts):  # some texts at a time, or a single long one
            end = max(begin + 1, int(np.searchsorted(sizes, sizes[begin] + SCORED_CHARS, "right")) - 1)
            raw, _ = self.sums(describe(texts[begin:end], metadata[begin:end] if metadata is not None else None))
            found.append(1 / (1 + np.exp(-np.clip(raw, -30, 30).astype(float))))
            begin = end
        return np.concatenate(found)


def fit_machine(
    texts: list[str | None],
    labels: np.ndarray,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.05,
    penalty: float = 1e-4,
    metadata: Sequence[Sequence[int]] | None = None,
) -> Machine:
    """A machine fitted to labelled texts by logistic loss, with Adagrad steps."""
    random = np.random.default_rng(7)
    size = FIRST_SLOT + METADATA_SLOTS
    machine = Machine(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, FACTORS)).astype(np.float32))
    if not len(texts):
        machine.vectors[:] = 0
        return machine
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine.bias = float(np.log(share / (1 - share)))
    examples = describe(texts, metadata)
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            x = examples.take(rows)
            raw, total = machine.sums(x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[rows]) / len(rows)
            owner = np.repeat(np.arange(len(rows)), np.diff(x.firsts, append=len(x.ids)))
            pull = (error[owner] * x.values).astype(np.float32)
            touched, where = np.unique(x.ids, return_inverse=True)
            slope_w = np.bincount(where, pull, len(touched)) + penalty * machine.weights[touched]
            slope_v = penalty * machine.vectors[touched]
            np.add.at(slope_v, where, pull[:, None] * (total[owner] - machine.vectors[x.ids] * x.values[:, None]))
            seen_w[touched] += slope_w**2
            seen_v[touched] += slope_v**2
            machine.weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            machine.vectors[touched] -= rate * slope_v / np.sqrt(seen_v[touched])
    return machine


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = 6000,
    metadata: Sequence[str] = (),
) -> Machine:
    """A machine fitted to at most ``rows`` labelled texts, those with the smallest hashes of their keys.

    The values of the ``metadata`` columns are features like the words, and pair with them.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64(F.col("_key").cast("string")), "_key", "_label").limit(rows)
    described = docs.where(F.coalesce(F.octet_length(text), F.lit(0)) <= LEARNED_BYTES).select(key, text, metadata_slots(docs, metadata).alias("_slots"))
    found = described.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(key, text, "_label", "_slots").collect()
    found.sort(key=lambda r: (r[0], r[2], r[1] or "", r[3]))
    machine = fit_machine([r[1] for r in found], np.array([r[2] for r in found], float), metadata=[r[3] for r in found])
    machine.metadata = tuple(metadata)
    return machine


def with_quality(docs: DataFrame, machine: Machine, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that a text is of good quality.

    ``docs`` needs the metadata columns that the machine was fitted with.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series, slots: pd.Series) -> pd.Series:
        return pd.Series(machine.score([t if isinstance(t, str) else None for t in texts], list(slots)))

    return docs.withColumn("score", score(F.col(text), metadata_slots(docs, machine.metadata)))
