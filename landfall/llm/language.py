"""Language identification of whole texts, word by word.

A conditional random field labels every word of a text with a language, so a
text that switches between languages is followed through its switches.  A word
is described by its letter trigrams, its first and last letters and itself, the
lexicon that the training texts give.  The language of a text is that with the
greatest share of its words' probability.

Edge cases: a null text or one without a letter is ``und`` with score 0; equal
texts get equal results; extra columns are kept; without any labelled text to
learn from, every text is ``und``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.chain import Chain, Features, bucket, empty_chain, fit_chain
from landfall.llm.text import SAMPLE_BYTES
from landfall.llm.tokens import LETTER, LOWER, Words, blocks
from landfall.session import ship_package

UNKNOWN = "und"
#: Words of one language in a row in the sequences made for training.
RUN_WORDS = 24


def _features(words: Words) -> Features:
    """Trigrams around each byte of a word, its ends and the word itself."""
    low = np.where(LETTER, LOWER, 0).astype(np.uint64)[words.block.data]
    around = np.concatenate([[0], low, [0, 0, 0]]).astype(np.uint64)
    trigrams = around[:-3] | around[1:-2] << np.uint64(8) | around[2:-1] << np.uint64(16)
    first = trigrams[words.starts + 1] if len(words) else trigrams[:0]
    last = trigrams[words.ends - 1] if len(words) else trigrams[:0]
    own = words.hashes(low[words.at].astype(np.uint8))
    fixed = np.stack([bucket(own, 1), bucket(first, 2), bucket(last, 3)], 1)
    return Features(fixed, bucket(trigrams[words.at], 4), words.firsts)


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", texts_per_language: int = 300
) -> Chain:
    """A chain fitted to up to ``texts_per_language`` labelled texts of each language.

    The texts are those of up to :data:`~landfall.llm.text.SAMPLE_BYTES` bytes with the
    smallest hashes of their keys.  Runs of words
    of different languages are strung together, so that switches are learned.
    """
    by_hash = Window.partitionBy(lang).orderBy(F.xxhash64(F.col(key).cast("string")), key)
    chosen = (
        docs.where(F.col(lang).isNotNull() & (F.octet_length(text) <= SAMPLE_BYTES))
        .select(key, lang)
        .withColumn("_rank", F.row_number().over(by_hash))
        .where(F.col("_rank") <= texts_per_language)
        .select(F.col(key).alias("_key"))
    )
    rows = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key"), "left_semi").select(text, lang)
    found = [(t, x) for t, x in rows.where(F.col(lang).isNotNull()).collect() if t is not None]
    labels = sorted({x for _, x in found})
    if not labels:
        return empty_chain([UNKNOWN])
    random = np.random.default_rng(3)
    runs, truth = [], []
    for sample, x in sorted(found):
        pieces = sample.split()
        for _ in range(min(6, 1 + len(pieces) // RUN_WORDS)):
            at = int(random.integers(0, max(1, len(pieces) - RUN_WORDS + 1)))
            runs.append(" ".join(pieces[at : at + int(random.integers(1, 2 * RUN_WORDS))]))
            truth.append(labels.index(x))
    order = random.permutation(len(runs))
    strung = [order[k : k + 6] for k in range(0, len(order), 6)]
    (block,) = blocks([runs[i] for i in order], 1 << 40)
    words = block.words(LETTER)
    # A piece of the block is a run; six runs make a sequence.
    counts = np.bincount(words.piece, minlength=len(runs))
    lengths = np.array([counts[k * 6 : k * 6 + len(part)].sum() for k, part in enumerate(strung)])
    firsts = np.cumsum(lengths) - lengths
    target = np.array(truth)[order][words.piece]
    return fit_chain(labels, _features(words), target, firsts[lengths > 0], lengths[lengths > 0])


def predict_texts(chain: Chain, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its words' probability."""
    mass = np.zeros((len(texts), len(chain.labels)))
    for block in blocks(texts):
        words = block.words(LETTER)
        if len(words):
            chances, _ = chain.posteriors(chain.scores(_features(words)), *words.sequences())
            begins = np.flatnonzero(np.diff(words.piece, prepend=-1))
            np.add.at(mass, block.rows[words.piece[begins]], np.add.reduceat(chances, begins))
    total = mass.sum(1)
    score = np.divide(mass.max(1), total, out=np.zeros(len(texts)), where=total > 0)
    names = [chain.labels[k] for k in mass.argmax(1)]
    for row, text in enumerate(texts):
        # Bytes beyond ASCII need not be letters; the few texts without an ASCII letter are looked at closely.
        if names[row] == UNKNOWN or not text or not (any(c in text for c in "aeinorst") or any(map(str.isalpha, text))):
            names[row], score[row] = UNKNOWN, 0.0
    return names, np.clip(score, 0, 1)


def predict_language(chain: Chain, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for a text."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        names, score = predict_texts(chain, [t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": names, "score": score})

    return of(text)


def with_language(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    ship_package(docs.sparkSession)
    found = docs.withColumn("_found", predict_language(chain, F.col(text)))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
