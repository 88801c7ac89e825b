"""Quality rules as a short-circuit cascade.

Every rule is a condition over measures of the whole text.  A cascade is one
CASE expression, so a document stops at the first rule that rejects it, and the
measures of later rules are never computed for it.  The order of the rules
comes from a sample: each rule's cost is timed and its rejections are counted,
and rules that reject most per second go first.  The order decides only how
long a run takes, never which documents stay.

Edge cases: a null or empty text has no words and is rejected as too short;
repeated rows are judged alike; an empty table gives an empty result; columns
of the input named like a result column are replaced.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import SPACES, UPPER, carried, let, sample_texts, words

#: Words in one window of the repetition measure.
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def _repeated_words(text_words: Column) -> Column:
    """Words that lie in a window of the text that occurs in it twice or more.

    Windows are compared by 64-bit hash.  Texts without a repeated window, by
    far the most, stop after one distinct count; for the others the windows
    are sorted by hash, and the union of the repeated ones is measured.
    """

    def covered(starts: Column) -> Column:
        """Words under the windows at these ascending positions."""
        gaps = F.transform(
            starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda found: F.transform(
                F.filter(
                    found,
                    lambda x, k: x["h"].eqNullSafe(F.get(found, k - 1)["h"])
                    | x["h"].eqNullSafe(F.get(found, k + 1)["h"]),
                ),
                lambda x: x["i"],
            ),
        )
        return let(F.sort_array(starts), covered)

    def windows(hashed: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(hashed) - WINDOW)
        return F.transform(firsts, lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(WINDOW)]))

    none = F.lit(0).cast("long")
    found = let(
        F.transform(text_words, lambda w: F.xxhash64(w)),
        lambda hashed: let(
            windows(hashed),
            lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated(hashes)).otherwise(none),
        ),
    )
    return F.when(F.size(text_words) > WINDOW, found).otherwise(none)


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def _line_chars(lines: Column) -> Column:
    """Characters of the words on these lines."""
    return F.length(F.translate(F.array_join(lines, ""), SPACES, "")).cast("long")


def _count_of(text: Column, characters: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


#: Each measure as a function of the text and of its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, found: F.size(found).cast("long"),
    "word_chars": lambda text, found: F.length(F.array_join(found, "")).cast("long"),
    "n_symbols": lambda text, found: _count_of(text, SYMBOLS),
    "n_capitals": lambda text, found: _count_of(text, UPPER),
    "n_lines": lambda text, found: F.size(_lines(text)).cast("long"),
    "n_dup_lines": lambda text, found: let(
        _lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    ),
    "dup_line_chars": lambda text, found: let(
        _lines(text), lambda lines: _line_chars(lines) - _line_chars(F.array_distinct(lines))
    ),
    "n_repeat_words": lambda text, found: let(found, _repeated_words),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the measures by name and says which documents must go."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


#: Rules that every corpus build applies.
BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
#: Rules against markup debris, capitals throughout and stuttering lines.  Repeated
#: lines weigh by their words' characters, as one short line is a large share of few lines.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 30 * m["n_words"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule("repeated_lines", lambda m: 100 * m["dup_line_chars"] > 30 * m["word_chars"]),
)


class _Lazy(Mapping):
    """Measures of a text and its words, built when a rule asks for them, but for those already ``known``."""

    def __init__(self, text: Column, found: Column, known: Mapping[str, Column] | None = None):
        self.text, self.found, self.known = text, found, known or {}

    def __getitem__(self, name: str) -> Column:
        return self.known[name] if name in self.known else MEASURES[name](self.text, self.found)

    def __iter__(self):
        return iter(MEASURES)

    def __len__(self) -> int:
        return len(MEASURES)


def measure(docs: DataFrame, text: str = "text", names: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """``docs`` with a column for each measure, the words split once per text."""
    measured = let(
        words(F.col(text)), lambda found: F.struct(*[MEASURES[n](F.col(text), found).alias(n) for n in names])
    )
    whole = docs.select(F.struct("*").alias("row"), measured.alias("measured"))
    return whole.select(*carried(docs, names), *[F.col("measured")[n].alias(n) for n in names])


def rejected_by(rules: Sequence[Rule], measures: Mapping[str, Column]) -> Column:
    """The first rule that rejects a document, null where all let it pass."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(measures), F.lit(rule.name)).otherwise(verdict)
    return verdict


def _rejected_text(rules: Sequence[Rule], text: str) -> Column:
    """:func:`rejected_by` for a text column, its words split once for all rules."""
    return let(words(F.col(text)), lambda found: rejected_by(rules, _Lazy(F.col(text), found)))


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 1000
) -> list[Rule]:
    """The rules by rejections per second, measured on ``sample_rows`` documents.

    The sample is taken by a hash of the text, so it does not follow the order of
    the table.  Reading it without any rule is timed first and subtracted.
    """
    rows = [(t,) for t in sample_texts(docs, text, sample_rows)]
    sample = docs.sparkSession.createDataFrame(rows, "text string").withColumnRenamed("text", text).cache()

    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    try:
        sample.count()
        idle, _ = seconds(F.length(text) < 0)
        rates = {}
        for rule in rules:
            took, rejected = seconds(_rejected_text([rule], text).isNotNull())
            rates[rule.name] = rejected / max(took - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rates[rule.name])


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that every rule lets pass, with the rules in their best order."""
    ordered = order_rules(docs, rules, text)
    return docs.filter(_rejected_text(ordered, text).isNull())


def judge(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", names: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Every document with the measures ``names`` and ``kept``, the verdict of the cascade.

    Measures that are not asked for are computed only for documents that get as
    far as a rule that needs them.
    """
    ordered = order_rules(docs, rules, text)
    known = {name: F.col(name) for name in names}
    verdict = rejected_by(ordered, _Lazy(F.col(text), words(F.col(text)), known))
    return measure(docs, text, names).withColumn("kept", verdict.isNull())
