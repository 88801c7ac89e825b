"""Column expressions over whole texts, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A lambda that mentions an outer expression evaluates it again for every
    element.  Binding it as the variable of a one-element transform does not.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than :data:`SPACES` (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def word_count(text: Column) -> Column:
    """How many words a text has (null: 0), as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and every other character as it is."""
    all_ascii = F.octet_length(text) == F.length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def carried(docs: DataFrame, replaced: Collection[str] = ()) -> list[Column]:
    """The columns of ``docs`` out of a struct named ``row``, but for those that results replace.

    Operators carry input rows in that struct, so their own columns clash with none of the input's.
    """
    return [F.col("row")[name].alias(name) for name in docs.columns if name not in replaced]


#: Longer texts are not taken to learn from, so a sample of texts has a bounded size.
SAMPLE_BYTES = 1 << 14


def sample_texts(docs: DataFrame, text: str, rows: int) -> list[str]:
    """About ``rows`` different texts, those with the smallest hashes, whatever the order of the table.

    The hashes are cut where twice as many texts are to be expected, so what the
    driver gets does not grow with the table.
    """
    short = docs.select(F.col(text).cast("string").alias("text")).where(F.octet_length("text").between(1, SAMPLE_BYTES))
    share = min(1.0, 2 * rows / max(1, docs.count()))
    chosen = short.where(F.shiftrightunsigned(F.xxhash64("text"), 11) < int(share * (1 << 53)))
    found = chosen.distinct().select(F.shiftrightunsigned(F.xxhash64("text"), 11).alias("hash"), "text").collect()
    return [r["text"] for r in sorted(found)[:rows]]
