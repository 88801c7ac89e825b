"""Finding benchmark passages in a corpus.

A benchmark item is cut into windows of consecutive words.  A window counts as
found only where the document holds all of its words in order, so one word is a
sufficient prefix of it: the document must hold that word.  The words of all
windows are ordered by how often the corpus has them, and each window is looked
up by its rarest.  Where a document has that word, the window must fit between
the document's first and last word at that position, and its words must be equal.

The corpus is read twice, once to count the benchmark's words and once to look
them up; only matches are shuffled.

Edge cases: a text without words has no hits and an item without words no
windows; an item shorter than a window is one window; equal items are all
reported; rows equal in key and text give equal results, one for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import lower_ascii
from landfall.session import materialize

#: Bytes of lookups, written as JSON, that a broadcast may hold; beyond it the join shuffles.
BROADCAST_BYTES = 48 << 20


def terms(text: Column) -> Column:
    """Lower-case words of letters, digits and all characters beyond ASCII (null: none)."""
    lowered = lower_ascii(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Each distinct window as ``window`` (its words) with ``items``, the ids that hold it."""
    found = benchmark.select(F.col(item).cast("string").alias("item"), terms(F.col(text)).alias("terms"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("terms") - window + 1))
    return (
        found.where(F.size("terms") > 0)
        .select("item", "terms", F.explode(starts).alias("start"))
        .select("item", F.slice("terms", F.col("start"), window).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _with_rarest(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``windows`` with the word that the corpus has least, and its offset.

    Windows with a word that the corpus lacks cannot occur and are left out.
    """
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    wanted = _bounded(placed.select("term").distinct())
    # An outer explode keeps Spark from splitting each text once more to test for emptiness.
    counts = (
        docs.select(F.explode_outer(terms(F.col(text))).alias("term")).join(wanted, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    )
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")
    return (
        placed.join(counts, "term", "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("rarest"), F.first("items").alias("items"))
        .where(F.col("rarest.n") > 0)
        .select("window", "items", "rarest.term", "rarest.offset")
    )


def _is_small(table: DataFrame) -> bool:
    """Whether ``table`` holds at most :data:`BROADCAST_BYTES`."""
    held = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (held or 0) <= BROADCAST_BYTES


def _bounded(table: DataFrame) -> DataFrame:
    """``table``, for a broadcast if it is small."""
    return F.broadcast(table) if _is_small(table) else table


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """``key``, ``text_hash``, ``n_words``, ``n_hit`` and ``items`` of every document.

    ``n_hit`` counts the document's words under any occurrence of a window, and
    ``items`` are the sorted ids of the items with an occurring window.
    """
    windows = materialize(benchmark_windows(benchmark, item, item_text, window), "windows")
    wanted = materialize(_with_rarest(windows, docs, text), "rarest")
    # The empty word ends every document; it says how many words there are and keeps documents without a hit.
    ends = docs.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"),
        F.array().cast("array<string>").alias("items"),
        F.lit("").alias("term"),
        F.lit(0).alias("offset"),
    )
    small = _is_small(wanted)
    lookups = F.broadcast(wanted.union(ends)) if small else wanted.union(ends)
    read = docs.select(
        F.col(key), F.xxhash64(text).alias("text_hash"), F.concat(terms(F.col(text)), F.array(F.lit(""))).alias("terms")
    )
    placed = read.select(key, "text_hash", "terms", F.posexplode_outer("terms").alias("at", "term"))
    # Rows that are shuffled take along only the words that a window around them can reach.
    first = F.lit(0) if small else F.greatest(F.col("at") - (window - 1), F.lit(0))
    around = F.col("terms") if small else F.slice("terms", first + 1, 2 * window - 1)
    placed = placed.select(key, "text_hash", "at", "term", first.alias("first"), around.alias("around"))
    start = placed["at"] - lookups["offset"]
    begin = start - placed["first"]
    fits = (begin >= 0) & (begin + F.size(lookups["window"]) <= F.size(placed["around"]))
    equal = F.slice(placed["around"], F.greatest(begin, F.lit(0)) + 1, F.size(lookups["window"])) == lookups["window"]
    met = placed.join(lookups, (placed["term"] == lookups["term"]) & ((placed["term"] == "") | (fits & equal)))
    is_end = placed["term"] == ""
    span = F.when(~is_end, F.struct(start.alias("start"), (start + F.size("window")).alias("end")))
    hits = met.select(
        key, "text_hash", F.when(is_end, F.col("at")).alias("n_words"), span.alias("span"), F.when(~is_end, F.col("items")).alias("items")
    )
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda total, s: F.struct(
            (total["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], total["end"]))).alias("n"),
            F.greatest(s["end"], total["end"]).alias("end"),
        ),
    )["n"]
    return (
        hits.groupBy(key, "text_hash")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count("n_words").cast("int").alias("_rows"),
            F.collect_set("span").alias("spans"),
            F.collect_set("items").alias("items"),
        )
        .select(
            key,
            "text_hash",
            "n_words",
            covered.cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
            F.explode(F.array_repeat(F.lit(0), F.col("_rows"))).alias("_row"),
        )
        .drop("_row")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item."""
    found = find_passages(docs, benchmark, key, text, **how).where(F.col("n_hit") > 0)
    hit = materialize(found.select(F.col(key).alias("key"), F.col("text_hash").alias("hash")).distinct(), "contaminated")
    same = docs[key].eqNullSafe(hit["key"]) & (F.xxhash64(docs[text]) == hit["hash"])
    return docs.join(hit, same, "left_anti")
