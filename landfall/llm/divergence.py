"""Which sources of a language use words differently, and which words make the difference.

One pass reads the documents.  Each task counts terms in memory until a block is
full, and passes the block on as runs sorted by term, one for each source.  Runs
are dealt to shards by a hash of language and term; Spark's sort merges the runs of a shard, and the
counts of equal terms are added as they stream by.  That gives one row for each
term with its count in every source that has it.

Two sources are compared over all terms of their language, most of which
neither has.  So each pair starts from the value it would have without any
term, and each term then corrects only the pairs with a source that has it.

Everything is counted in whole numbers, so results do not depend on order.

Edge cases: null texts, languages and sources count as empty strings; a source
without terms is compared like any other; a language without frequent terms has
value 0 for all pairs; repeated rows count as documents of their own; an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import materialize, ship_package

#: A block is full at so many counted terms, or after so many bytes of text.
BLOCK_TERMS = 600_000
BLOCK_BYTES = 64 << 20
#: Bytes of a text that are split into terms at once.
PIECE_BYTES = 1 << 20
RUN_ROWS = 20_000
SCALE = 1_000_000_000
#: A-Z in lower case, other letters and all bytes beyond ASCII as they are, a space for the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])
RUN_SQL = "lang string, term string, source string, count long, docs long"
#: Terms differ early, so Spark sorts mostly by the first bytes.
PLACE = ["term", "lang", "source"]
POSTINGS = "lang string, term string, sources array<string>, counts array<long>"
PARTS = "lang string, source string, part string, item string, value long"


def _term_pieces(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """The terms of a text, some at a time, with the bytes they were taken from."""
    text = text.translate(TERM_BYTES)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES) if begin + PIECE_BYTES < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[begin:end].split(), end - begin
        begin = end


class _Block:
    """Counts by language and source, and in how many documents each term was."""

    def __init__(self):
        self.counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.terms = self.bytes = 0

    @property
    def full(self) -> bool:
        return self.terms >= BLOCK_TERMS or self.bytes >= BLOCK_BYTES

    def runs(self) -> Iterator[pa.RecordBatch]:
        """The terms of each source in order."""
        for (lang, source), counts in self.counts.items():
            docs, ordered = self.docs[lang, source], sorted(counts)
            for begin in range(0, len(ordered), RUN_ROWS):
                terms = ordered[begin : begin + RUN_ROWS]
                columns = {
                    "lang": pa.repeat(lang, len(terms)),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "source": pa.repeat(source, len(terms)),
                    "count": np.fromiter(map(counts.__getitem__, terms), np.int64, len(terms)),
                    "docs": np.fromiter(map(docs.__getitem__, terms), np.int64, len(terms)),
                }
                yield pa.RecordBatch.from_pydict(columns, schema=RUN)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term-sorted runs of the documents; the empty term marks that a source occurs."""
    block = _Block()
    for batch in batches:
        for lang, source, text in zip(*map(batch.column, ("lang", "source", "text")), strict=True):
            group = lang.as_py(), source.as_py()
            seen, first = {b""}, block
            block.counts[group][b""] += 0
            for terms, size in _term_pieces(text.as_buffer().to_pybytes()):
                counts = block.counts[group]
                known = len(counts)
                counts.update(terms)
                seen.update(terms)
                block.terms += len(counts) - known
                block.bytes += size
                if block.full:
                    yield from block.runs()
                    block = _Block()
            if block is not first:  # terms counted in an earlier block still need a row for their document
                for term in seen - block.counts[group].keys():
                    block.counts[group][term] += 0
            block.docs[group].update(seen)
    yield from block.runs()


def _firsts(rows: pa.Table, names: list[str]) -> np.ndarray:
    """Where a new value of the named columns begins in sorted rows."""
    new = np.ones(len(rows), bool)
    new[1:] = False
    for name in names:
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _added_up(rows: pa.Table) -> pa.Table:
    """Sorted rows with one for each language, term and source."""
    firsts = _firsts(rows, PLACE)
    sums = [pa.array(np.add.reduceat(rows[name].to_numpy(), firsts)) for name in ("count", "docs")]
    return pa.table([*(rows[name].take(pa.array(firsts)) for name in RUN.names[:3]), *sums], schema=RUN)


def _merge(least_docs: int):
    """Adds up the sorted rows of a shard, and passes on terms of enough documents and all markers."""

    def finish(rows: pa.Table) -> pa.RecordBatch:
        firsts = _firsts(rows, ["term", "lang"])
        lengths = np.diff(firsts, append=len(rows))
        marker = pc.equal(rows["term"].take(pa.array(firsts)), "").to_numpy()
        kept = (np.add.reduceat(rows["docs"].to_numpy(), firsts) >= least_docs) | marker
        held, heads = rows.filter(pa.array(np.repeat(kept, lengths))), pa.array(firsts[kept])
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths[kept])]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, held[name].combine_chunks()) for name in ("source", "count")]
        names = [rows[name].take(heads).combine_chunks() for name in ("lang", "term")]
        return pa.RecordBatch.from_arrays([*names, *lists], ["lang", "term", "sources", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = RUN.empty_table()
        for batch in batches:
            if len(batch):
                rows = _added_up(pa.concat_tables([held, pa.Table.from_batches([batch]).cast(RUN)]))
                last = int(_firsts(rows, ["term", "lang"])[-1])  # this term may go on in the next batch
                held = rows.slice(last)
                if last:
                    yield finish(rows.slice(0, last))
        if len(held):
            yield finish(held)

    return merge


def term_postings(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 10
) -> DataFrame:
    """One row for each term in ``least_docs`` documents of its language or more.

    ``sources`` and ``counts`` say how often each source of the language has it.
    The empty term lists all sources of a language, with counts of 0.
    """
    ship_package(docs.sparkSession)

    def filled(column: str, name: str):
        return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)

    runs = docs.select(filled(lang, "lang"), filled(source, "source"), filled(text, "text")).mapInArrow(_index, RUN_SQL)
    shards = runs.repartition("term", "lang").sortWithinPartitions(*PLACE)
    return materialize(shards.mapInArrow(_merge(least_docs), POSTINGS), "term-postings")


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + SCALE * count // total`` for ``count <= total``, by long division that cannot overflow."""
    whole, rest = np.zeros_like(count), count
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares differ: the square of their difference over their sum."""
    return (p - q) ** 2 // (p + q)


@dataclass
class Groups:
    """The sources of all languages, those of a language side by side, and each language as a whole.

    ``totals`` are counts over kept terms plus twice the number of these terms.
    """

    number: Mapping[tuple[str, str], int]
    totals: np.ndarray
    begins: np.ndarray  #: for each source, the first of its language
    ends: np.ndarray
    lang_totals: np.ndarray

    @property
    def unseen(self) -> np.ndarray:
        """The share of a term that a source does not have."""
        return scaled_share(np.full(len(self.totals), 2), np.maximum(self.totals, 2))


@dataclass
class _Corrections:
    """Sums by pair of sources, emptied into rows when many are held."""

    size: int
    keys: list = field(default_factory=list)
    values: list = field(default_factory=list)

    def add(self, a: np.ndarray, b: np.ndarray, value: np.ndarray) -> None:
        self.keys.append(np.minimum(a, b) * self.size + np.maximum(a, b))
        self.values.append(value)
        if len(self.keys) >= 64:
            self.compact()

    def compact(self) -> None:
        if self.keys:
            keys, where = np.unique(np.concatenate(self.keys), return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, where, np.concatenate(self.values))
            self.keys, self.values = [keys], [sums]


def _correct(groups: Groups, names: list[tuple[str, str]], top: int):
    """Corrections of pairs, and the ``top`` terms of each source, from term postings."""
    unseen = groups.unseen

    def rows(part: str, owner, item, value) -> pa.RecordBatch:
        lang, source = zip(*[names[k] for k in owner], strict=True) if len(owner) else ((), ())
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array([part] * len(owner), pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    def pairs(held: _Corrections) -> pa.RecordBatch:
        held.compact()
        keys, value = (held.keys[0], held.values[0]) if held.keys else (np.zeros(0, np.int64),) * 2
        return rows("pair", keys // held.size, [names[k][1] for k in keys % held.size], value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Corrections(len(names))
        best = pd.DataFrame({"owner": [], "term": [], "value": []}).astype({"owner": int, "term": object, "value": "int64"})
        for batch in batches:
            batch = batch.filter(pc.not_equal(batch["term"], ""))
            if not len(batch):
                continue
            lengths = pc.list_value_length(batch["sources"]).to_numpy()
            term = np.repeat(np.arange(len(batch)), lengths)
            langs = np.repeat(batch["lang"].to_numpy(zero_copy_only=False), lengths)
            sources = batch["sources"].flatten().to_numpy(zero_copy_only=False)
            count = batch["counts"].flatten().to_numpy()
            owner = np.fromiter(map(groups.number.__getitem__, zip(langs, sources, strict=True)), np.int64, len(term))
            has = count > 0
            term, owner, count = term[has], owner[has], count[has]
            share = scaled_share(count + 2, groups.totals[owner])

            # A source with the term against those without it, once for each distinct share.
            alike, often = np.unique(np.stack([owner, share]), axis=1, return_counts=True)
            one, its = alike
            for step in range(1, int((groups.ends - groups.begins)[one].max())):
                wide = groups.ends[one] - groups.begins[one]
                near = step < wide
                a, p = one[near], its[near]
                b = groups.begins[a] + (a - groups.begins[a] + step) % wide[near]
                held.add(a, b, often[near] * (gap(p, unseen[b]) - gap(unseen[a], unseen[b])))
            # Two sources with the term.
            for step in range(1, int(lengths.max())):
                both = np.flatnonzero(term[step:] == term[:-step])
                if not len(both):
                    break
                a, b, p, q = owner[both], owner[both + step], share[both], share[both + step]
                held.add(a, b, gap(p, q) - gap(p, unseen[b]) - gap(unseen[a], q) + gap(unseen[a], unseen[b]))
            if held.keys and len(held.keys[0]) > BLOCK_TERMS:
                yield pairs(held)
                held = _Corrections(len(names))

            total = np.zeros(len(batch), np.int64)
            np.add.at(total, term, count)
            usual = scaled_share(total[term] + 2, groups.lang_totals[owner])
            more = share > usual
            found = pd.DataFrame(
                {"owner": owner[more], "term": batch["term"].to_numpy(zero_copy_only=False)[term[more]], "value": gap(share, usual)[more]}
            )
            best = pd.concat([best, found]).sort_values(["value", "term"], ascending=[False, True]).groupby("owner").head(top)
        yield pairs(held)
        yield rows("term", best["owner"].to_numpy(), best["term"], best["value"])

    return run


def compare_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 10, top: int = 10
) -> DataFrame:
    """For each source of each language, how far it is from the others, and its ``top`` typical terms.

    Rows of part ``pair`` have another source as ``item``, those of part ``term`` a
    term that the source has more often than the language; ``rank`` orders each part
    by ``value``.  The driver holds the list of sources, about the square root of the report.
    """
    postings = term_postings(docs, text, lang, source, least_docs)
    spread = postings.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("held"))
    sums = spread.groupBy("lang", F.col("held.sources").alias("source")).agg(F.sum("held.counts").alias("count"))
    sizes = postings.where("term != ''").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    every = Window.partitionBy("lang")
    known = (
        sums.join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), "count", F.sum("count").over(every).alias("all"))
        .orderBy("lang", "source")
        .collect()
    )
    names = [(r["lang"], r["source"]) for r in known]
    begins = pd.Series(range(len(known))).groupby([r["lang"] for r in known]).transform("min").to_numpy(np.int64)
    widths = pd.Series(1, range(len(known))).groupby([r["lang"] for r in known]).transform("sum").to_numpy(np.int64)
    terms = np.array([r["terms"] for r in known], np.int64)
    totals, lang_totals = (np.array([r[n] for r in known], np.int64) + 2 * terms for n in ("count", "all"))
    groups = Groups({name: k for k, name in enumerate(names)}, totals, begins, begins + widths, lang_totals)

    found = materialize(postings.mapInArrow(_correct(groups, names, top), PARTS), "term-gaps")
    one_way = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    corrections = one_way.union(one_way.select("lang", "item", "source", "value"))
    unseen = pd.DataFrame({"lang": [n[0] for n in names], "source": [n[1] for n in names], "terms": terms, "unseen": groups.unseen})
    listed = docs.sparkSession.createDataFrame(unseen, "lang string, source string, terms long, unseen long")
    other = listed.select("lang", F.col("source").alias("item"), F.col("unseen").alias("other"))
    start = F.expr("terms * ((unseen - other) * (unseen - other) div (unseen + other))")
    pairs = (
        listed.join(other, "lang")
        .where(F.col("source") != F.col("item"))
        .join(corrections, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (start + F.coalesce("value", F.lit(0))).alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).union(ranked(found.where("part = 'term'").select(*pairs.columns)).where(F.col("rank") <= top))
