"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of the text's
shingles have it set, so texts that share most shingles differ in few bits.

Fingerprints within a few bits are found through an embedding: the fingerprint
is cut into segments of two bits, and the bits set in each are counted.  The
Manhattan distance of two such count vectors is never more than the number of
differing bits.  The vectors are cut into blocks of neighbouring segments, few
enough that a linked pair is at most one apart in some block, and each block is
a grid with one cell for every count vector.  A fingerprint looks into its own
cell and into those one step up, which meets every pair from one of its sides.
The pairs that meet are verified by their differing bits.

Equal fingerprints are one node of the graph, however many documents share it.

Edge cases: a null or empty text has fingerprint 0, linked like any other; of
rows that are equal in key and text one stays; rows with a null key are told
apart by their text; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.graph import connected_components
from landfall.llm.text import carried
from landfall.session import materialize, ship_package

#: Shingles hashed at once; bounds the memory of a task on very long texts.
CHUNK = 1 << 16
EVEN_BITS = 0x5555555555555555


def fingerprint_text(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of one text.

    Bytes split and change case at exactly the ASCII characters, so words are
    taken from the UTF-8 form.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + shingle_words - 1]
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_text(t, shingle_words, seed) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits."""
    blocks = max_bits // 2 + 1
    segments = -(-32 // blocks)
    f = F.col("fingerprint")
    halved = F.shiftrightunsigned(f, 1).bitwiseAND(F.lit(EVEN_BITS))
    # Counts of each pair of bits, without a carry between segments: low bit xor high bit, and both.
    low = f.bitwiseAND(F.lit(EVEN_BITS))
    counts = low.bitwiseXOR(halved).bitwiseOR(F.shiftleft(low.bitwiseAND(halved), 1))
    vectors = prints.select(f, counts.alias("_counts"))

    def cell(block: int) -> Column:
        mask = ((1 << (2 * segments)) - 1) << (2 * segments * block) & ((1 << 64) - 1)
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.shiftrightunsigned(F.col("_counts").bitwiseAND(F.lit(signed)), 2 * segments * block)

    def step_up(at: Column, segment: int) -> Column:
        """The cell with one more bit counted in a segment; null where it is full."""
        count = F.shiftrightunsigned(at, 2 * segment).bitwiseAND(F.lit(3))
        up = F.when(count == 0, F.lit(1)).when(count == 1, F.lit(3))  # 0 to 1, and 1 to 2, by flipping bits
        return at.bitwiseXOR(F.shiftleft(up.cast("long"), 2 * segment))

    home = vectors.select(
        f, F.posexplode(F.array(*[cell(k) for k in range(blocks)])).alias("block", "cell")
    )
    ups = F.array(F.col("cell"), *[step_up(F.col("cell"), k) for k in range(segments)])
    reach = home.select(F.col("fingerprint").alias("other"), "block", F.explode(ups).alias("cell")).where(
        F.col("cell").isNotNull()
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))).between(1, max_bits)
    pairs = reach.join(home, ["block", "cell"]).where(near)
    return pairs.select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``key``, ``text_hash``, ``fingerprint`` and ``component`` of every document.

    ``component`` is a fingerprint that stands for all documents linked to each
    other, directly or through others.
    """
    ship_package(docs.sparkSession)
    prints = materialize(
        docs.select(F.col(key), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    links = materialize(link_fingerprints(prints.select("fingerprint").distinct(), max_bits), "links")
    components = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    return prints.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest key."""
    found = near_duplicates(docs, key, text, shingle_words, max_bits)
    rows = found.groupBy("component", F.col(key).alias("key"), "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", F.col("text_hash").alias("hash"), "rows"))
    stay = materialize(rows.groupBy("component").agg(first.alias("first")).select("first.*"), "survivors")
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("hash"))
    same = whole["row"][key].eqNullSafe(stay["key"]) & (whole["hash"] == stay["hash"])
    kept = whole.join(stay.where("rows = 1"), same, "left_semi")
    repeated = stay.where("rows > 1")
    if not repeated.isEmpty():  # of rows with equal key and text, any one stays
        kept = kept.union(
            whole.join(repeated, same, "left_semi")
            .groupBy(F.col("row")[key], "hash")
            .agg(F.first("row").alias("row"))
            .select("row", "hash")
        )
    return kept.select(*carried(docs))
