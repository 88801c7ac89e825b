"""Object keys: naming, safety, and file/folder clashes between keys.

Two keys clash when one starts with the other followed by '/': the shorter
one would have to be a file and a folder at once.  Clash detection never
compares keys pairwise.  Each key emits its folder prefixes (ancestors), the
prefixes are aggregated before any join (so a prefix that every key shares,
such as 'raw-data', collapses to one row on the map side), and the
aggregated prefixes are joined to the key set by equality.  Where the keys
themselves must be found again below a prefix, the join is salted, because
one prefix may stand before all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX, has_unsafe_segment, is_folder_name, key_ancestors, object_key
from landfall.operators.joins import DEFAULT_ROWS_PER_SALT, salted_expand


def with_object_key(files: DataFrame, prefix: str = RAW_PREFIX, name_col: str = "member_name") -> DataFrame:
    """Add ``object_key`` = prefix + member name, byte for byte.

    Folders inside the name stay and the archive's own name is not added, so
    different archives can give the same key.  No trimming, case change,
    normalisation or path cleaning: '../x' gives 'raw-data/../x'.
    """
    return files.withColumn("object_key", object_key(name_col, prefix))


def unsafe_member_names(entries: DataFrame) -> DataFrame:
    """File entries whose name has an empty, '.' or '..' segment.

    Such a name could escape or alias the store root, so the store refuses
    it.  A leading or doubled '/' gives an empty segment; a backslash is an
    ordinary character.
    """
    return entries.where(~is_folder_name("member_name") & has_unsafe_segment("member_name"))


def _ancestors(keys: DataFrame, key_col: str, *keep: str) -> DataFrame:
    return keys.select(*keep, F.col(key_col).alias("_key"), F.explode(key_ancestors(key_col)).alias("_anc"))


def file_folder_keys(keys: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Keys that are also a folder of another key of the set (``object_key``)."""
    distinct_keys = keys.select(F.col(key_col).alias("object_key")).distinct()
    prefixes = _ancestors(keys, key_col).select(F.col("_anc").alias("object_key")).distinct()
    return distinct_keys.join(prefixes, "object_key", "left_semi")


def key_path_conflicts(
    keys: DataFrame, key_col: str = "object_key", rows_per_salt: int = DEFAULT_ROWS_PER_SALT
) -> DataFrame:
    """Every pair (file_key, nested_key) where nested_key starts with file_key + '/'.

    Keys compare byte for byte.  The set of file keys is found from
    aggregated prefixes first; only then are the nested keys matched to it.
    """
    distinct_keys = keys.select(F.col(key_col).alias("object_key")).distinct()
    folders = file_folder_keys(distinct_keys).withColumnRenamed("object_key", "file_key")
    nested = _ancestors(distinct_keys, "object_key").select(
        F.col("_anc").alias("file_key"), F.col("_key").alias("nested_key")
    )
    return salted_expand(nested, folders, "file_key", "nested_key", rows_per_salt).select("file_key", "nested_key")


def resolve_clashes(
    candidates: DataFrame,
    existing: DataFrame,
    order_col: str = "write_order",
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
) -> DataFrame:
    """Decide which writes a sequential run makes when keys clash.

    ``candidates`` has one row per ``object_key`` with a unique, orderable
    ``order_col``; ``existing`` has the ``object_key`` values already stored.
    Taken in write order, a write is skipped when its key clashes with a key
    already in the store: one stored before the run, or one written earlier.
    Equal keys replace and do not clash.  Adds ``decision``: 'write' or
    'clash'.

    The sequential rule has a closed form.  Treat stored keys as writes made
    before every candidate.  Skipped writes never affect later ones, and a
    key is written exactly when it is the earliest write of its own subtree
    (itself and every key below it) and no ancestor key is the earliest
    write of its own subtree.  Both conditions need only an aggregate over
    folder prefixes and equality joins, never the run order itself.
    """
    order_type = candidates.schema[order_col].dataType
    rank = F.struct(F.lit(1).alias("tier"), F.col(order_col).alias("order"))
    stored_rank = F.struct(F.lit(0).alias("tier"), F.lit(None).cast(order_type).alias("order"))
    # One node per key; a stored key that the run also writes keeps its stored rank.
    nodes = (
        candidates.select("object_key", rank.alias("_rank"), F.lit(True).alias("_candidate"))
        .unionByName(existing.select("object_key", stored_rank.alias("_rank"), F.lit(False).alias("_candidate")))
        .groupBy("object_key")
        .agg(F.min("_rank").alias("_rank"), F.max("_candidate").alias("_candidate"))
    )
    node_anc = _ancestors(nodes, "object_key", "_rank")

    # Earliest write below each key (a partial aggregate collapses shared prefixes).
    below = node_anc.groupBy(F.col("_anc").alias("object_key")).agg(F.min("_rank").alias("_below"))
    ranked = nodes.join(below, "object_key", "left").withColumn(
        "_first", F.col("_below").isNull() | (F.col("_rank") < F.col("_below"))
    )
    # A key that is first in its subtree and has keys below it blocks all of them.
    blocking = ranked.where(F.col("_first") & F.col("_below").isNotNull()).select(F.col("object_key").alias("_anc"))
    shadowed = (
        salted_expand(node_anc.select("_anc", "_key"), blocking, "_anc", "_key", rows_per_salt)
        .select(F.col("_key").alias("object_key"))
        .distinct()
        .withColumn("_shadowed", F.lit(True))
    )
    decided = (
        ranked.where(F.col("_candidate"))
        .join(shadowed, "object_key", "left")
        .select(
            "object_key",
            F.when(F.col("_first") & F.col("_shadowed").isNull(), F.lit("write"))
            .otherwise(F.lit("clash"))
            .alias("decision"),
        )
    )
    return candidates.join(decided, "object_key")
