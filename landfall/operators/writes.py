"""Plan the writes of a landing run from accepted requests and scanned archives.

Requests that share a url share an archive, so almost everything is decided
per url and per (url, key) first, and only then joined to requests: the
url named by a tenth of all requests contributes one row per key to the
aggregates, not one per request.  Only outputs that are themselves one row
per write (the upload log) expand requests against members, through a
salted join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX, has_unsafe_segment, object_key, size_mib, write_order
from landfall.operators.joins import salted_expand


def readable_files(scan: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Readable file entries of a digested scan, keyed, with an ``unsafe`` flag.

    Columns: url, member_index, member_name, object_key, size_bytes, sha256,
    name_count, last_of_name, unsafe.
    """
    return scan.where(F.col("member_index").isNotNull() & ~F.col("is_folder") & F.col("readable")).select(
        "url",
        "member_index",
        "member_name",
        object_key("member_name", prefix).alias("object_key"),
        "size_bytes",
        "sha256",
        "name_count",
        "last_of_name",
        has_unsafe_segment("member_name").alias("unsafe"),
    )


#: Columns that order the runs (requests) of a landing; member_index follows.
REQUEST_ORDER = ("requested_at", "request_id")

_TWO_64 = 1 << 64
_TWO_63 = 1 << 63
_TWO_61 = 1 << 61


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def request_rank(requested_at: str = "requested_at", request_id: str = "request_id") -> Column:
    """(requested_at, request_id) packed into one ``decimal(38,0)`` that orders like the pair.

    ``(micros + 2**61) * 2**64 + (request_id + 2**63)`` stays below 10**38 for
    any timestamp within 73,000 years of 1970.  A decimal aggregation buffer
    is mutable in place, so ``max`` of it runs as a hash aggregate, where
    ``max`` of a struct would need a sort-based one.
    """
    micros = F.unix_micros(F.col(requested_at)).cast("decimal(38,0)") + _dec(_TWO_61)
    rid = F.col(request_id).cast("decimal(38,0)") + _dec(_TWO_63)
    return (micros * _dec(_TWO_64) + rid).cast("decimal(38,0)")


def rank_parts(rank: str) -> tuple[Column, Column]:
    """(requested_at, request_id) back from :func:`request_rank`."""
    r = F.col(rank)
    request_id = ((r % _dec(_TWO_64)) - _dec(_TWO_63)).cast("long")
    micros = F.expr(f"`{rank}` div {_TWO_64}").cast("long") - F.lit(_TWO_61)
    return F.timestamp_micros(micros), request_id


def url_requests(accepted: DataFrame, order: tuple[str, ...] = REQUEST_ORDER) -> DataFrame:
    """Per url: how many accepted runs name it, and the last of them.

    Columns: url, n_requests, last_rank (orders urls by their last run) and
    the ``order`` columns of that run.  With the default order the
    aggregate is a hash aggregate over a packed decimal (see
    :func:`request_rank`) with a partial step on every task, so a hot url
    collapses before the shuffle.  Other orders use a struct maximum.
    """
    if tuple(order) == REQUEST_ORDER:
        agg = accepted.groupBy("url").agg(
            F.count(F.lit(1)).alias("n_requests"), F.max(request_rank()).alias("last_rank")
        )
        requested_at, request_id = rank_parts("last_rank")
        return agg.select("url", "n_requests", "last_rank", requested_at.alias("requested_at"), request_id.alias("request_id"))
    agg = accepted.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_requests"), F.max(write_order(*order)).alias("last_rank")
    )
    return agg.select("url", "n_requests", "last_rank", *[F.col(f"last_rank.{c}").alias(c) for c in order if c != "url"])


def _candidates(accepted: DataFrame, files: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The last entry of each name in each archive, with its url's last run."""
    last = files.where(F.col("last_of_name")).select(
        "url", "object_key", "member_index", "member_name", "sha256", "size_bytes", "name_count"
    )
    return last.join(url_requests(accepted, order), "url")


def last_writes(accepted: DataFrame, files: DataFrame, order: tuple[str, ...] = REQUEST_ORDER) -> DataFrame:
    """The last write of each object key, as sequential overwrite leaves it.

    Writes are ordered by the ``order`` columns of their run (by default
    requested_at, request_id), then member_index.  Within one archive the
    scan already flagged the last entry of each name, and within one url
    the last run wins, so each key's winner is the candidate whose url has
    the latest last run: distinct urls never share a last run.  That maximum
    is a hash aggregate per key, joined back to its candidate.
    ``files`` must come from the accepted archives.
    Columns: object_key, the order columns, member_index, url, sha256,
    size_bytes, member_name, write_order.
    """
    cands = _candidates(accepted, files, order)
    best = cands.groupBy("object_key").agg(F.max("last_rank").alias("last_rank"))
    winners = cands.join(best, ["object_key", "last_rank"])
    ordered = [c for c in order if c != "url"]
    return winners.select(
        "object_key",
        *ordered,
        "member_index",
        "url",
        "sha256",
        "size_bytes",
        "member_name",
        write_order(*order, "member_index").alias("write_order"),
    )


def overwritten_keys(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Keys written more than once, with the number of distinct contents and the winner.

    write_count is the sum over urls of (requests naming the url) x (entries
    of its archive with that name), computed without expanding requests.
    ``files`` must come from the accepted archives.
    Columns: object_key, write_count, content_count, winner_request_id,
    winner_member_index.
    """
    counts = (
        _candidates(accepted, files, REQUEST_ORDER)
        .groupBy("object_key")
        .agg(F.sum(F.col("n_requests") * F.col("name_count")).alias("write_count"))
    )
    contents = files.groupBy("object_key").agg(F.countDistinct("sha256").alias("content_count"))
    winners = last_writes(accepted, files).select(
        "object_key",
        F.col("request_id").alias("winner_request_id"),
        F.col("member_index").alias("winner_member_index"),
    )
    return (
        counts.where(F.col("write_count") > 1)
        .join(contents, "object_key")
        .join(winners, "object_key")
        .select("object_key", "write_count", "content_count", "winner_request_id", "winner_member_index")
    )


def upload_log(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """One row per upload a run makes, later overwrites included.

    Requests sharing a url each upload its files, and a name repeated in
    one archive uploads twice.  Columns: request_id, member_index,
    member_name, object_key, size_bytes, size_mib.
    """
    reqs = accepted.select("request_id", "url")
    per_file = files.select("url", "member_index", "member_name", "object_key", "size_bytes")
    return salted_expand(reqs, per_file, "url", "request_id").select(
        "request_id",
        "member_index",
        "member_name",
        "object_key",
        "size_bytes",
        size_mib("size_bytes").alias("size_mib"),
    )


def totals(df: DataFrame, size_col: str = "size_bytes", *group: str) -> DataFrame:
    """file_count, total_bytes and total_mib (bytes summed first, rounded once).

    Without grouping columns an empty input still gives one row of 0, 0, 0.0.
    """
    agg = (df.groupBy(*group) if group else df).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum(size_col), F.lit(0)).cast("long").alias("total_bytes"),
    )
    return agg.withColumn("total_mib", size_mib("total_bytes"))


def plan_actions(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """What a run would do to each key, writing nothing.

    ``winners``: object_key, sha256, size_bytes of each key's last write.
    ``stored``: object_key, sha256, size_bytes of the store.  action is
    'create', 'replace' (different bytes), 'unchanged' (same bytes) or
    'keep' (stored, not written).  size_bytes is the size after the run.
    """
    w = winners.select("object_key", F.col("sha256").alias("w_sha"), F.col("size_bytes").alias("w_size"))
    s = stored.select("object_key", F.col("sha256").alias("s_sha"), F.col("size_bytes").alias("s_size"))
    joined = w.join(s, "object_key", "full_outer")
    action = (
        F.when(F.col("w_sha").isNull(), F.lit("keep"))
        .when(F.col("s_sha").isNull(), F.lit("create"))
        .when(F.col("w_sha") == F.col("s_sha"), F.lit("unchanged"))
        .otherwise(F.lit("replace"))
    )
    return joined.select(
        "object_key",
        action.alias("action"),
        F.coalesce(F.col("w_size"), F.col("s_size")).alias("size_bytes"),
    )
