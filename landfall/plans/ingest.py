"""Landing runs that write to a store: isolating failures, strict, one url, stored archives.

A run fetches every distinct url once, scans every accepted archive once,
decides the last write of each key and the file/folder clashes from
metadata alone, and only then streams the chosen members from their
archives into the store.  Writes are atomic per key and idempotent, so
rerunning a run that stopped part way finishes it and a further rerun
changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX, size_mib
from landfall.operators import archives as arch
from landfall.operators import fetch, writes
from landfall.operators.joins import stored_side
from landfall.operators.keys import resolve_clashes
from landfall.plans.landing import Landing
from landfall.session import materialize, work_dir
from landfall.sources import store

ERROR_COLUMNS = ("request_id", "stage", "status_code", "member_index", "member_name")


class LandingError(RuntimeError):
    """A strict run stopped: a request failed, or an archive or member is unreadable."""


@dataclass
class LandingResult:
    """What a run leaves behind.

    ``listing``: every store object afterwards (object_key, size_bytes,
    size_mib, sha256), taken when it is first asked for.  ``errors``: one row per failure (request_id, stage,
    status_code, member_index, member_name).  ``writes``: one row per write
    made (url, member_index, object_key, size_bytes, sha256, status, error).
    """

    store_root: str
    errors: DataFrame
    writes: DataFrame

    @cached_property
    def listing(self) -> DataFrame:
        """Objects that this run wrote are not read again."""
        written = self.writes.where(F.col("status") == "written")
        return store_listing(written.sparkSession, self.store_root, written)


def store_listing(spark: SparkSession, root: str, known: DataFrame | None = None) -> DataFrame:
    """The whole store: object_key, size_bytes, size_mib, sha256 (``known`` digests are not taken again)."""
    return store.list_objects(spark, root, digest=True, known=known).select(
        "object_key", "size_bytes", size_mib("size_bytes").alias("size_mib"), "sha256"
    )


def _check_fetches(landing: Landing) -> None:
    failed = (
        landing.fetched.where(~F.col("accepted"))
        .select("request_id", "status_code")
        .orderBy("request_id")
        .limit(1)
        .collect()
    )
    if failed:
        row = failed[0]
        raise LandingError(
            f"request {row['request_id']} failed with status {row['status_code']}; nothing was written"
        )


def _check_archives(landing: Landing) -> None:
    broken = arch.archive_errors(landing.scan).orderBy("url", "member_index").limit(1).collect()
    if broken:
        row = broken[0]
        where = "archive of" if row["kind"] == "archive" else f"member {row['member_index']} {row['member_name']!r} of"
        # Links may be signed, so the message names a request and not its url.
        request = landing.fetched.where(F.col("url") == row["url"]).agg(F.min("request_id")).first()[0]
        raise LandingError(f"unreadable {where} request {request}: {row['error']}")


def write_winners(winners: DataFrame, store_root: str, archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the last write of each key, unless it clashes with the store or an earlier write.

    The files come from ``archives`` (url, and path below ``folder``), opened where
    they lie; a large archive is unpacked by several tasks.  Only the keys to be
    written and their folders are looked up in the store.  Returns ``winners``, a
    stored table, with ``decision``, and one row per write made.
    """
    spark = winners.sparkSession
    store.ensure_root(store_root)
    existing = materialize(store.keys_around(winners, store_root), "stored-keys")
    decided = materialize(resolve_clashes(winners, existing), "decisions")
    chosen = decided.where(F.col("decision") == "write")
    picks = stored_side(
        chosen.select("url", "member_index", "object_key", "size_bytes", arch.by_bytes(chosen, store.BYTES_PER_TASK))
        .groupBy("url", "part")
        .agg(F.collect_list(F.struct("member_index", "object_key")).alias("picks"), F.sum("size_bytes").alias("size_bytes"))
        .join(archives.select("url", "path"), "url")
    )
    rows, size = picks.agg(F.count(F.lit(1)), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    spread = picks.repartition(store.tasks_for(spark, rows, size), "url", "part")
    return decided, materialize(store.land_members(spread, store_root, folder), "writes")


def unwritten(decided: DataFrame, written: DataFrame) -> DataFrame:
    """The rows of ``decided`` that clashed or could not be written."""
    place = ["url", "member_index"]
    failed = written.where(F.col("status") != "written").select(*place)
    return decided.where(F.col("decision") == "clash").unionByName(decided.join(failed, place, "left_semi"))


def land(landing: Landing, store_root: str, *, strict: bool = False) -> LandingResult:
    """Run a landing into ``store_root``.

    Every fetch is decided before the first write.  With ``strict=True`` any
    failed request stops the run before anything is written, and so does an
    unreadable archive or member; otherwise failures are isolated and
    returned as error rows.  Of each key only the last write is made; taken
    in write order, a write whose key clashes as file and folder with a key
    already in the store is skipped.  Nothing is deleted.
    """
    landing.durable = True
    landing.folder = landing.folder or work_dir(landing.manifest.sparkSession, "bodies")
    if strict:
        _check_fetches(landing)
    store.ensure_root(store_root)
    if strict:
        _check_archives(landing)

    decided, written = write_winners(materialize(landing.winners, "winners"), store_root, landing.archives, landing.folder)
    if strict:
        failed = written.where(F.col("status") != "written").limit(1).collect()
        if failed:
            row = failed[0]
            raise LandingError(f"could not write {row['object_key']!r}: {row['status']} {row['error']}")

    errors = (
        landing.request_errors()
        .unionByName(landing.member_errors())
        .unionByName(
            unwritten(decided, written).select(
                "request_id",
                F.lit("key").alias("stage"),
                F.lit(fetch.ACCEPTED_STATUS).alias("status_code"),
                "member_index",
                "member_name",
            )
        )
        .select(*ERROR_COLUMNS)
    )
    return LandingResult(store_root, errors=errors, writes=written)


def ingest_archives(
    manifest: DataFrame,
    web,
    store_root: str,
    *,
    prefix: str = RAW_PREFIX,
    strict: bool = False,
) -> LandingResult:
    """Land every file of every accepted archive of ``manifest`` under ``prefix``.

    ``web`` is a response table or a transport.  Failures are isolated
    unless ``strict``; see :func:`land`.
    """
    return land(Landing(manifest, web, prefix=prefix), store_root, strict=strict)


def resume_ingest(manifest: DataFrame, web, store_root: str, *, prefix: str = RAW_PREFIX) -> LandingResult:
    """Finish a run that stopped part way, without clearing the store.

    A rerun is the resume: the decisions depend only on the manifest, the
    web and keys that an uninterrupted run would also leave, every write
    replaces its key atomically with the final bytes, and temporary files
    stay in the reserved folder that listings skip.  So the store ends
    exactly as after an uninterrupted run, and one more run changes nothing.
    """
    return ingest_archives(manifest, web, store_root, prefix=prefix)


def ingest_one_url(
    spark: SparkSession, url: str | None, web, store_root: str, *, prefix: str = RAW_PREFIX
) -> LandingResult:
    """Land the files of one archive url, failing on any problem.

    The run stops with an error before any write when the url is missing,
    has no response, a status other than 200, or a body that is not a
    readable ZIP, and with an error at an unreadable member.  A repeated
    name keeps its last entry's bytes.
    """
    if url is None or not str(url).strip():
        raise LandingError("no url to fetch")
    manifest = spark.createDataFrame(
        [(0, url)], "request_id long, url string"
    ).withColumn("requested_at", F.current_timestamp())
    return land(Landing(manifest, web, prefix=prefix), store_root, strict=True)


def land_stored_archives(
    spark: SparkSession, folder: str, store_root: str, *, prefix: str = RAW_PREFIX
) -> LandingResult:
    """Land archives already sitting in a folder, with no download.

    Archives are written in ascending file name, then member order; of each
    key only the last write is made.  Archives are opened in place, so their
    bytes never become rows.  The job does not stop at failures: ``errors`` has
    ``url`` (the archive's path below ``folder``), ``stage`` ('archive',
    'member' or 'key'), ``member_index`` and ``member_name``.
    """
    listing = store.walk_tree(spark, folder)
    archives = listing.select(F.col("object_key").alias("url"), F.col("object_key").alias("path"), "size_bytes")
    scan = arch.scan_stored_archives(store.spread_files(archives, "url"), folder)
    files = writes.readable_files(scan, prefix)
    safe = files.where(~F.col("unsafe")).drop("unsafe")
    winners = materialize(writes.last_writes(archives, safe, order=("url",)), "winners")
    decided, written = write_winners(winners, store_root, archives, folder)
    member = ("url", "member_index", "member_name")
    refused = files.where("unsafe").select(*member).unionByName(unwritten(decided, written).select(*member))
    errors = (
        arch.archive_errors(scan)
        .select("url", F.col("kind").alias("stage"), "member_index", "member_name")
        .unionByName(refused.withColumn("stage", F.lit("key")))
    )
    return LandingResult(store_root, errors=errors, writes=written)


def unchanged_urls(headers: DataFrame, log: DataFrame) -> DataFrame:
    """The urls whose content has not changed since their last download.

    ``headers`` (url, etag, content_length, last_modified; one row per url) is
    what the remote side says now, ``log`` (the same and downloaded_at) what it
    said at each download.  Entity tags decide where both are known, a leading
    'W/' aside; otherwise length and modification time must both be known and
    equal.
    """
    fields = ("etag", "content_length", "last_modified")
    last = log.groupBy("url").agg(F.max_by(F.struct(*fields), "downloaded_at").alias("then"))
    now = headers.select("url", *fields)

    def tag(column: str) -> Column:
        return F.regexp_replace(column, "^W/", "")

    same_state = (F.col("content_length") == F.col("then.content_length")) & (F.col("last_modified") == F.col("then.last_modified"))
    same = F.coalesce(tag("etag") == tag("then.etag"), same_state, F.lit(False))
    return last.join(now, "url").where(same).select("url")


def refresh_archives(
    manifest: DataFrame, web, headers: DataFrame, log: DataFrame, store_root: str, log_path: str, *, prefix: str = RAW_PREFIX
) -> LandingResult:
    """Land ``manifest``, but download no url that is unchanged since its last download.

    The log as it stands decides for every request.  Each download of a readable
    archive is then appended to the table at ``log_path`` with its headers, for
    the next run.
    """
    unchanged = stored_side(unchanged_urls(headers, log))
    landing = Landing(manifest.join(unchanged, "url", "left_anti"), web, prefix=prefix)
    result = land(landing, store_root)
    readable = landing.scan.where(F.col("member_index").isNull() & F.col("archive_error").isNull()).select("url")
    downloads = readable.join(headers, "url", "left").withColumn("downloaded_at", F.current_timestamp())
    downloads.select("url", "downloaded_at", "etag", "content_length", "last_modified").write.mode("append").parquet(log_path)
    return result
