"""A landing run, stage by stage, as lazily built DataFrames.

:class:`Landing` holds the manifest and the web and exposes every stage of a
run (requests, responses, accepted archives, the archive scan, the files,
the last write of each key) as a property.  Reports take the stages they
need, so a dry run or an audit never touches the store, and a real run
(see :mod:`landfall.plans.ingest`) materialises the expensive stages once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX, is_blank
from landfall.operators import archives as arch
from landfall.operators import fetch, writes
from landfall.operators.joins import salted_expand, stored_side
from landfall.operators.requests import distinct_requests
from landfall.session import materialize
from landfall.sources import store

#: Outcome of a request, in the order a run decides it.
OUTCOMES = ("invalid_url", "transport_failure", "rejected", "bad_archive", "landed")


class Landing:
    """The stages of landing ``manifest`` fetched from ``web``.

    ``manifest`` needs request_id, url and requested_at; repeated rows of a
    request are copies.  ``web`` is a response table or a transport (see
    :mod:`landfall.operators.fetch`).  With ``durable=True`` the fetched
    responses (transport only), the per-request fetch results and the
    archive scan are computed once and stored under the checkpoint folder,
    so reports that use them in several branches never decompress an
    archive twice, and the small sides of joins that
    would move archive bodies are broadcast after a size check.

    With ``folder``, bodies are filed there and every later stage opens them in
    place: no row holds an archive, and no shuffle moves one.
    """

    def __init__(
        self,
        manifest: DataFrame,
        web,
        *,
        prefix: str = RAW_PREFIX,
        durable: bool = False,
        folder: str | None = None,
    ):
        self.manifest = manifest
        self.web = web
        self.prefix = prefix
        self.durable = durable
        self.folder = folder

    @cached_property
    def requests(self) -> DataFrame:
        """One row per request: request_id, url, requested_at."""
        return distinct_requests(self.manifest.select("request_id", "url", "requested_at"))

    @cached_property
    def responses(self) -> DataFrame:
        """One response per url: url, status_code, failure, and its body, or the path of its file."""
        if self.folder is not None:
            return fetch.stored_responses(self.requests, self.web, self.folder)
        return fetch.responses(self.requests, self.web)

    @cached_property
    def fetched(self) -> DataFrame:
        """Per request: request_id, url, requested_at, status_code, accepted."""
        fetched = fetch.fetch_status(self.requests, self.responses)
        return materialize(fetched, "fetched") if self.durable else fetched

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted requests: request_id, url, requested_at."""
        return self.fetched.where(F.col("accepted")).select("request_id", "url", "requested_at")

    @cached_property
    def archives(self) -> DataFrame:
        """Archives of the accepted urls, one row per url: url, and body or path.

        The set of accepted urls is broadcast when its size is checked to be
        small, so archive bodies are read in place and never shuffled.
        """
        if self.folder is not None:
            found = self.responses.where(fetch.is_accepted()).select("url", "path", "body_bytes")
            return stored_side(found.join(self.accepted.select("url").distinct(), "url", "left_semi"))
        urls = stored_side(self.accepted.select("url").distinct())
        return self.responses.where(fetch.is_accepted()).select("url", "body").join(urls, "url", "left_semi")

    @cached_property
    def scan(self) -> DataFrame:
        """Archive and entry rows of every accepted archive (digested)."""
        if self.folder is not None:
            return arch.scan_stored_archives(store.spread_files(self.archives, "url", "body_bytes"), self.folder)
        scan = arch.scan_archives(self.archives, digest=True)
        return materialize(scan, "scan") if self.durable else scan

    @cached_property
    def files(self) -> DataFrame:
        """Readable file entries with their key and an ``unsafe`` flag."""
        return writes.readable_files(self.scan, self.prefix)

    @cached_property
    def safe_files(self) -> DataFrame:
        """Readable file entries whose names the store accepts."""
        return self.files.where(~F.col("unsafe")).drop("unsafe")

    @cached_property
    def winners(self) -> DataFrame:
        """Last write of each safe key (see :func:`writes.last_writes`)."""
        return writes.last_writes(self.accepted, self.safe_files)

    # Reports -------------------------------------------------------------

    def archive_stats(self) -> DataFrame:
        """Per accepted url: archive_error, entry_count, file_count, bad_members, file_bytes.

        The scan's archive row carries the error and the entry count; only
        the file counts and bytes are aggregated (a hash aggregate).
        """
        heads = self.scan.where(F.col("member_index").isNull()).select(
            "url", "archive_error", F.col("entry_count").cast("long").alias("entry_count")
        )
        files = (
            self.scan.where(F.col("member_index").isNotNull() & ~F.col("is_folder"))
            .groupBy("url")
            .agg(
                F.count(F.lit(1)).alias("file_count"),
                F.count(F.when(~F.col("readable"), 1)).alias("bad_members"),
                F.sum(F.when(F.col("readable"), F.col("size_bytes"))).alias("file_bytes"),
            )
        )
        return heads.join(files, "url", "left").select(
            "url",
            "archive_error",
            "entry_count",
            F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
            F.coalesce("bad_members", F.lit(0)).cast("long").alias("bad_members"),
            F.coalesce("file_bytes", F.lit(0)).cast("long").alias("file_bytes"),
        )

    def request_outcomes(self) -> DataFrame:
        """What happened to each request, and what its archive held.

        Columns: request_id, url, status_code, outcome, entry_count,
        file_count, bad_members, file_bytes (the last four for 'landed' only).
        """
        stats = self.archive_stats()
        joined = self.fetched.join(stats, "url", "left")
        outcome = (
            F.when(is_blank("url"), F.lit("invalid_url"))
            .when(F.col("status_code").isNull(), F.lit("transport_failure"))
            .when(~F.col("accepted"), F.lit("rejected"))
            .when(F.col("archive_error").isNotNull(), F.lit("bad_archive"))
            .otherwise(F.lit("landed"))
        )
        landed = outcome == F.lit("landed")
        return joined.select(
            "request_id",
            "url",
            "status_code",
            outcome.alias("outcome"),
            *[F.when(landed, F.col(c)).alias(c) for c in ("entry_count", "file_count", "bad_members", "file_bytes")],
        )

    def upload_log(self) -> DataFrame:
        """Every upload the run makes, later overwrites included."""
        return writes.upload_log(self.accepted, self.safe_files)

    def overwritten_keys(self) -> DataFrame:
        """Keys written more than once, and which write wins."""
        return writes.overwritten_keys(self.accepted, self.safe_files)

    def latest_per_key(self, include_unsafe: bool = True) -> DataFrame:
        """Last write of each key over all readable files (unsafe names included)."""
        files = self.files.drop("unsafe") if include_unsafe else self.safe_files
        return writes.last_writes(self.accepted, files)

    def archive_file_totals(self) -> DataFrame:
        """Files and bytes the run puts under the prefix, each key once."""
        return writes.totals(self.winners)

    def request_errors(self) -> DataFrame:
        """Failures at the request, fetch and archive stages (one per request at most)."""
        f = self.fetched
        request = f.where(is_blank("url")).select("request_id", F.lit("request").alias("stage"), F.lit(None).cast("int").alias("status_code"))
        rejected = f.where(~is_blank("url") & ~F.col("accepted")).select(
            "request_id", F.lit("fetch").alias("stage"), "status_code"
        )
        bad = self.scan.where(F.col("archive_error").isNotNull()).select("url")
        archive = self.accepted.join(bad, "url", "left_semi").select(
            "request_id", F.lit("archive").alias("stage"), F.lit(fetch.ACCEPTED_STATUS).alias("status_code")
        )
        none_int = F.lit(None).cast("int")
        none_str = F.lit(None).cast("string")
        return request.unionByName(rejected).unionByName(archive).select(
            "request_id", "stage", "status_code", none_int.alias("member_index"), none_str.alias("member_name")
        )

    def member_errors(self) -> DataFrame:
        """Unreadable members and unsafe names, once per request that fetches them."""
        bad_members = self.scan.where(F.col("readable") == F.lit(False)).select(
            "url", "member_index", "member_name", F.lit("member").alias("stage")
        )
        unsafe = self.files.where(F.col("unsafe")).select(
            "url", "member_index", "member_name", F.lit("key").alias("stage")
        )
        per_url = bad_members.unionByName(unsafe)
        reqs = self.accepted.select("request_id", "url")
        return salted_expand(reqs, per_url, "url", "request_id").select(
            "request_id",
            "stage",
            F.lit(fetch.ACCEPTED_STATUS).alias("status_code"),
            "member_index",
            "member_name",
        )
