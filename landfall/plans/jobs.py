"""Jobs over the landing workload's tables, one per report.

Each job takes a Spark session and the folder holding the tables
(``fetch_requests``, ``remote_files``, ``landed_objects``,
``storage_containers``, ``blob_listing`` as parquet) and returns a DataFrame.
``remote_files`` serves as the web: a request's url is answered by the row
with the byte-for-byte equal url.  These jobs write to no store; the tables
that some of them make go to new folders under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX, is_blank, size_mib
from landfall.operators import archives as arch
from landfall.operators import fetch, inventory, keys, writes
from landfall.operators.joins import stored_side
from landfall.operators.requests import distinct_requests, write_validated
from landfall.operators.requests import validate_requests as validate
from landfall.operators.upsert import upsert
from landfall.plans import history
from landfall.plans.landing import Landing
from landfall.session import materialize, work_dir
from landfall.sources.tables import BYTES_PER_BATCH, read_table
from landfall.streaming import container_totals as streaming_totals

PATIENT_DATA = "patient-data"


def _landing(spark: SparkSession, tables: str) -> Landing:
    """A landing of the manifest whose fetches and archive scan are stored once."""
    return Landing(read_table(spark, tables, "fetch_requests"), read_table(spark, tables, "remote_files"), durable=True)


def _served_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-null body the web serves with status 200: url, body."""
    web = read_table(spark, tables, "remote_files")
    return web.where(fetch.is_accepted() & F.col("body").isNotNull()).select("url", "body")


def _served_scan(spark: SparkSession, tables: str, digest: bool) -> DataFrame:
    return arch.scan_archives(_served_archives(spark, tables), digest=digest)


# Requests and fetches ---------------------------------------------------------


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the clean and the quarantine table of the manifest, and return both as one.

    One row per request with ``valid`` and ``reason`` for unusable urls.
    """
    folder = work_dir(spark, "requests")
    checked = materialize(validate(read_table(spark, tables, "fetch_requests")), "checked-requests")
    write_validated(checked, f"{folder}/clean", f"{folder}/quarantine")
    clean = spark.read.parquet(f"{folder}/clean").withColumns({"valid": F.lit(True), "reason": F.lit(None).cast("string")})
    quarantine = spark.read.parquet(f"{folder}/quarantine").withColumn("valid", F.lit(False))
    return clean.unionByName(quarantine)


def fetch_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's status, body size and body hash; nothing rejected yet."""
    reqs = distinct_requests(read_table(spark, tables, "fetch_requests").select("request_id", "url"))
    return fetch.fetch_urls(reqs, read_table(spark, tables, "remote_files")).select(
        "request_id", "url", "status_code", "body_bytes", "body_sha256", "transport_error"
    )


def split_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every request tagged accepted (status exactly 200) or rejected."""
    return fetch.tag_by_status(_landing(spark, tables).fetched).select("request_id", "status_code", "accepted")


def fetch_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per HTTP status received (null for no response)."""
    return fetch.fetch_status_counts(_landing(spark, tables).fetched)


def request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """What happened to each request, and what its archive held."""
    return _landing(spark, tables).request_outcomes()


# Archives ---------------------------------------------------------------------


def list_archive_members(spark: SparkSession, tables: str) -> DataFrame:
    """Every central-directory entry of every served archive, folders included."""
    return arch.list_archive_members(_served_archives(spark, tables))


def archive_compression_report(spark: SparkSession, tables: str) -> DataFrame:
    """Entries, stored and expanded bytes of every served archive by compression method."""
    return arch.compression_report(_served_archives(spark, tables))


def extract_members(spark: SparkSession, tables: str) -> DataFrame:
    """Every file entry decompressed and hashed; unreadable members marked."""
    return arch.extract_members(_served_archives(spark, tables)).select(
        "url", "member_index", "member_name", "readable", "size_bytes", "sha256"
    )


def drop_directories(spark: SparkSession, tables: str) -> DataFrame:
    """Archive entries without the folder entries."""
    return arch.drop_directories(list_archive_members(spark, tables)).select("url", "member_index", "member_name")


def with_object_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each archive file with its store key 'raw-data/' + name."""
    return keys.with_object_key(drop_directories(spark, tables), RAW_PREFIX)


def with_size(spark: SparkSession, tables: str) -> DataFrame:
    """Each readable archive file with its size in bytes and MiB."""
    files = arch.member_digests(_served_scan(spark, tables, digest=True)).where(F.col("readable"))
    return arch.with_size(files.select("url", "member_index", "size_bytes"))


def count_archive_members(spark: SparkSession, tables: str) -> DataFrame:
    """Entries per readable served archive, as 'Found N files' counts them."""
    return arch.count_archive_members(_served_scan(spark, tables, digest=False))


def archive_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Served archives that cannot be opened and members that cannot be read."""
    return arch.archive_errors(_served_scan(spark, tables, digest=True)).select(
        "url", "kind", "member_index", "member_name"
    )


def unsafe_member_names(spark: SparkSession, tables: str) -> DataFrame:
    """Archive files whose names could escape or alias the store root."""
    return keys.unsafe_member_names(list_archive_members(spark, tables)).select("url", "member_index", "member_name")


# Planned writes ---------------------------------------------------------------


def latest_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """The last write of each key over all accepted requests' files."""
    return _landing(spark, tables).latest_per_key(include_unsafe=True).select(
        "object_key", "request_id", "member_index", "sha256"
    )


def upload_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every upload a landing run makes, with its size."""
    return _landing(spark, tables).upload_log()


def overwritten_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys a run writes more than once, and which write wins."""
    return _landing(spark, tables).overwritten_keys()


def archive_file_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes the accepted archives put under raw-data/, each key once."""
    return _landing(spark, tables).archive_file_totals()


def _stored_objects(spark: SparkSession, tables: str, container: str = PATIENT_DATA) -> DataFrame:
    """A store's objects from the object table: object_key, size_bytes, sha256."""
    objects = read_table(spark, tables, "landed_objects").where(F.col("container") == container)
    return objects.select(
        "object_key",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def ingest_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Dry run: for every key, what a landing run would do to the store."""
    return writes.plan_actions(_landing(spark, tables).winners, _stored_objects(spark, tables))


def key_path_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of store or run keys where one would be both file and folder."""
    stored = read_table(spark, tables, "landed_objects").where(F.col("container") == PATIENT_DATA)
    run = _landing(spark, tables).safe_files.select("object_key")
    return keys.key_path_conflicts(stored.select("object_key").unionByName(run))


def upsert_object_table(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the content of one run's final files into the object table, and say what it holds then."""
    landing = _landing(spark, tables)
    picks = stored_side(landing.winners.select("url", "member_index", "object_key"))
    archives = landing.archives.join(picks.select("url").distinct(), "url", "left_semi")
    files = arch.extract_members(archives, with_content=True).select("url", "member_index", "content")
    run = files.join(picks, ["url", "member_index"]).select(
        F.lit(PATIENT_DATA).alias("container"), "object_key", "content"
    )
    merged = materialize(upsert(read_table(spark, tables, "landed_objects"), run), "object-table")
    return merged.select(
        "container",
        "object_key",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "from_run",
    )


def visit_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every visit with the time in which its encounter file held it, over all requests of the manifest."""
    requests, web = read_table(spark, tables, "fetch_requests"), read_table(spark, tables, "remote_files")
    return history.visit_history(requests, web, work_dir(spark, "visit-history"))


# Inventory listing ------------------------------------------------------------


def inventory_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes of the whole inventory listing."""
    return inventory.inventory_totals(read_table(spark, tables, "blob_listing"))


def container_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes per known container, empty containers included."""
    return inventory.container_totals(
        read_table(spark, tables, "blob_listing"), read_table(spark, tables, "storage_containers")
    )


def prefix_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Objects and bytes per top-level folder of each container."""
    return inventory.prefix_totals(read_table(spark, tables, "blob_listing"))



def stream_container_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-container totals kept by a stream over the listing file(s)."""
    state = work_dir(spark, "stream-container-totals")
    return streaming_totals.stream_container_totals(
        spark,
        tables,
        read_table(spark, tables, "storage_containers"),
        state,
        file_glob="blob_listing*.parquet",
        max_bytes_per_trigger=BYTES_PER_BATCH,
    )


def source_landing_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed (source_name, trigger): how its requests fared and what they landed.

    Columns: source_name, trigger, requests, accepted, landed, bad_archives,
    files, file_bytes, file_mib.  ``files`` and ``file_bytes`` count the
    readable files of each landed request's archive, so a feed that keeps
    re-requesting the same release shows it in its byte count.
    """
    manifest = read_table(spark, tables, "fetch_requests")
    landing = Landing(manifest, read_table(spark, tables, "remote_files"), durable=True)
    feeds = distinct_requests(manifest.select("request_id", "source_name", "trigger"))
    outcomes = landing.request_outcomes().join(feeds, "request_id")
    summary = outcomes.groupBy("source_name", "trigger").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome").isin("landed", "bad_archive"), 1)).alias("accepted"),
        F.count(F.when(F.col("outcome") == "landed", 1)).alias("landed"),
        F.count(F.when(F.col("outcome") == "bad_archive", 1)).alias("bad_archives"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.sum("file_bytes"), F.lit(0)).cast("long").alias("file_bytes"),
    )
    return summary.withColumn("file_mib", size_mib("file_bytes"))


def stale_raw_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Objects under raw-data/ of the patient-data store that the manifest no longer writes.

    A key is stale when no readable, safely named file of any accepted
    request's archive maps to it.  Columns: object_key, size_bytes,
    last_modified.
    """
    stored = read_table(spark, tables, "landed_objects").where(
        (F.col("container") == PATIENT_DATA) & F.col("object_key").startswith(RAW_PREFIX)
    )
    run_keys = _landing(spark, tables).safe_files.select("object_key")
    return stored.join(run_keys, "object_key", "left_anti").select(
        "object_key", F.octet_length("content").cast("long").alias("size_bytes"), "last_modified"
    )


def failed_url_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per usable url whose requests fail: the status, how often and when it was tried.

    A request fails when its url is unmatched, gets no status, or a status
    other than 200.  Columns: url, status_code (null for no response),
    failed_requests, retries (requests scheduled by 'retry'),
    first_requested_at, last_requested_at.  All counts are per distinct
    request; one partial aggregate per task collapses a hot url.
    """
    manifest = read_table(spark, tables, "fetch_requests")
    landing = Landing(manifest, read_table(spark, tables, "remote_files"), durable=True)
    triggers = distinct_requests(manifest.select("request_id", "trigger"))
    failed = (
        landing.fetched.where(~F.col("accepted") & ~is_blank("url"))
        .join(triggers, "request_id")
    )
    return failed.groupBy("url", "status_code").agg(
        F.count(F.lit(1)).alias("failed_requests"),
        F.count(F.when(F.col("trigger") == "retry", 1)).alias("retries"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
