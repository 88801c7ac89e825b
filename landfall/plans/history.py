"""Every visit with the time from which, and until which, its encounter file held it.

A file's history is the sequence of contents that the requests of a manifest write
under its key.  Each distinct content is unpacked and parsed once, however many
requests write it, and writes that change nothing are dropped before visits are
joined to them.  A visit that stays across several contents is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.encounters import VISIT_FIELDS, load_encounters
from landfall.operators.joins import salted_expand, stored_side
from landfall.plans.landing import Landing
from landfall.session import materialize, work_dir
from landfall.sources import store


def content_changes(landing: Landing) -> DataFrame:
    """When each key got which content: object_key, nth, valid_from, valid_to and sha256.

    Of writes at the same time only the last counts.  ``valid_to`` is the time of
    the key's next content, null for the one it holds now.
    """
    files = landing.safe_files.where("last_of_name").select("url", "object_key", "member_index", "sha256")
    writes = (
        salted_expand(landing.accepted, files, "url", "request_id")
        .groupBy("object_key", "requested_at")
        .agg(F.max_by("sha256", F.struct("request_id", "member_index")).alias("sha256"))
    )
    in_time = Window.partitionBy("object_key").orderBy("requested_at")
    before = F.lag("sha256").over(in_time)
    changes = writes.withColumn("same", before.eqNullSafe(F.col("sha256"))).where("not same")
    return changes.select(
        "object_key",
        F.row_number().over(in_time).alias("nth"),
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(in_time).alias("valid_to"),
        "sha256",
    )


def visits_by_content(landing: Landing, contents: DataFrame) -> DataFrame:
    """The distinct visits of each of ``contents`` (sha256) that the archives hold: sha256 and the fields."""
    root = work_dir(landing.manifest.sparkSession, "contents")
    needed = landing.safe_files.join(contents, "sha256", "left_semi")
    one = needed.groupBy("sha256").agg(F.min(F.struct("url", "member_index", "size_bytes")).alias("at"))
    picks = one.groupBy("at.url").agg(
        F.collect_list(F.struct(F.col("at.member_index").alias("member_index"), F.col("sha256").alias("object_key"))).alias("picks"),
        F.sum("at.size_bytes").alias("size_bytes"),
    )
    chosen = stored_side(picks.join(landing.archives.select("url", "path"), "url"))
    written = materialize(store.land_members(store.spread_files(chosen, "url"), root, landing.folder), "contents")
    visits = load_encounters(written.where("status = 'written'"), root, prefix="").visits
    return visits.select(F.col("object_key").alias("sha256"), *VISIT_FIELDS).distinct()


def visit_history(manifest: DataFrame, web, table: str) -> DataFrame:
    """Write the history of all visits to a new table and return it.

    One row for each object_key, visit and unbroken time in which the key's file
    held it: the visits of a file at time t are those with ``valid_from <= t`` and
    ``valid_to`` null or later.  A corrected visit ends one row and begins another.
    """
    spark = manifest.sparkSession
    landing = Landing(manifest, web, durable=True, folder=work_dir(spark, "bodies"))
    changes = stored_side(content_changes(landing))
    visits = stored_side(visits_by_content(landing, changes.select("sha256")))
    held = changes.join(visits, "sha256").select("object_key", "nth", "valid_from", "valid_to", F.struct(*VISIT_FIELDS).alias("visit"))
    # The hash comes first, so that sorting hardly ever compares whole visits.
    one_visit = ("hash", "object_key", "visit")
    in_time = Window.partitionBy(*one_visit).orderBy("nth")
    numbered = held.withColumn("hash", F.xxhash64("object_key", "visit"))
    runs = numbered.withColumn("run", F.col("nth") - F.row_number().over(in_time)).groupBy(*one_visit, "run")
    history = runs.agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "nth").alias("valid_to"))
    history.select("object_key", "valid_from", "valid_to", "visit.*").write.parquet(table)
    return spark.read.parquet(table)
