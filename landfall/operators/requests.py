"""The request manifest: schema check, one row per request, url validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.columns import is_blank

#: Columns and types a request manifest must have.
REQUEST_FIELDS = {
    "request_id": T.LongType(),
    "url": T.StringType(),
    "source_name": T.StringType(),
    "trigger": T.StringType(),
    "requested_at": T.TimestampType(),
}


class ManifestSchemaError(ValueError):
    """The manifest lacks a required column or has it with another type."""


def check_request_schema(requests: DataFrame) -> DataFrame:
    """Return ``requests`` unchanged, or refuse it as a whole.

    Only the schema is inspected, so this costs no Spark job.
    """
    fields = {f.name: f.dataType for f in requests.schema.fields}
    problems = []
    for name, wanted in REQUEST_FIELDS.items():
        got = fields.get(name)
        if got is None:
            problems.append(f"missing column {name}")
        elif got != wanted:
            problems.append(f"column {name} is {got.simpleString()}, expected {wanted.simpleString()}")
    if problems:
        raise ManifestSchemaError("request manifest refused: " + "; ".join(problems))
    return requests


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request.

    Repeated rows of a request are identical copies, so dropping equal rows
    leaves one row per ``request_id``; select the columns you need first.
    Planned as a hash aggregate on the row itself with a map-side partial
    step, so copies collapse before the shuffle.
    """
    return requests.distinct()


def url_problem(url: str = "url"):
    """'missing_url' for a null url, 'blank_url' for an empty or white-space url."""
    c = F.col(url)
    return F.when(c.isNull(), F.lit("missing_url")).when(is_blank(c), F.lit("blank_url"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check the schema, keep one row per request and flag unusable urls.

    Columns: request_id, url, requested_at, valid, reason.  ``reason`` is
    'missing_url', 'blank_url' or null; ``valid`` is true exactly when it is
    null.  Urls with surrounding white space or upper-case letters stay valid
    and unchanged.
    """
    check_request_schema(requests)
    return (
        distinct_requests(requests.select("request_id", "url", "requested_at"))
        .withColumn("reason", url_problem())
        .select("request_id", "url", "requested_at", F.col("reason").isNull().alias("valid"), "reason")
    )


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): valid requests, and invalid ones with their reason."""
    clean = validated.where(F.col("valid")).select("request_id", "url", "requested_at")
    quarantine = validated.where(~F.col("valid")).select("request_id", "url", "requested_at", "reason")
    return clean, quarantine


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean and the quarantine tables as parquet (replacing them)."""
    clean, quarantine = split_validated(validated)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
