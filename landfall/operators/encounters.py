"""Hospital visits from landed encounter files, their codes spelled out, and readmission rates.

An encounter file is recognised by its first line, not by its name.  Lines that
do not fit the visit's columns are set aside with their place, never dropped in
silence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import RAW_PREFIX
from landfall.operators.joins import stored_side
from landfall.session import work_dir
from landfall.sources.lines import read_lines

#: The fields of a line in order, with their types.
VISIT_FIELDS = {
    "visit_id": "bigint",
    "patient_ref": "bigint",
    "site_code": "string",
    "age_band": "string",
    "sex": "string",
    "admit_kind": "bigint",
    "discharge_kind": "bigint",
    "stay_days": "bigint",
    "lab_tests": "bigint",
    "procedures": "bigint",
    "medications": "bigint",
    "outpatient_visits": "bigint",
    "emergency_visits": "bigint",
    "inpatient_visits": "bigint",
    "dx_primary": "string",
    "dx_secondary": "string",
    "glucose_band": "string",
    "a1c_band": "string",
    "insulin_change": "string",
    "any_med_change": "string",
    "readmit_window": "string",
}
FIELDS_DDL = ", ".join(f"{name} {kind}" for name, kind in VISIT_FIELDS.items())
#: What may explain a readmission: all fields but the two identities and the outcome.
ATTRIBUTES = tuple(VISIT_FIELDS)[2:-1]
READMITTED = "within_30d"
CODE_LIST = "id_mapping.csv"
#: The lines that begin a section of a code list, and the field that its codes explain.
SECTIONS = {"code,description": "admit_kind", "code,discharge description": "discharge_kind"}


@dataclass
class Encounters:
    """``visits``: object_key, line_number and the fields; ``quarantine``: object_key, line_number, line."""

    visits: DataFrame
    quarantine: DataFrame


def _text(line: str = "line") -> Column:
    """A line as text, null where its bytes are not UTF-8."""
    text = F.col(line).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_visits(lines: DataFrame) -> DataFrame:
    """``lines`` with ``fits`` and a column for each field of a visit.

    An empty field or '?' is null.  A line fits if it is UTF-8, has every field,
    and holds nothing but digits within range where a number belongs.
    """
    # Fields are checked as arrays: an expression for each would make a method too large for the JVM to compile.
    given = F.transform(F.split(_text(), ","), lambda field: F.when(~field.isin("", "?"), field))
    split = lines.withColumn("_fields", given)
    field = {name: F.get("_fields", F.lit(k)) for k, name in enumerate(VISIT_FIELDS)}
    numbers = [name for name, kind in VISIT_FIELDS.items() if kind == "bigint"]
    # \z is the very end; $ would let a line break pass.
    digits = F.transform(F.array(*[field[name] for name in numbers]), lambda text: F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))
    typed = split.withColumn("_numbers", digits)
    wrong = F.size(F.array_compact(F.array(*[field[name] for name in numbers]))) != F.size(F.array_compact("_numbers"))
    fits = F.coalesce(F.size("_fields") == len(VISIT_FIELDS), F.lit(False)) & ~wrong
    number = {name: F.get("_numbers", F.lit(k)) for k, name in enumerate(numbers)}
    return typed.withColumns(field | number | {"fits": fits}).drop("_fields", "_numbers")


def load_encounters(objects: DataFrame, root: str, prefix: str = RAW_PREFIX) -> Encounters:
    """Read the encounter files among ``objects`` (object_key, size_bytes) of the store at ``root``.

    Visits and lines that do not fit are written to a table each, in a new
    folder for intermediate data.  Repeated lines each give a visit.
    """
    spark = objects.sparkSession
    files = objects.where(F.col("object_key").startswith(prefix)).select("object_key", "size_bytes")
    lines = read_lines(files, root, first_line=",".join(VISIT_FIELDS)).where(F.col("line_number") > 1)
    folder = work_dir(spark, "encounters")
    # One pass writes both tables; each is a folder of its own.
    parsed = parse_visits(lines).withColumn("line", F.when(~F.col("fits"), F.col("line")))  # visits need no line
    parsed.write.partitionBy("fits").parquet(folder)
    stored = spark.read.schema(f"object_key string, line_number long, line binary, {FIELDS_DDL}, fits boolean").parquet(folder)
    return Encounters(
        stored.where("fits").select("object_key", "line_number", *VISIT_FIELDS),
        stored.where("not fits").select("object_key", "line_number", "line"),
    )


def _folder(key: str = "object_key") -> Column:
    """The key up to its last '/', which may be none."""
    return F.regexp_extract(key, r"(?s)^(.*/)?", 0)


def code_labels(objects: DataFrame, root: str, prefix: str = RAW_PREFIX) -> DataFrame:
    """``folder``, ``field``, ``code`` and ``label`` of every code list below ``prefix``; first lines count."""
    lists = objects.where(
        F.col("object_key").startswith(prefix) & (F.substring_index("object_key", "/", -1) == CODE_LIST)
    )
    text = read_lines(lists, root).select("object_key", "line_number", _text().alias("text"))
    begins = F.coalesce(*[F.when(F.col("text") == line, F.lit(field)) for line, field in SECTIONS.items()])
    so_far = Window.partitionBy("object_key").orderBy("line_number")
    entry = r"(?s)^([0-9]+),(.*)\z"
    return (
        text.where(begins.isNotNull() | F.col("text").rlike(entry))
        .withColumn("field", F.last(begins, ignorenulls=True).over(so_far))
        .where(begins.isNull() & F.col("field").isNotNull())
        .select(
            _folder().alias("folder"),
            "field",
            F.regexp_extract("text", entry, 1).try_cast("bigint").alias("code"),
            F.regexp_extract("text", entry, 2).alias("label"),
            "line_number",
        )
        .where(F.col("code").isNotNull())
        .groupBy("folder", "field", "code")
        .agg(F.min_by("label", "line_number").alias("label"))
    )


def decode_visits(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Each visit's admission and discharge codes with their labels, null where none is listed."""
    labels = stored_side(labels)
    decoded = visits.select("object_key", "line_number", "admit_kind", "discharge_kind").withColumn("folder", _folder())
    for field, name in (("admit_kind", "admit_label"), ("discharge_kind", "discharge_label")):
        of_field = labels.where(F.col("field") == field).select("folder", F.col("code").alias(field), F.col("label").alias(name))
        decoded = decoded.join(of_field, ["folder", field], "left")
    return decoded.select("object_key", "line_number", "admit_kind", "admit_label", "discharge_kind", "discharge_label")


def readmission_rates(visits: DataFrame) -> DataFrame:
    """Visits and readmissions within 30 days for every value of every attribute.

    Visits equal in all fields are one visit, whatever file they come from.
    Columns: attribute, value (null: missing), visit_count, readmitted_count,
    readmitted_share.
    """
    distinct = visits.select(*VISIT_FIELDS).distinct()
    readmitted = F.coalesce(F.col("readmit_window") == READMITTED, F.lit(False))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in ATTRIBUTES])
    return (
        distinct.select(readmitted.alias("readmitted"), F.inline(pairs))
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("visit_count"), F.count_if("readmitted").alias("readmitted_count"))
        .withColumn("readmitted_share", F.col("readmitted_count") / F.col("visit_count"))
    )
