"""How likely a patient is to return within 30 days, from a model that never saw that patient.

Patients are dealt to folds by a hash.  Each fold has a scorecard, learned from
the patients of all other folds: every attribute value has points, and a
visit's points add up to the log odds of its readmission.  A new visit is
scored by the scorecard of its patient's fold, so that no model ever scores
someone it learned from.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from landfall.operators.encounters import ATTRIBUTES, READMITTED, VISIT_FIELDS
from landfall.session import materialize


@dataclass(frozen=True)
class Settings:
    """``prior``: visits of average outcome that every value starts with; ``penalty``: of squared coefficients, for all visits together."""

    folds: int = 5
    values_per_attribute: int = 4096
    prior: float = 20.0
    penalty: float = 30.0


@dataclass
class RiskModel:
    """``scorecards``: fold, intercept and points; ``quality``: one row with settings and held-out quality."""

    scorecards: DataFrame
    quality: DataFrame
    settings: Settings


def distinct_visits(visits: DataFrame) -> DataFrame:
    """Visits that differ in some field, with ``readmitted`` (null where the outcome is unknown)."""
    return visits.select(*VISIT_FIELDS).distinct().withColumn("readmitted", F.col("readmit_window") == READMITTED)


def _levels(settings: Settings) -> Column:
    """A number for the value of each attribute; numbers count by their two leading digits."""
    levels = []
    for k, attribute in enumerate(ATTRIBUTES):
        value = F.col(attribute).cast("string")
        if VISIT_FIELDS[attribute] == "bigint":
            value = F.rpad(F.substring(value, 1, 2), F.length(value), F.lit("0"))
        place = F.pmod(F.xxhash64(value), F.lit(settings.values_per_attribute))
        levels.append((place + k * settings.values_per_attribute).cast("int"))
    return F.array(*levels)


def _with_levels(visits: DataFrame, settings: Settings) -> DataFrame:
    """``visits`` with ``fold`` and ``levels``; visits without a patient are one patient's."""
    fold = F.pmod(F.xxhash64("patient_ref"), F.lit(settings.folds)).cast("int")
    return visits.withColumns({"fold": fold, "levels": _levels(settings)})


def _outcomes(coded: DataFrame, settings: Settings) -> np.ndarray:
    """Visits without and with readmission by fold and level; its size is fixed by the settings."""
    counts = (
        coded.where("readmitted IS NOT NULL")
        .select("fold", "readmitted", F.explode("levels").alias("level"))
        .groupBy("fold", "level")
        .agg(F.count_if(~F.col("readmitted")).alias("others"), F.count_if("readmitted").alias("returned"))
        .toArrow()
    )
    table = np.zeros((2, settings.folds, len(ATTRIBUTES) * settings.values_per_attribute))
    for side, name in enumerate(("others", "returned")):
        table[side, counts["fold"].to_numpy(), counts["level"].to_numpy()] = counts[name].to_numpy()
    return table


def _evidence(outcomes: np.ndarray, without: set[int], settings: Settings) -> np.ndarray:
    """How far each level moves the log odds, by the visits of all folds but ``without``."""
    others, returned = outcomes[:, [f for f in range(settings.folds) if f not in without]].sum(axis=1)
    first = slice(settings.values_per_attribute)
    share = (returned[first].sum() + 1) / (returned[first].sum() + others[first].sum() + 2)
    odds = (returned + settings.prior * share) / (others + settings.prior * (1 - share))
    return np.log(odds) - np.log(share / (1 - share))


def _table(spark: SparkSession, folds: list[int], **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table({"fold": pa.array(folds, pa.int32()), **columns}))


def _fit_scorecard(coded: DataFrame, outcomes: np.ndarray, fold: int, settings: Settings) -> tuple[float, np.ndarray]:
    """Intercept and points for visits of ``fold``, learned from the other folds.

    A visit's evidence comes from folds other than its own, so that a value
    which only looks telling by chance gets no weight.
    """
    spark, learned = coded.sparkSession, [f for f in range(settings.folds) if f != fold]
    others, returned = outcomes[:, learned, : settings.values_per_attribute].sum(axis=(1, 2))
    points = _evidence(outcomes, {fold}, settings)
    if not others or not returned:
        return float(np.log((returned + 1) / (others + 1))), np.zeros_like(points)
    evidence = _table(spark, learned, evidence=[_evidence(outcomes, {fold, f}, settings) for f in learned])
    rows = coded.where("readmitted IS NOT NULL").join(F.broadcast(evidence), "fold").select(
        F.col("readmitted").cast("double").alias("label"),
        array_to_vector(F.transform("levels", lambda level: F.get("evidence", level))).alias("features"),
    )
    regression = LogisticRegression(
        regParam=settings.penalty / (others + returned),
        tol=1e-9,
        standardization=False,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(ATTRIBUTES), [0.0] * len(ATTRIBUTES)),
    ).fit(rows)
    return regression.intercept, points * np.repeat(regression.coefficients.toArray(), settings.values_per_attribute)


def score_visits(visits: DataFrame, scorecards: DataFrame, settings: Settings) -> DataFrame:
    """``visits`` (all fields of a visit) with ``risk``, from 0 to 1 and never null."""
    added = F.aggregate("levels", F.col("intercept"), lambda total, level: total + F.get("points", level))
    return (
        _with_levels(visits, settings)
        .join(F.broadcast(scorecards), "fold")
        .withColumn("risk", 1 / (1 + F.exp(-added)))
        .drop("fold", "levels", "intercept", "points")
    )


def _quality(scored: DataFrame, settings: Settings) -> DataFrame:
    """One row: settings, labelled visits, and how well their risks foretell what happened."""
    known = scored.where("readmitted IS NOT NULL").select(F.col("readmitted").cast("double").alias("label"), "risk")
    happened = F.when(F.col("label") == 1, F.col("risk")).otherwise(1 - F.col("risk"))
    found = known.agg(
        F.count(F.lit(1)).alias("visits"), F.avg("label").alias("readmitted_share"), F.avg(-F.ln(happened)).alias("log_loss")
    ).withColumn("area_under_roc", F.lit(None).cast("double"))
    share = found.first()["readmitted_share"]
    if share and share < 1:
        found = found.withColumn("area_under_roc", F.lit(BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(known)))
    # What always foretelling the overall share would lose.
    constant = -sum(p * np.log(p) for p in (share or 0, 1 - (share or 0)) if p)
    return found.withColumns({"log_loss_of_share": F.lit(float(constant)), **{n: F.lit(v) for n, v in asdict(settings).items()}})


def fit_risk(visits: DataFrame, folder: str, settings: Settings = Settings()) -> RiskModel:
    """Learn the scorecards and save them with their held-out quality in a new ``folder``.

    Visits of unknown outcome are left out.  Where all known outcomes are the
    same, or none is known, every visit gets the same risk.
    """
    spark = visits.sparkSession
    coded = materialize(_with_levels(distinct_visits(visits), settings).select("fold", "levels", "readmitted"), "risk-training")
    outcomes = _outcomes(coded, settings)
    folds = list(range(settings.folds))
    # A fit is many short jobs; side by side they fill the gaps between each other's.
    fit = inheritable_thread_target(spark)(lambda fold: _fit_scorecard(coded, outcomes, fold, settings))
    with ThreadPool(settings.folds) as threads:
        cards = threads.map(fit, folds)
    _table(spark, folds, intercept=[c[0] for c in cards], points=[c[1] for c in cards]).write.parquet(f"{folder}/scorecards")
    scorecards = spark.read.parquet(f"{folder}/scorecards")
    _quality(score_visits(distinct_visits(visits), scorecards, settings), settings).write.parquet(f"{folder}/quality")
    return load_risk(spark, folder)


def load_risk(spark: SparkSession, folder: str) -> RiskModel:
    """A saved model."""
    quality = spark.read.parquet(f"{folder}/quality")
    settings = Settings(**quality.select(*asdict(Settings())).first().asDict())
    return RiskModel(spark.read.parquet(f"{folder}/scorecards"), quality, settings)


def readmission_risk(visits: DataFrame, model: RiskModel) -> DataFrame:
    """``visit_id``, ``patient_ref``, ``readmitted`` and ``risk`` of every distinct visit."""
    return score_visits(distinct_visits(visits), model.scorecards, model.settings).select("visit_id", "patient_ref", "readmitted", "risk")
