"""Readmission risks and patterns on invented visits."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.operators import patterns, readmission
from landfall.operators.encounters import ATTRIBUTES, FIELDS_DDL, VISIT_FIELDS

AGES = [f"[{k}0-{k + 1}0)" for k in range(10)]


def invented(count, seed, decides=lambda visit, chance: chance < 0.3):
    """Visits of invented patients; some have no patient, gaps, or an unknown outcome."""
    chance = np.random.default_rng(seed)
    for number in range(count):
        visit = {n: int(chance.integers(0, 9)) if kind == "bigint" else str(chance.choice(["a", "A", "a ", "b"])) for n, kind in VISIT_FIELDS.items()}
        visit |= {"visit_id": number, "patient_ref": int(chance.integers(0, count // 2)), "age_band": str(chance.choice(AGES)), "dx_primary": str(number)}
        visit["readmit_window"] = "within_30d" if decides(visit, chance.random()) else "none"
        for gap in ("patient_ref", "sex", "lab_tests", "readmit_window"):
            if chance.random() < 0.05:
                visit[gap] = None
        yield tuple(visit[n] for n in VISIT_FIELDS)


def expected_patterns(rows, least):
    """Every pattern of every visit, counted one by one."""
    seen, returned = Counter(), Counter()
    for row in set(rows):
        named = [f"{a}={v}" for a, v in zip(ATTRIBUTES, row[2:-1], strict=True) if v is not None]
        found = [p for size in range(2, len(named) + 1) for p in combinations(named, size)]
        seen.update(found)
        if row[-1] == "within_30d":
            returned.update(found)
    return {p: (seen[p], n) for p, n in returned.items() if n >= least}


@pytest.mark.parametrize("group, pass_size", [(50_000, 200_000), (16, 40)])
def test_patterns_match_a_count_of_all_combinations(spark, monkeypatch, group, pass_size):
    monkeypatch.setattr(patterns, "GROUP_VISITS", group)
    monkeypatch.setattr(patterns, "PASS_CANDIDATES", pass_size)
    # Most attributes are missing, so that all combinations can be listed.
    few = {"site_code", "age_band", "sex", "stay_days", "insulin_change", "any_med_change"}
    rows = [tuple(v if n in few or n not in ATTRIBUTES else None for n, v in zip(VISIT_FIELDS, row, strict=True)) for row in invented(300, 1)]
    visits = spark.createDataFrame(rows + rows[:50], FIELDS_DDL)
    returned = sum(row[-1] == "within_30d" for row in rows)
    found = patterns.readmission_patterns(visits, 0.15).collect()
    assert {tuple(r.pattern): (r.visit_count, r.readmitted_count) for r in found} == expected_patterns(rows, max(10, 0.15 * returned))
    assert found and len({tuple(r.pattern) for r in found}) == len(found)
    for r in found:
        assert r.readmitted_share == r.readmitted_count / r.visit_count
        assert r.lift == pytest.approx(r.readmitted_share * len(rows) / returned)


def test_too_few_readmitted_visits_have_no_pattern(spark):
    rows = list(invented(9, 2, lambda visit, chance: True))
    for some in (rows, []):
        assert patterns.readmission_patterns(spark.createDataFrame(some, FIELDS_DDL)).collect() == []


def risks(spark, rows, folder):
    visits = spark.createDataFrame(rows, FIELDS_DDL)
    model = readmission.fit_risk(visits, folder)
    return {r.visit_id: r for r in readmission.readmission_risk(visits, model).collect()}, model


def test_risk_finds_what_decides_and_never_learns_from_the_patient(spark, scratch):
    rows = list(invented(1200, 3, lambda visit, chance: visit["age_band"] in AGES[3:5]))
    found, model = risks(spark, rows + rows[:20], f"{scratch}/first")
    assert len(found) == len(rows) and all(0 <= r.risk <= 1 for r in found.values())
    quality = model.quality.first()
    assert quality.area_under_roc > 0.95 and quality.log_loss < quality.log_loss_of_share / 2
    assert quality.visits == sum(row[-1] is not None for row in rows)
    for patient in (None, rows[0][1]):
        other = {"within_30d": "none", "none": None, None: "within_30d"}
        changed = [(*row[:-1], other[row[-1]]) if row[1] == patient else row for row in rows]
        again, _ = risks(spark, changed, f"{scratch}/without-{patient}")
        theirs = [row[0] for row in rows if row[1] == patient]
        assert theirs and all(again[v].risk == pytest.approx(found[v].risk, abs=1e-6) for v in theirs)
    # The saved model scores visits that it has not seen.
    saved = readmission.load_risk(spark, f"{scratch}/first")
    fresh = spark.createDataFrame(list(invented(200, 4)), FIELDS_DDL)
    means = {r.young: r.risk for r in readmission.readmission_risk(fresh, saved).join(fresh.select("visit_id", F.col("age_band").isin(AGES[3:5]).alias("young")), "visit_id").groupBy("young").agg(F.avg("risk").alias("risk")).collect()}
    assert means[True] > 0.8 and means[False] < 0.2


def test_risk_of_chance_is_close_to_the_share(spark, scratch):
    _, model = risks(spark, list(invented(1200, 5)), f"{scratch}/chance")
    quality = model.quality.first()
    assert quality.log_loss <= quality.log_loss_of_share + 0.01


def test_risk_without_known_outcomes(spark, scratch):
    unknown = [(*row[:-1], None) for row in invented(5, 6)]
    found, model = risks(spark, unknown, f"{scratch}/unknown")
    assert {(r.readmitted, r.risk) for r in found.values()} == {(None, 0.5)}
    assert model.quality.first().visits == 0
    assert risks(spark, [], f"{scratch}/empty")[0] == {}
