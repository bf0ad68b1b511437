"""The rainfall model against a brute-force least-squares solve in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainpanel.operators import model as rain_model
from rainpanel.plans import model as jobs
from tests.conftest import assert_same_rows, duck_rows


def _design(rows, locations, phases):
    """Design matrix of the model: numeric features, indicators without the
    greatest level, then the constant."""
    loc_levels = sorted(locations)[:-1]
    phase_levels = sorted(phases)[:-1]
    x = []
    for r in rows:
        loc, month, phase, anomaly, tmax, tmin = r
        x.append([month, anomaly, tmax, tmin]
                 + [1.0 if loc == v else 0.0 for v in loc_levels]
                 + [1.0 if phase == v else 0.0 for v in phase_levels] + [1.0])
    return np.array(x, dtype=float), loc_levels, phase_levels


@pytest.fixture(scope="module")
def exact(sf001):
    cols, rows = duck_rows(jobs.TRAIN_EVAL_SPLIT_SQL, sf001)
    train = [r for r in rows if not r[-1]]
    held = [r for r in rows if r[-1]]
    locations = {r[0] for r in train}
    phases = {r[3] for r in train}
    feats = [(r[0], r[2], r[3], r[4], r[5], r[6]) for r in train]
    x, loc_levels, phase_levels = _design(feats, locations, phases)
    y = np.array([r[7] for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return dict(train=train, held=held, x=x, y=y, beta=beta, locations=locations, phases=phases,
                loc_levels=loc_levels, phase_levels=phase_levels)


def test_split_matches_sql(spark, sf001):
    assert_same_rows(jobs.train_eval_split(spark, sf001), jobs.TRAIN_EVAL_SPLIT_SQL, sf001)
    assert_same_rows(jobs.training_set(spark, sf001), jobs.TRAINING_SET_SQL, sf001)


def test_fit_matches_least_squares(spark, sf001, exact, scratch):
    got = jobs.train_precip_model(spark, sf001, scratch).first()
    resid = exact["y"] - exact["x"] @ exact["beta"]
    mse = float(np.mean(resid ** 2))
    assert got["n_train"] == len(exact["train"])
    assert got["n_terms"] == exact["x"].shape[1]
    assert got["train_mse"] == pytest.approx(mse, rel=1e-9)
    sst = float(np.sum((exact["y"] - exact["y"].mean()) ** 2))
    assert got["train_r2"] == pytest.approx(1 - float(np.sum(resid ** 2)) / sst, rel=1e-9)

    weights = {(r["feature"], r["category"]): r["weight"]
               for r in jobs.model_weights(spark, sf001, scratch).collect()}
    names = (["obs_month", "anomaly", "temp_max", "temp_min"]
             + [("location_id", str(v)) for v in exact["loc_levels"]]
             + [("phase", v) for v in exact["phase_levels"]] + ["intercept"])
    assert len(weights) == len(names)
    for name, b in zip(names, exact["beta"]):
        key = name if isinstance(name, tuple) else (name, None)
        assert weights[key] == pytest.approx(b, rel=1e-6, abs=1e-8)

    info = jobs.training_info(spark, sf001, scratch).collect()
    assert [r["iteration"] for r in info] == [0]
    assert info[0]["loss"] == pytest.approx(mse, rel=1e-9)


def test_evaluation_matches_brute_force(spark, sf001, exact, scratch):
    got = jobs.evaluate_precip_model(spark, sf001, scratch).first()
    ok = [r for r in exact["held"] if r[0] in exact["locations"] and r[3] in exact["phases"]]
    feats = [(r[0], r[2], r[3], r[4], r[5], r[6]) for r in ok]
    loc_levels, phase_levels = exact["loc_levels"], exact["phase_levels"]
    x = np.array([[m, a, tx, tn] + [1.0 if loc == v else 0.0 for v in loc_levels]
                  + [1.0 if ph == v else 0.0 for v in phase_levels] + [1.0]
                  for loc, m, ph, a, tx, tn in feats])
    y = np.array([r[7] for r in ok])
    err = y - x @ exact["beta"]
    assert got["n_eval"] == len(ok)
    assert got["n_skipped"] == len(exact["held"]) - len(ok)
    assert got["mae"] == pytest.approx(float(np.mean(np.abs(err))), rel=1e-7)
    assert got["mse"] == pytest.approx(float(np.mean(err ** 2)), rel=1e-7)
    assert got["rmse"] == pytest.approx(math.sqrt(float(np.mean(err ** 2))), rel=1e-7)
    assert got["median_ae"] == pytest.approx(float(np.median(np.abs(err))), rel=1e-6)
    assert got["r2"] == pytest.approx(1 - np.sum(err ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-7)
    assert got["explained_variance"] == pytest.approx(1 - np.var(err) / np.var(y), rel=1e-7)


def test_scenarios_scored_or_flagged(spark, odd, scratch):
    got = {r["scenario_id"]: r for r in jobs.predict_scenarios(spark, odd, scratch).collect()}
    _, scen = duck_rows("SELECT scenario_id, location_id, obs_month, phase, anomaly, temp_max, temp_min "
                        "FROM scenarios", odd)
    assert len(got) == len(scen)
    _, rows = duck_rows(jobs.TRAIN_EVAL_SPLIT_SQL, odd)
    train = [r for r in rows if not r[-1]]
    locations = {r[0] for r in train}
    phases = {r[3] for r in train}
    feats = [(r[0], r[2], r[3], r[4], r[5], r[6]) for r in train]
    x, loc_levels, phase_levels = _design(feats, locations, phases)
    beta, *_ = np.linalg.lstsq(x, np.array([r[7] for r in train]), rcond=None)
    statuses = set()
    for sid, loc, month, phase, anomaly, tmax, tmin in scen:
        r = got[sid]
        statuses.add(r["status"])
        if None in (loc, month, phase, anomaly, tmax, tmin):
            assert r["status"] == "missing_feature" and r["predicted_precip_mm"] is None
        elif loc not in locations or phase not in phases:
            assert r["status"] == "unseen_category" and r["predicted_precip_mm"] is None
        else:
            row = ([month, anomaly, tmax, tmin] + [1.0 if loc == v else 0.0 for v in loc_levels]
                   + [1.0 if phase == v else 0.0 for v in phase_levels] + [1.0])
            assert r["status"] == "ok"
            assert r["predicted_precip_mm"] == pytest.approx(float(np.dot(row, beta)), rel=1e-6, abs=1e-6)
    assert "ok" in statuses and "unseen_category" in statuses


def test_lbfgs_curve_reaches_exact_error(spark, sf001, exact, scratch):
    curve = jobs.train_precip_model_lbfgs(spark, sf001, scratch).orderBy("iteration").collect()
    losses = [r["loss"] for r in curve]
    assert [r["iteration"] for r in curve] == list(range(len(curve)))
    resid = exact["y"] - exact["x"] @ exact["beta"]
    mse = float(np.mean(resid ** 2))
    assert losses[-1] == pytest.approx(mse, rel=1e-4)
    assert max(losses[1:]) <= losses[0]


def test_more_locations_than_a_solver_takes_columns(spark, scratch):
    """6,000 made-up locations whose rain follows known weights and effects."""
    n = F.col("id")
    rows = spark.range(60_000).select(
        (n % 6000).alias("location_id"), ((n + n / 6000) % 12 + 1).cast("int").alias("obs_month"),
        F.when(n % 7 < 2, "El Nino").when(n % 7 < 4, "La Nina").otherwise("Neutral").alias("phase"),
        ((n * 7 % 31) / 10.0).alias("anomaly"), (n * 13 % 37).cast("double").alias("temp_max"),
        (n * 5 % 23).cast("double").alias("temp_min"))
    rain = (F.col("location_id") * 0.01 + F.col("obs_month") * 0.5 - F.col("anomaly") + F.col("temp_max") * 0.2
            + F.when(F.col("phase") == "La Nina", 3.0).otherwise(0.0))
    rows = rows.withColumn("precip_mm", rain)
    fitted, _ = rain_model.fit(rows)
    rain_model.save(fitted, scratch)
    stored = rain_model.load(spark, scratch)
    worst = rain_model.score(stored, rows).agg(F.max(F.abs(F.col("prediction") - F.col("precip_mm")))).first()[0]
    assert worst < 1e-8
    weights = {(r["feature"], r["category"]): r["weight"] for r in rain_model.weights(stored).collect()}
    assert len(weights) == 4 + 2 + 6000
    assert weights["intercept", None] == pytest.approx(59.99, abs=1e-8)
    assert weights["location_id", "0"] == pytest.approx(-59.99, abs=1e-8)
    assert weights["phase", "La Nina"] == pytest.approx(3.0, abs=1e-8)
