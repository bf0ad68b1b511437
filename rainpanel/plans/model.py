"""Rainfall model jobs: select and split training rows, fit and store the
model, and report its quality, weights, loss curve and scenario scores.

Each job that needs "the stored model" trains one into ``model_dir`` (a fresh
folder under the shared checkpoint folder by default) unless a model is
already stored there, then loads it back, so the reported numbers always come
from the stored model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.operators import cross_validation
from rainpanel.operators import model as rain_model
from rainpanel.plans.panel import ENRICHED_DAYS_SQL, enriched_days
from rainpanel.session import cut_lineage, job_dir, path_exists
from rainpanel.sources.tables import read_table


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-phase enriched days with six features and the rain label."""
    return rain_model.training_set(enriched_days(spark, tables_dir))


def train_eval_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows marked ``is_eval`` by a stable hash of their key."""
    return rain_model.with_split(training_set(spark, tables_dir))


def _split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split training rows, materialised once: fitting reads them several times."""
    return cut_lineage(train_eval_split(spark, tables_dir))


def _path(spark: SparkSession, model_dir: str | None, name: str = "precip_model") -> str:
    return f"{model_dir or job_dir(spark, 'model')}/{name}"


def _stored_model(spark: SparkSession, tables_dir: str, model_dir: str | None,
                  rows: DataFrame | None = None) -> rain_model.RainModel:
    """The model in ``model_dir``; only when there is none are training rows built and fitted."""
    path = _path(spark, model_dir)
    if not rain_model.is_stored(spark, path):
        split = rows if rows is not None else _split_rows(spark, tables_dir)
        rain_model.save(rain_model.fit(split.where(~F.col("is_eval")))[0], path)
    return rain_model.load(spark, path)


def train_precip_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the exact least-squares model, store it (replacing the previous
    one) and report its fit on the training rows."""
    train = _split_rows(spark, tables_dir).where(~F.col("is_eval"))
    path = _path(spark, model_dir)
    rain_model.save(rain_model.fit(train)[0], path)
    return rain_model.fit_quality(rain_model.load(spark, path), train)


def evaluate_precip_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Hold-out quality of the stored model."""
    rows = _split_rows(spark, tables_dir)
    return rain_model.evaluate(_stored_model(spark, tables_dir, model_dir, rows), rows.where(F.col("is_eval")))


def model_weights(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weights of the stored model, largest magnitude first."""
    return rain_model.weights(_stored_model(spark, tables_dir, model_dir))


def training_info(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Loss per solver iteration of the stored model: one row, as its solver is exact."""
    rows = _split_rows(spark, tables_dir)
    stored = _stored_model(spark, tables_dir, model_dir, rows)
    quality = rain_model.fit_quality(stored, rows.where(~F.col("is_eval")))
    return quality.select(F.lit(0).alias("iteration"), F.col("train_mse").alias("loss"))


def predict_scenarios(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every scenario with the stored model; rows that cannot be scored
    are flagged, never dropped."""
    stored = _stored_model(spark, tables_dir, model_dir)
    return rain_model.predict(stored, read_table(spark, tables_dir, "scenarios"), "scenario_id")


def train_precip_model_lbfgs(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the regression with L-BFGS, store it, and return its loss curve."""
    train = _split_rows(spark, tables_dir).where(~F.col("is_eval"))
    fitted, losses = rain_model.fit(train, solver="l-bfgs")
    rain_model.save(fitted, _path(spark, model_dir, "precip_model_lbfgs"))
    return rain_model.loss_curve(spark, losses)


def cross_validate_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors on each calendar year of a model trained on the others, beside those of plain means."""
    return cross_validation.by_year(cut_lineage(training_set(spark, tables_dir)))


TRAINING_SET_SQL = ENRICHED_DAYS_SQL + """
SELECT location_id, obs_date, obs_month, phase, anomaly, temp_max, temp_min, precip_mm
FROM enriched WHERE phase IS NOT NULL AND anomaly IS NOT NULL AND NOT isnan(anomaly)
"""

TRAIN_EVAL_SPLIT_SQL = ENRICHED_DAYS_SQL + """
SELECT location_id, obs_date, obs_month, phase, anomaly, temp_max, temp_min, precip_mm,
       (('0x' || substr(md5(CAST(location_id AS VARCHAR) || '|' || strftime(obs_date, '%Y-%m-%d')), 1, 8))
            ::BIGINT % 5 = 0) AS is_eval
FROM enriched WHERE phase IS NOT NULL AND anomaly IS NOT NULL AND NOT isnan(anomaly)
"""
