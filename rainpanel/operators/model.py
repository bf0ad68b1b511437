"""Rainfall regression with MLlib.

Model: ordinary least squares with an intercept, label ``precip_mm``; numeric
features month, anomaly and both temperatures; one indicator per location and
per phase seen in training except the greatest level (the greatest
location_id, phase ``Neutral``), so the weights are unique.

Training rows are enriched days with a known phase and a real anomaly.  A row
is held out when the first 8 hex digits of md5("<location_id>|<YYYY-MM-DD>")
divide by 5: the split depends on the row alone, never on partitioning.

Any number of locations can be fitted: label and features are taken relative to
their location's means, which leaves the same solution for the few remaining
columns.  MLlib solves those, exactly or by L-BFGS, and each location's effect
then follows from its means.  Effects stay a table, beside the model's few
other weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainpanel.functions import held_out, is_missing
from rainpanel.operators.ordering import with_position
from rainpanel.sources.published import new_folder, publish, published

LABEL = "precip_mm"
NUMERIC_FEATURES = ["obs_month", "anomaly", "temp_max", "temp_min"]
CATEGORICAL_FEATURES = ["location_id", "phase"]
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
TRAINING_COLUMNS = ["location_id", "obs_date", "obs_month", "phase", "anomaly", "temp_max",
                    "temp_min", "precip_mm"]


@dataclass(frozen=True)
class RainModel:
    """Weights by feature, phase weights (0 for the greatest phase) and one effect per location."""

    numeric: dict[str, float]
    phases: dict[str, float]
    effects: DataFrame  # location_id, effect


def training_set(enriched: DataFrame) -> DataFrame:
    """Known-phase days with a real anomaly: six features and the rain label."""
    usable = enriched.where(F.col("phase").isNotNull() & ~is_missing("anomaly"))
    return usable.select(*TRAINING_COLUMNS)


def with_split(rows: DataFrame) -> DataFrame:
    """Add ``is_eval``: true for held-out rows."""
    return rows.withColumn("is_eval", held_out("location_id", "obs_date"))


def fit(train: DataFrame, solver: str = "normal", max_iter: int = 500,
        tol: float = 1e-12) -> tuple[RainModel, list[float]]:
    """Least-squares fit without regularisation, and the training error after each iteration
    (none from the exact solver, ``normal``; ``l-bfgs`` iterates)."""
    phases = sorted(row[0] for row in train.select("phase").distinct().collect())
    columns = {name: F.col(name).cast("double") for name in NUMERIC_FEATURES}
    columns |= {f"is_{i}": (F.col("phase") == phase).cast("double") for i, phase in enumerate(phases[:-1])}
    rows = train.select("location_id", F.col(LABEL).cast("double").alias("label"),
                        *[column.alias(name) for name, column in columns.items()])
    names = ["label", *columns]
    means = rows.groupBy("location_id").agg(*[F.avg(name).alias(f"mean_{name}") for name in names])
    centred = rows.join(means, "location_id").select(
        *[(F.col(name) - F.col(f"mean_{name}")).alias(name) for name in names])
    regression = LinearRegression(solver=solver, regParam=0.0, elasticNetParam=0.0, fitIntercept=False,
                                  standardization=solver != "normal", maxIter=max_iter, tol=tol)
    fitted = regression.fit(VectorAssembler(inputCols=list(columns), outputCol="features").transform(centred))
    found = dict(zip(columns, map(float, fitted.coefficients)))
    effect = F.col("mean_label")
    for name, weight in found.items():
        effect = effect - F.lit(weight) * F.col(f"mean_{name}")
    model = RainModel({name: found[name] for name in NUMERIC_FEATURES},
                      {phase: found.get(f"is_{i}", 0.0) for i, phase in enumerate(phases)},
                      means.select("location_id", effect.alias("effect")))
    history = list(fitted.summary.objectiveHistory) if solver != "normal" else []
    # The objective is half the mean squared error of the label scaled by its deviation.
    spread = centred.agg(F.var_samp("label")).first()[0] if history else None
    return model, [2.0 * spread * loss for loss in history]


def save(model: RainModel, path: str) -> None:
    """Store the model in a new folder, then let it replace the previous one at ``path`` in one step."""
    spark = model.effects.sparkSession
    folder = new_folder()
    model.effects.write.parquet(f"{path}/{folder}/effects")
    publish(spark, path, {"folder": folder, "numeric": model.numeric, "phases": model.phases})


def is_stored(spark: SparkSession, path: str) -> bool:
    return published(spark, path) is not None


def load(spark: SparkSession, path: str) -> RainModel:
    stored = published(spark, path)
    return RainModel(stored["numeric"], stored["phases"], spark.read.parquet(f"{path}/{stored['folder']}/effects"))


def _phase_weight(model: RainModel) -> Column:
    """The weight of the row's phase; null for a phase not seen in training."""
    weight = F.lit(None).cast("double")
    for phase, value in model.phases.items():
        weight = F.when(F.col("phase") == phase, F.lit(value)).otherwise(weight)
    return weight


def score(model: RainModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``status`` and ``prediction`` (null unless ok).

    ``missing_feature``: a feature is null; ``unseen_category``: the location or phase was not
    in training; else ``ok``.
    """
    missing = F.lit(False)
    for name in FEATURES:
        missing = missing | F.col(name).isNull()
    total = F.col("effect") + _phase_weight(model)
    for name, weight in model.numeric.items():
        total = total + F.lit(weight) * F.col(name)
    status = F.when(missing, "missing_feature").when(
        F.col("effect").isNull() | _phase_weight(model).isNull(), "unseen_category").otherwise("ok")
    return (
        rows.join(model.effects, "location_id", "left").withColumn("status", status)
        .withColumn("prediction", F.when(F.col("status") == "ok", total)).drop("effect")
    )


def fit_quality(model: RainModel, rows: DataFrame) -> DataFrame:
    """One row: n_train, n_terms, train_mse, train_r2 of ``model`` on ``rows``."""
    err = F.col(LABEL) - F.col("prediction")
    n_terms = len(model.numeric) + len(model.phases) - 1 + model.effects.count()
    stats = score(model, rows).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(err * err).alias("train_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"),
    )
    return stats.select(
        "n_train", F.lit(n_terms).cast("int").alias("n_terms"), "train_mse",
        (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("train_r2"),
    )


def predict(model: RainModel, rows: DataFrame, key: str) -> DataFrame:
    """Score every row: ``key``, ``status`` and the prediction (null unless ok)."""
    return score(model, rows).select(key, "status", F.col("prediction").alias("predicted_precip_mm"))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """Exact median of ``col`` (mean of the two middle values when the count is
    even), found by position in a range-partitioned sort, not in one task."""
    n = values.agg(F.count(F.lit(1))).scalar()
    ranked = with_position(values.select(col), [F.asc(col)], "_pos", type_name="long")
    lo = F.floor((n + 1) / 2)
    hi = F.floor(n / 2) + 1
    middle = ranked.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.agg(F.avg(col).alias("median"))


def evaluate(model: RainModel, held: DataFrame) -> DataFrame:
    """Hold-out metrics; rows whose location or phase was unseen are skipped and counted."""
    flagged = score(model, held)
    skipped = flagged.agg(F.count_if(F.col("status") != "ok")).scalar()
    scored = flagged.where(F.col("status") == "ok").select(LABEL, "prediction").withColumn(
        "_err", F.col(LABEL) - F.col("prediction")).withColumn("_abs", F.abs("_err"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_eval"),
        F.avg("_abs").alias("mae"),
        F.avg(F.col("_err") * F.col("_err")).alias("mse"),
        F.sum(F.col("_err") * F.col("_err")).alias("_sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"),
        F.var_pop("_err").alias("_var_err"),
        F.var_pop(LABEL).alias("_var_label"),
    )
    median = exact_median(scored, "_abs").scalar()
    return stats.select(
        "n_eval",
        F.lit(skipped).cast("long").alias("n_skipped"),
        "mae", "mse",
        F.sqrt("mse").alias("rmse"),
        median.alias("median_ae"),
        (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        (F.lit(1.0) - F.col("_var_err") / F.col("_var_label")).alias("explained_variance"),
    )


def weights(model: RainModel) -> DataFrame:
    """Weight per feature and category (indicators) plus the intercept, largest magnitude first.

    The intercept is the effect of the greatest location, and the other locations' weights are
    their differences from it.
    """
    spark = model.effects.sparkSession
    last = model.effects.agg(F.max("location_id").alias("id"), F.max_by("effect", "location_id").alias("effect")).first()
    rows = [(name, None, weight) for name, weight in model.numeric.items()]
    rows += [("phase", phase, model.phases[phase]) for phase in sorted(model.phases)[:-1]]
    rows.append(("intercept", None, last["effect"]))
    others = model.effects.where(F.col("location_id") != last["id"]).select(
        F.lit("location_id").alias("feature"), F.col("location_id").cast("string").alias("category"),
        (F.col("effect") - F.lit(last["effect"])).alias("weight"))
    table = spark.createDataFrame(rows, "feature string, category string, weight double").union(others)
    return table.orderBy(F.abs("weight").desc(), "feature", "category")


def loss_curve(spark: SparkSession, losses: list[float]) -> DataFrame:
    """The training error after each iteration of the solver."""
    return spark.createDataFrame(list(enumerate(losses)), "iteration int, loss double")
