"""Model fitting with MLlib, parameterised the way the recipes describe their models.

The linear objectives are stated in scikit-learn's terms (``alpha``, ``l1_ratio``) and
mapped onto ``LinearRegression``'s ``regParam``/``elasticNetParam``. MLlib solves in a
label-standardised space, so its L2 term is divided by the population standard
deviation of the training target; the mappings below undo that:

* ridge, ``RSS + alpha·Σw²``: ``regParam = alpha·σ_y/n``, ``elasticNetParam = 0``;
* lasso, ``RSS/2n + alpha·Σ|w|``: ``regParam = alpha``, ``elasticNetParam = 1``;
* elastic net, ``RSS/2n + alpha·rho·Σ|w| + alpha·(1-rho)/2·Σw²``: with ``a = alpha·rho`` and
  ``b = alpha·(1-rho)·σ_y``, ``regParam = a + b`` and ``elasticNetParam = a/(a + b)``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import col_of, safe_name
from tessera.operators.forest import Forest
from tessera.session import for_many_passes

FEATURES = "_features"
MODEL_TYPES = ("ols", "ridge", "lasso", "elastic_net", "random_forest", "gbm")


@dataclass
class ModelSpec:
    """One configured model: name, type and hyperparameters in the recipe's terms."""

    name: str
    type: str
    params: dict = field(default_factory=dict)


def _linear(spec: ModelSpec, n: int, sigma_y: float, label: str, features: str = FEATURES) -> LinearRegression:
    p = spec.params
    common = dict(featuresCol=features, labelCol=label, standardization=False, solver="normal",
                  fitIntercept=bool(p.get("fit_intercept", True)), tol=1e-12,
                  maxIter=int(p.get("max_iter", 1000)))
    sigma = sigma_y if sigma_y and sigma_y > 0 else 1.0
    if spec.type == "ols":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, **common)
    alpha = float(p.get("alpha", 1.0))
    if spec.type == "ridge":
        return LinearRegression(regParam=alpha * sigma / n, elasticNetParam=0.0, **common)
    if spec.type == "lasso":
        return LinearRegression(regParam=alpha, elasticNetParam=1.0, **common)
    rho = float(p.get("l1_ratio", 0.5))
    a, b = alpha * rho, alpha * (1.0 - rho) * sigma
    if a + b == 0:
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, **common)
    return LinearRegression(regParam=a + b, elasticNetParam=a / (a + b), **common)


def _features_tried(value, n_features: int) -> int:
    """How many predictors a forest looks at for every cut: a number, a share, ``sqrt`` or ``log2``."""
    if value is None or value == "auto":
        return n_features
    if isinstance(value, str):
        value = {"sqrt": math.sqrt, "log2": math.log2}[value](n_features)
    elif isinstance(value, float) and value <= 1.0:
        value *= n_features
    return max(1, min(n_features, math.ceil(value)))


def make_estimator(spec: ModelSpec, n: int, sigma_y: float, n_features: int, label: str, features: str = FEATURES):
    """The estimator for a configured model; an unknown type is an error."""
    p = spec.params
    if spec.type in ("ols", "ridge", "lasso", "elastic_net"):
        return _linear(spec, n, sigma_y, label, features)
    if spec.type == "random_forest":
        return Forest(features, label, n_features, int(p.get("n_estimators", 100)), _features_tried(p.get("max_features"), n_features),
                      p.get("max_depth"), int(p.get("min_samples_leaf", 1)), int(p.get("random_state", 42)))
    if spec.type == "gbm":
        # squared loss: MLlib fits trees to twice the residual, so halve the rate
        return GBTRegressor(
            featuresCol=features, labelCol=label, lossType="squared", maxIter=int(p.get("n_estimators", 100)),
            stepSize=float(p.get("learning_rate", 0.1)) / 2.0, maxDepth=int(p.get("max_depth", 6)),
            minInstancesPerNode=int(p.get("min_child_samples", 20)),
            featureSubsetStrategy=str(float(p["colsample_bytree"])) if "colsample_bytree" in p else "all",
            subsamplingRate=1.0, seed=int(p.get("random_state", 42)))
    raise ValueError(f"unknown model type {spec.type!r}; expected one of {MODEL_TYPES}")


def assembler(features: Sequence[str], out: str = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep")


def safe_features(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rename features to names the vector assembler accepts (no dots or spaces)."""
    names, seen = [], set()
    for f in features:
        s = safe_name(f)
        while s in seen:
            s += "_"
        seen.add(s)
        names.append(s)
    mapping = dict(zip(features, names))
    return df.select(*[col_of(c).alias(mapping.get(c, c)) for c in df.columns]), names


def label_stats(df: DataFrame, label: str) -> tuple[int, float]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(col_of(label)).alias("s")).first()
    return int(row["n"]), float(row["s"] or 0.0)


def fit_model(spec: ModelSpec, train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Fit ``assembler -> estimator`` on the training rows as one saved-able pipeline."""
    n, sigma = label_stats(train, label)
    est = make_estimator(spec, n, sigma, len(features), label)
    return fit_stages([assembler(features), est], train, n)


def fit_stages(stages: Sequence, train: DataFrame, n: int) -> PipelineModel:
    """Fit a pipeline on ``n`` training rows; boosted trees, which take many passes, get them in few partitions."""
    if isinstance(stages[-1], GBTRegressor):
        train = for_many_passes(train, n)
    return Pipeline(stages=list(stages)).fit(train)


def coefficient_table(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    lin = model.stages[-1]
    rows = [("intercept", float(lin.intercept))]
    rows += [(f, float(c)) for f, c in zip(features, lin.coefficients.toArray())]
    return rows


def predictions(model: PipelineModel, df: DataFrame, keep: Sequence[str], label: str) -> DataFrame:
    scored = model.transform(df)
    return scored.select(*[col_of(c) for c in keep], col_of(label).cast("double").alias("y_true"),
                         F.col("prediction").alias("y_pred"))


def train_models(specs: Sequence[ModelSpec], matrix: DataFrame, features: Sequence[str], label: str,
                 key: str, split_col: str = "split", parallelism: int = 4) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Fit every model on the ``train`` rows; predictions for both splits as one long table
    ``(model_name, model_position, split, row_key, y_true, y_pred)``.

    Up to ``parallelism`` fits run at once from a thread pool over the one cached matrix,
    so the many small jobs of iterative learners share the executors instead of queueing.
    """
    matrix = matrix.persist()
    train = matrix.where(F.col(split_col) == "train").persist()
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(specs)))) as pool:
        fitted = list(pool.map(lambda spec: fit_model(spec, train, features, label), specs))
    models: dict[str, PipelineModel] = {}
    parts = []
    for pos, (spec, model) in enumerate(zip(specs, fitted)):
        models[spec.name] = model
        pred = predictions(model, matrix, [key, split_col], label)
        parts.append(pred.select(F.lit(spec.name).alias("model_name"), F.lit(pos).alias("model_position"),
                                 F.col(split_col).alias("split"), col_of(key).alias("row_key"), "y_true", "y_pred"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return models, out


def feature_importances(model: PipelineModel, features: Sequence[str]) -> dict[str, float]:
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    return {f: float(v) / total for f, v in zip(features, imp)}


def sigma_finite(x: float | None) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)


def specs_from(config: Sequence[Mapping]) -> list[ModelSpec]:
    return [ModelSpec(m["name"], m["type"], dict(m.get("params", m.get("hyperparameters", {})))) for m in config]
