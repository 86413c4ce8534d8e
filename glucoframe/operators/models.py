"""Classifier training and batch scoring with Spark MLlib.

Four estimators with the survey workflow's settings as defaults. Every setting is an argument;
``estimator_for_run`` builds one from a row of the experiment settings table. Features arrive
as ``array<double>`` and become MLlib vectors only at the estimator boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALGORITHMS = ("random_forest", "logistic_regression", "gradient_boosting", "mlp")

MODEL_CLASSES = {
    "random_forest": RandomForestClassificationModel,
    "logistic_regression": LogisticRegressionModel,
    "gradient_boosting": GBTClassificationModel,
    "mlp": MultilayerPerceptronClassificationModel,
}

# Settings of each algorithm when none are given: those of the survey workflow.
DEFAULTS: dict[str, dict] = {
    "random_forest": {"num_trees": 100, "max_depth": 5, "seed": 42},
    "logistic_regression": {"max_iter": 100, "reg_param": 0.0, "elastic_net_param": 0.0},
    "gradient_boosting": {"max_iter": 20, "max_depth": 4, "step_size": 0.1, "seed": 42},
    "mlp": {"layers": [21, 32, 16, 2], "max_iter": 20, "block_size": 128, "seed": 42},
}


def settings_for(algorithm: str, **overrides) -> dict:
    """Default settings of an algorithm with the given overrides (unknown keys ignored)."""
    if algorithm not in DEFAULTS:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ALGORITHMS}")
    s = dict(DEFAULTS[algorithm])
    s.update({k: v for k, v in overrides.items() if k in s and v is not None})
    return s


def build_estimator(algorithm: str, settings: dict | None = None, n_features: int | None = None):
    """An unfitted MLlib classifier reading ``features`` (vector) and ``label``."""
    s = settings_for(algorithm, **(settings or {}))
    common = {"featuresCol": "features", "labelCol": "label"}
    if algorithm == "random_forest":
        return RandomForestClassifier(numTrees=int(s["num_trees"]), maxDepth=int(s["max_depth"]),
                                      seed=int(s["seed"]), impurity="gini", maxBins=32, bootstrap=True, **common)
    if algorithm == "logistic_regression":
        return LogisticRegression(maxIter=int(s["max_iter"]), regParam=float(s["reg_param"]),
                                  elasticNetParam=float(s["elastic_net_param"]), family="binomial",
                                  fitIntercept=True, tol=1e-6, threshold=0.5, **common)
    if algorithm == "gradient_boosting":
        return GBTClassifier(maxIter=int(s["max_iter"]), maxDepth=int(s["max_depth"]),
                             stepSize=float(s["step_size"]), seed=int(s["seed"]), lossType="logistic",
                             maxBins=32, subsamplingRate=1.0, **common)
    layers = [int(x) for x in s["layers"]]
    if n_features is not None and layers[0] != n_features:
        layers = [n_features, *layers[1:]]
    return MultilayerPerceptronClassifier(layers=layers, maxIter=int(s["max_iter"]),
                                          blockSize=int(s["block_size"]), seed=int(s["seed"]),
                                          tol=1e-6, **common)


def estimator_settings_from_run(run) -> tuple[str, dict]:
    """(algorithm, settings) from a row of the experiment settings table."""
    r = run.asDict() if hasattr(run, "asDict") else dict(run)
    alg = r["algorithm"]
    return alg, settings_for(alg, **{k: r.get(k) for k in DEFAULTS[alg]})


def to_vectors(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Turn an ``array<double>`` features column into an MLlib vector column; a vector column stays."""
    if not df.schema[features_col].dataType.typeName() == "array":
        return df
    return df.withColumn(features_col, array_to_vector(F.col(features_col)))


# Train rows in one partition at most. A forest of 100 trees keeps about 500 bytes for each row, most
# of them for how often every tree drew it, and each task reads its whole partition again for every level.
PARTITION_ROWS = 200_000


def train_partitions(rows: int, parallelism: int) -> int:
    """Partitions for a number of train rows: at least one for each core, and more with more rows."""
    return max(parallelism, 1 + rows // PARTITION_ROWS)


def training_frame(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Train rows as vectors, persisted (with spill to disk) for the many passes of a fit.

    Rows are hash-partitioned by key and sorted within partitions. Seeded fits draw their samples by
    partition and row, so they repeat however the rows were stored.
    """
    laid = df.repartition(partitions, key).sortWithinPartitions(key)
    return to_vectors(laid).select(key, "label", "features").persist(StorageLevel.MEMORY_AND_DISK)


def fit(algorithm: str, train: DataFrame, settings: dict | None = None, n_features: int | None = None):
    """Fit one algorithm on train rows with ``features`` (vector) and ``label``."""
    return build_estimator(algorithm, settings, n_features).fit(train)


def score(model, df: DataFrame, key: str = "respondent_id", keep: Sequence[str] = ("label",)) -> DataFrame:
    """Batch-score rows: raw score and probability of class 1 and the predicted class."""
    scored = model.transform(to_vectors(df.select(key, *keep, "features")))
    return scored.select(
        key, *keep,
        vector_to_array("rawPrediction")[1].alias("raw_score"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"))


def load_model(algorithm: str, path: str):
    """Load a fitted model of an algorithm saved with ``model.write().save(path)``."""
    return MODEL_CLASSES[algorithm].load(path)
