"""Splits with other inputs: the features most related to the label, principal components, or added products."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.functions.columns import KEY, LABEL
from glucoframe.operators.association import chi_square
from glucoframe.operators.models import to_vectors
from glucoframe.plans.preparation import SEED, WEIGHTS, ensure_prepared, feature_pipeline, prepared_rows, split_settings
from glucoframe.sources import store
from glucoframe.sources.tables import job_root


def select_features(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Rank the features by a chi-square test against the label, and store the splits with the best ``k``.

    Only train rows, with unscaled values, are tested. One row per feature: statistic, degrees, p_value, rank and selected. The
    stored splits (``selected`` in the job folder) are those of the prepared dataset, their
    features reduced to the selected ones in vector order.
    """
    prepared = ensure_prepared(spark, tables_dir, out_dir)
    settings = store.stored_settings(spark, prepared)
    features = settings["features"]
    train = spark.read.parquet(f"{prepared}/checked").where("status = 'valid' and split = 'train'")
    tests = chi_square(train, features, LABEL)
    ranked = sorted(features, key=lambda f: -tests[f][0])
    chosen = sorted(features.index(f) for f in ranked[:k])

    root = f"{job_root(spark, tables_dir, out_dir)}/selected"
    store.mark_building(spark, root, settings)
    (prepared_rows(spark, prepared).withColumn("features", F.array(*[F.col("features")[i] for i in chosen]))
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/data"))
    store.mark_complete(spark, root, {**settings, "selected": [features[i] for i in chosen]})
    return spark.createDataFrame([(f, *tests[f], rank, rank <= k) for rank, f in enumerate(ranked, 1)],
                                 "feature string, statistic double, degrees int, p_value double, rank int, selected boolean")


def prepare_principal_components(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Replace the features by their ``k`` leading principal components, and store the splits.

    Means, deviations and components are learned from the train split alone and kept with the
    splits, as is each component's share of the variance. The largest element of each component
    is positive. Returns respondent_id, split, label and components.
    """
    rows = feature_pipeline(spark, tables_dir)
    scaler = rows.schema["features"].metadata["scaler"]
    root = f"{job_root(spark, tables_dir, out_dir)}/principal_components"
    settings = split_settings(spark, tables_dir, scaler["features"], WEIGHTS, SEED, "train")
    store.mark_building(spark, root, settings)
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{root}/scaled")
    rows = spark.read.parquet(f"{root}/scaled")

    model = PCA(k=k, inputCol="features", outputCol="components").fit(to_vectors(rows.where("split = 'train'")))
    vectors = model.pc.toArray().T.copy()
    vectors *= np.sign(vectors[np.arange(k), np.abs(vectors).argmax(axis=1)])[:, None]
    components = [sum((F.col("features")[i] * float(x) for i, x in enumerate(v)), F.lit(0.0)) for v in vectors]
    (rows.select(KEY, "label", F.array(*components).alias("components"), "split")
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/data"))
    store.mark_complete(spark, root, {**settings, "scaler": scaler, "components": vectors.tolist(),
                                      "variance_shares": model.explainedVariance.toArray().tolist()})
    return store.read_data(spark, root).select(KEY, "split", "label", "components")


def partial_correlations(rows: DataFrame, inputs: int, products: int) -> list[float | None]:
    """Correlation of each product with the label, both without what the inputs explain of them.

    ``rows`` holds ``all``, a vector of the inputs, the products and the label. One distributed pass
    gives the correlations of all elements; the rest is algebra on a matrix of fixed size. NULL
    where the inputs explain a product, or the label, down to a deviation of 0.00001.
    """
    deviation = rows.select(Summarizer.std(F.col("all"))).first()[0].toArray()
    matrix = np.nan_to_num(Correlation.corr(rows, "all").first()[0].toArray())  # constant elements have no correlation
    explained = matrix[inputs:, :inputs] @ np.linalg.pinv(matrix[:inputs, :inputs], hermitian=True) @ matrix[:inputs, inputs:]
    left = matrix[inputs:, inputs:] - explained
    spread = np.sqrt(np.maximum(np.diag(left), 0))
    known = spread * deviation[inputs:] >= 1e-5
    return [float(left[i, -1] / (spread[i] * spread[-1])) if known[i] and known[-1] else None for i in range(products)]


def add_interactions(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Rank the products of two features by what they add about the label, and store the splits with the best ``k``.

    Train rows alone are measured, see :func:`partial_correlations`. One row per pair of features: feature_a, feature_b,
    partial_correlation, rank and selected. The stored splits hold the standardised features
    followed by the selected products, best first.
    """
    rows = feature_pipeline(spark, tables_dir)
    scaler = rows.schema["features"].metadata["scaler"]
    names = scaler["features"]
    pairs = list(combinations(range(len(names)), 2))
    root = f"{job_root(spark, tables_dir, out_dir)}/interactions"
    settings = split_settings(spark, tables_dir, names, WEIGHTS, SEED, "train")
    store.mark_building(spark, root, settings)
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{root}/scaled")
    rows = spark.read.parquet(f"{root}/scaled")

    def products(of: list[tuple[int, int]]) -> Column:
        return F.array(*[F.col("features")[a] * F.col("features")[b] for a, b in of]).cast("array<double>")
    everything = array_to_vector(F.concat("features", products(pairs), F.array("label"))).alias("all")
    found = partial_correlations(rows.where("split = 'train'").select(everything), len(names), len(pairs))
    ranked = sorted(range(len(pairs)), key=lambda i: (found[i] is None, -abs(found[i] or 0)))
    chosen = [i for i in ranked[:k] if found[i] is not None]
    (rows.withColumn("features", F.concat("features", products([pairs[i] for i in chosen])))
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/data"))
    store.mark_complete(spark, root, {**settings, "scaler": scaler, "products": [[names[x] for x in pairs[i]] for i in chosen]})
    return spark.createDataFrame([(names[pairs[i][0]], names[pairs[i][1]], found[i], rank, i in chosen) for rank, i in enumerate(ranked, 1)],
                                 "feature_a string, feature_b string, partial_correlation double, rank int, selected boolean")
