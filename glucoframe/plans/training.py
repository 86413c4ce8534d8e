"""Training, scoring and model comparison on the stored modelling dataset.

The stored splits are read once per job; the train split is laid out by key, persisted and
materialised before the clock starts, so ``train_time`` measures the fit alone. Scored rows are
written (which times the scoring and cuts lineage) before metrics are computed from them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoframe.functions.columns import KEY
from glucoframe.operators import evaluate as ev
from glucoframe.operators import models as mdl
from glucoframe.plans.preparation import ensure_prepared
from glucoframe.sources import store
from glucoframe.sources.tables import job_root, read_table

# The experiment settings table lists a handful of runs; refuse anything far larger.
MAX_CONFIGURED_RUNS = 1_000

METRIC_COLUMNS = ("run_label", "algorithm", "accuracy", "auc_roc", "precision", "recall", "f1",
                  "sensitivity", "specificity", "tp", "tn", "fp", "fn", "train_time", "pred_time")
ARCHITECTURE = {"mlp": "21->32->16->2"}


def run_settings(spark: SparkSession, tables_dir: str, algorithm: str, nodes: int = 1) -> dict:
    """Trainer settings of ``algorithm`` from the experiment settings table (defaults if absent)."""
    runs = read_table(spark, tables_dir, "experiment_runs")
    row = (runs.where((F.col("algorithm") == algorithm) & (F.col("nodes") == nodes))
           .orderBy("run_id").limit(1).collect())
    if not row:
        return mdl.settings_for(algorithm)
    return mdl.estimator_settings_from_run(row[0])[1]


def _configured_runs(spark: SparkSession, tables_dir: str, columns=None, distinct: bool = False):
    """Rows of the (small, fixed-size) experiment settings table, behind a row-count guard."""
    runs = read_table(spark, tables_dir, "experiment_runs")
    if columns:
        runs = runs.select(*columns)
    if distinct:
        runs = runs.distinct()
    rows = runs.limit(MAX_CONFIGURED_RUNS + 1).collect()
    if len(rows) > MAX_CONFIGURED_RUNS:
        raise ValueError(f"experiment_runs has more than {MAX_CONFIGURED_RUNS} rows")
    return rows


class Splits:
    """The stored splits of one prepared dataset, read once and shared by every model."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 partitions: int | None = None):
        self.spark = spark
        self.root = ensure_prepared(spark, tables_dir, out_dir)
        self.jobs = job_root(spark, tables_dir, out_dir)
        self.data = store.read_data(spark, self.root)
        settings = store.stored_settings(spark, self.root)
        self.digest = store.digest(settings)
        self.features = list(settings["features"])
        rows = json.loads(settings["scaler"])["n"]
        self.partitions = partitions or mdl.train_partitions(rows, spark.sparkContext.defaultParallelism)
        self._train = None
        self._frames: dict[str, DataFrame] = {}
        self.n_features = len(self.features)

    def split(self, name: str) -> DataFrame:
        """Rows of one split (partition-pruned read), persisted on first use so every model
        scores the same rows from one read."""
        if name not in self._frames:
            frame = self.data.where(F.col("split") == name).select(KEY, "label", "features")
            self._frames[name] = frame.persist(StorageLevel.MEMORY_AND_DISK)
        return self._frames[name]

    @property
    def train(self) -> DataFrame:
        if self._train is None:
            raw = self.data.where(F.col("split") == "train").select(KEY, "label", "features")
            self._train = mdl.training_frame(raw, KEY, self.partitions)
            self._train.count()
        return self._train

    def release(self) -> None:
        if self._train is not None:
            self._train.unpersist()
            self._train = None
        for frame in self._frames.values():
            frame.unpersist()
        self._frames = {}


def at_once(spark: SparkSession, call: Callable, arguments: Iterable[tuple], threads: int) -> list:
    """Results of ``call`` for each of the ``arguments``, with several calls' Spark jobs running side by side.

    A fit runs many short jobs in a row, which leaves executors idle between them; other fits fill
    the gaps.
    """
    with ThreadPool(threads) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda a: call(*a)), list(arguments), chunksize=1)


def _model_path(splits: Splits, algorithm: str, settings: dict) -> str:
    return f"{splits.jobs}/models/{algorithm}-{store.digest({'data': splits.digest, **settings})[:16]}"


def fit_model(splits: Splits, algorithm: str, settings: dict) -> tuple[object, float]:
    """Fit on the train split only; the model is saved beside the data. Returns (model, seconds)."""
    train = splits.train
    start = time.perf_counter()
    model = mdl.fit(algorithm, train, settings, splits.n_features)
    seconds = time.perf_counter() - start
    path = _model_path(splits, algorithm, settings)
    model.write().overwrite().save(f"{path}/model")
    store.mark_complete(splits.spark, path, {"algorithm": algorithm, **settings})
    return model, seconds


def fitted_model(splits: Splits, algorithm: str, settings: dict):
    """The stored model for these data and settings, fitting it when absent."""
    path = _model_path(splits, algorithm, settings)
    if store.is_complete(splits.spark, path, {"algorithm": algorithm, **settings}):
        return mdl.load_model(algorithm, f"{path}/model")
    return fit_model(splits, algorithm, settings)[0]


def _scores_path(splits: Splits) -> str:
    return f"{splits.jobs}/scores"


# Stored scored rows; partition values are read as strings whatever they look like.
SCORES_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("label", T.DoubleType()),
    T.StructField("raw_score", T.DoubleType()), T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()), T.StructField("algorithm", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("split", T.StringType())])

METRICS_SCHEMA = T.StructType([
    *[T.StructField(c, T.LongType() if c in ("tp", "tn", "fp", "fn") else T.DoubleType())
      for c in METRIC_COLUMNS if c not in ("run_label", "algorithm")],
    T.StructField("network_architecture", T.StringType()),
    T.StructField("algorithm", T.StringType()), T.StructField("run_label", T.StringType())])


def _stored_scores(spark: SparkSession, splits: Splits) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(_scores_path(splits))


def score_and_store(splits: Splits, model, algorithm: str, run_id: str, split: str = "test") -> tuple[DataFrame, float]:
    """Score every row of a split, write them (partitioned by algorithm and run_id, replacing only
    that partition) and return the stored rows with the seconds scoring took."""
    scored = mdl.score(model, splits.split(split)).withColumn("split", F.lit(split))
    start = time.perf_counter()
    (scored.withColumn("algorithm", F.lit(algorithm)).withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("algorithm", "run_id", "split").parquet(_scores_path(splits)))
    seconds = time.perf_counter() - start
    stored = (_stored_scores(splits.spark, splits)
              .where((F.col("algorithm") == algorithm) & (F.col("run_id") == run_id) & (F.col("split") == split)))
    return stored, seconds


def metrics_rows(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Metric record columns per group of scored test rows (label, prediction, raw_score)."""
    conf = ev.with_rate_metrics(ev.confusion_and_auc(scored, group))
    return conf.select(
        *group, "accuracy", "auc_roc", F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1"),
        "sensitivity", "specificity", "tp", "tn", "fp", "fn")


def _metrics_path(splits: Splits) -> str:
    return f"{splits.jobs}/metrics"


def write_metrics(splits: Splits, metrics: DataFrame) -> DataFrame:
    """Append-or-replace metric rows in the metrics table, partitioned by algorithm and run_label."""
    arch = F.create_map(*[x for k, v in ARCHITECTURE.items() for x in (F.lit(k), F.lit(v))])
    table = metrics.withColumn("network_architecture", arch[F.col("algorithm")])
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("algorithm", "run_label").parquet(_metrics_path(splits)))
    return splits.spark.read.schema(METRICS_SCHEMA).parquet(_metrics_path(splits))


def _timed_metrics(splits: Splits, scored: DataFrame, timings: dict[str, tuple[float, float]],
                   run_label: str) -> DataFrame:
    m = metrics_rows(scored, ["algorithm"])
    times = splits.spark.createDataFrame(
        [(a, float(t), float(p)) for a, (t, p) in timings.items()], "algorithm string, train_time double, pred_time double")
    m = m.join(F.broadcast(times), "algorithm").withColumn("run_label", F.lit(run_label))
    return m.select(*METRIC_COLUMNS)


def train_and_evaluate(spark: SparkSession, tables_dir: str, algorithm: str, run_label: str = "local",
                       nodes: int = 1, out_dir: str | None = None, splits: Splits | None = None) -> DataFrame:
    """Fit one algorithm on the stored train split, score the test split and record one metrics row."""
    own = splits is None
    splits = splits or Splits(spark, tables_dir, out_dir)
    try:
        settings = run_settings(spark, tables_dir, algorithm, nodes)
        model, train_time = fit_model(splits, algorithm, settings)
        scored, pred_time = score_and_store(splits, model, algorithm, run_label)
        metrics = _timed_metrics(splits, scored, {algorithm: (train_time, pred_time)}, run_label)
        stored = write_metrics(splits, metrics)
        return stored.where((F.col("algorithm") == algorithm) & (F.col("run_label") == run_label)).select(*METRIC_COLUMNS)
    finally:
        if own:
            splits.release()


def train_evaluate_random_forest(spark: SparkSession, tables_dir: str, run_label: str = "local") -> DataFrame:
    """Fit the random forest on the stored train split, score the test split, record one metrics row."""
    return train_and_evaluate(spark, tables_dir, "random_forest", run_label)


def train_evaluate_logistic_regression(spark: SparkSession, tables_dir: str, run_label: str = "local") -> DataFrame:
    """Fit the logistic regression on the stored train split, score the test split, record one metrics row."""
    return train_and_evaluate(spark, tables_dir, "logistic_regression", run_label)


def train_evaluate_gradient_boosting(spark: SparkSession, tables_dir: str, run_label: str = "local") -> DataFrame:
    """Fit the gradient-boosted trees on the stored train split, score the test split, record one metrics row."""
    return train_and_evaluate(spark, tables_dir, "gradient_boosting", run_label)


def train_evaluate_mlp(spark: SparkSession, tables_dir: str, run_label: str = "local") -> DataFrame:
    """Fit the multilayer perceptron on the stored train split, score the test split, record one metrics row."""
    return train_and_evaluate(spark, tables_dir, "mlp", run_label)


def compare_models(spark: SparkSession, tables_dir: str, run_label: str = "comparison", nodes: int = 1,
                   out_dir: str | None = None, algorithms: Sequence[str] = mdl.ALGORITHMS) -> DataFrame:
    """The whole workflow: prepare or reuse the splits once, fit and score all four classifiers on
    the same (once-read, once-persisted) train split, evaluate all of them in one grouped pass and
    publish one metrics row each. A failure of any model fails the run."""
    splits = Splits(spark, tables_dir, out_dir)
    try:
        timings = {}
        for alg in algorithms:
            settings = run_settings(spark, tables_dir, alg, nodes)
            model, train_time = fit_model(splits, alg, settings)
            _, pred_time = score_and_store(splits, model, alg, run_label)
            timings[alg] = (train_time, pred_time)
        scored = (_stored_scores(spark, splits)
                  .where((F.col("run_id") == run_label) & (F.col("split") == "test")
                         & F.col("algorithm").isin(*algorithms)))
        metrics = _timed_metrics(splits, scored, timings, run_label)
        stored = write_metrics(splits, metrics)
        return stored.where(F.col("run_label") == run_label).where(F.col("algorithm").isin(*algorithms)).select(*METRIC_COLUMNS)
    finally:
        splits.release()


def _train_and_score_test(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    splits = Splits(spark, tables_dir)
    try:
        settings = run_settings(spark, tables_dir, algorithm)
        model, _ = fit_model(splits, algorithm, settings)
        stored, _ = score_and_store(splits, model, algorithm, f"train_{algorithm}")
        return stored.select(KEY, "label", "raw_score", "probability", "prediction")
    finally:
        splits.release()


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on the train split; scores of every test row."""
    return _train_and_score_test(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the gradient-boosted trees on the train split; scores of every test row."""
    return _train_and_score_test(spark, tables_dir, "gradient_boosting")


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the multilayer perceptron on the train split; scores of every test row."""
    return _train_and_score_test(spark, tables_dir, "mlp")


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unregularised logistic regression on the train split; one row per coefficient."""
    splits = Splits(spark, tables_dir)
    try:
        settings = run_settings(spark, tables_dir, "logistic_regression")
        model, _ = fit_model(splits, "logistic_regression", settings)
        feats = splits.features
        coef = model.coefficients.toArray().tolist()
        rows = [("intercept", None, float(model.intercept))] + [
            (f, i, float(c)) for i, (f, c) in enumerate(zip(feats, coef))]
        return spark.createDataFrame(rows, "term string, position int, coefficient double")
    finally:
        splits.release()


def score_rows(spark: SparkSession, tables_dir: str, algorithm: str = "logistic_regression",
               split: str = "test", run_id: str | None = None) -> DataFrame:
    """Batch-score one stored split with an already fitted model (fitted once and kept when absent);
    the scored rows are written with run_id and algorithm and returned."""
    splits = Splits(spark, tables_dir)
    try:
        settings = run_settings(spark, tables_dir, algorithm)
        model = fitted_model(splits, algorithm, settings)
        stored, _ = score_and_store(splits, model, algorithm, run_id or f"score_{algorithm}", split)
        return stored.select(KEY, "label", "raw_score", "probability", "prediction")
    finally:
        splits.release()


def select_model_on_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each configured algorithm (1-node settings), choose the best by validation AUC (ties by
    name) and report its test AUC beside. Test rows never influence the choice."""
    splits = Splits(spark, tables_dir)
    try:
        algorithms = sorted(r.algorithm for r in _configured_runs(spark, tables_dir, ["algorithm"], distinct=True))
        for alg in algorithms:
            model = fitted_model(splits, alg, run_settings(spark, tables_dir, alg))
            for split in ("validation", "test"):
                score_and_store(splits, model, alg, "selection", split)
        scored = (_stored_scores(spark, splits)
                  .where((F.col("run_id") == "selection") & F.col("algorithm").isin(*algorithms)))
        auc = ev.auc_roc(scored, ["algorithm", "split"], "raw_score")
        wide = auc.groupBy("algorithm").agg(
            F.max(F.when(F.col("split") == "validation", F.col("auc_roc"))).alias("validation_auc"),
            F.max(F.when(F.col("split") == "test", F.col("auc_roc"))).alias("test_auc"))
        # One row per algorithm: the choice window spans a handful of rows.
        best = Window.orderBy(F.col("validation_auc").desc_nulls_last(), F.col("algorithm"))
        return wide.select("algorithm", "validation_auc", "test_auc",
                           (F.row_number().over(best) == 1).alias("chosen"))
    finally:
        splits.release()


def training_time_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a second node gains: typical fit and scoring times of finished training sessions.

    One row per algorithm and number of train rows: sessions on one and on two nodes, the median
    seconds of each, and the two-node time relative to one node (NULL where either is missing).
    Sessions logged twice count once. Medians are approximate, so one busy run stays cheap.
    """
    sessions = read_table(spark, tables_dir, "training_sessions").where("status = 'finished'").select(
        "session_id", "run_id", "train_rows", "train_time", "pred_time").distinct()
    runs = read_table(spark, tables_dir, "experiment_runs").select("run_id", "algorithm", "nodes")
    measures = [F.count_if(F.col("nodes") == n).alias(f"sessions_{n}") for n in (1, 2)]
    measures += [F.percentile_approx(F.when(F.col("nodes") == n, F.col(c)), F.lit(0.5), F.lit(10_000)).alias(f"{c}_{n}")
                 for c in ("train_time", "pred_time") for n in (1, 2)]
    found = sessions.join(runs, "run_id").groupBy("algorithm", "train_rows").agg(*measures)
    return found.withColumns({f"{c}_ratio": F.try_divide(f"{c}_2", f"{c}_1") for c in ("train_time", "pred_time")})
