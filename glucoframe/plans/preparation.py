"""Preparation of the modelling dataset: validate, standardise, split and store.

The stored dataset is one Parquet table partitioned by ``split`` (train / validation / test),
with the feature list, split weights, seed, scaler moments and a snapshot of the source stored
beside it, and a completion marker written last (see :mod:`glucoframe.sources.store`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.functions.columns import KEY, LABEL, split_bucket, split_name
from glucoframe.operators.current import latest_revision
from glucoframe.operators.features import Scaler, fit_scaler
from glucoframe.plans import sqlparts as q
from glucoframe.plans.common import codebook
from glucoframe.sources import store
from glucoframe.sources.tables import job_root, read_table, table_path

WEIGHTS = (0.7, 0.15, 0.15)
SEED = 42
SPLITS = ("train", "validation", "test")


def invalid_reason(features: Sequence[str], label: str = LABEL) -> Column:
    """Why a current row cannot be used for modelling (NULL when it can): the label first, then
    each feature in vector order."""
    y = F.col(label)
    checks = [F.when(y.isNull(), F.lit(f"{label}:null")).when(F.isnan(y), F.lit(f"{label}:nan"))
              .when(~y.isin(0.0, 1.0), F.lit(f"{label}:not_binary"))]
    for f in features:
        x = F.col(f)
        checks.append(F.when(x.isNull(), F.lit(f"{f}:null")).when(F.isnan(x), F.lit(f"{f}:nan")))
    return F.coalesce(*checks)


def split_settings(spark: SparkSession, tables_dir: str, features: Sequence[str], weights: Sequence[float],
                   seed: int, fit_on: str) -> dict:
    """What determines stored splits: the source with its present files, and every setting."""
    return {
        "source": table_path(tables_dir, "survey_responses"),
        "snapshot": store.source_snapshot(spark, table_path(tables_dir, "survey_responses")),
        "features": list(features), "weights": list(weights), "seed": seed, "scaler_fit_on": fit_on,
    }


def prepare_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    weights: Sequence[float] = WEIGHTS, seed: int = SEED, fit_on: str = "all",
                    _settings_record: dict | None = None) -> DataFrame:
    """Build and store the modelling dataset; returns (respondent_id, split, label, features).

    1. Current rows are read with the declared schema (one ``max_by`` aggregate per key).
    2. Every current row is tagged with its keyed split and, when unusable, a reason; this checked
       table is written once (partitioned by status), which cuts the lineage and is the quarantine.
    3. The scaler is fitted on valid rows (all splits, or ``fit_on="train"``): one aggregate.
    4. Scaled rows are written partitioned by split, then settings, then the completion marker.
    """
    cb = codebook(spark, tables_dir)
    feats = cb.feature_names
    root = f"{job_root(spark, tables_dir, out_dir)}/prepared"
    settings = _settings_record or split_settings(spark, tables_dir, feats, weights, seed, fit_on)
    store.mark_building(spark, root, settings)

    raw = read_table(spark, tables_dir, "survey_responses")
    current = latest_revision(raw.select(KEY, "revision", LABEL, *feats))
    checked = (current.withColumn("reason", invalid_reason(feats))
               .withColumn("split", split_name(split_bucket(KEY, seed), weights))
               .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")))
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{root}/checked")

    staged = spark.read.parquet(f"{root}/checked")
    valid = staged.where(F.col("status") == "valid")
    fit_rows = valid if fit_on == "all" else valid.where(F.col("split") == "train")
    scaler = fit_scaler(fit_rows, feats)
    settings = {**settings, "scaler": scaler.to_json()}

    (valid.select(KEY, F.col(LABEL).alias("label"), scaler.scaled_array().alias("features"), "split")
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/data"))
    store.mark_complete(spark, root, settings)
    return prepared_rows(spark, root)


def prepared_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored modelling rows (respondent_id, split, label, features)."""
    data = store.read_data(spark, root)
    return data.select(KEY, "split", "label", "features")


def prepared_root(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Folder of the stored modelling dataset of a tables folder."""
    return f"{job_root(spark, tables_dir, out_dir)}/prepared"


def stored_scaler(spark: SparkSession, root: str) -> Scaler:
    """The scaler whose moments standardised the stored dataset."""
    settings = store.stored_settings(spark, root)
    return Scaler.from_json(settings["scaler"])


def prepare_or_reuse_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             weights: Sequence[float] = WEIGHTS, seed: int = SEED,
                             fit_on: str = "all") -> DataFrame:
    """Reuse the stored dataset when complete and made from the same source and settings;
    otherwise rebuild it. A second run in a row rewrites nothing."""
    feats = codebook(spark, tables_dir).feature_names
    root = prepared_root(spark, tables_dir, out_dir)
    wanted = split_settings(spark, tables_dir, feats, weights, seed, fit_on)
    stored = store.complete_settings(spark, root)
    if stored is not None and {k: v for k, v in stored.items() if k != "scaler"} == wanted:
        return prepared_rows(spark, root)
    return prepare_dataset(spark, tables_dir, out_dir, weights, seed, fit_on, _settings_record=wanted)


def ensure_prepared(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Folder of a complete stored dataset with the default settings, building it if needed."""
    prepare_or_reuse_dataset(spark, tables_dir, out_dir)
    return prepared_root(spark, tables_dir, out_dir)


def feature_pipeline(spark: SparkSession, tables_dir: str, weights: Sequence[float] = WEIGHTS,
                     seed: int = SEED) -> DataFrame:
    """Scale all three splits with moments fitted on the train split only.

    The fitted moments travel with the output as column metadata of ``features`` (means, sds, n),
    so a reader can apply the same scaling to new rows.
    """
    cb = codebook(spark, tables_dir)
    feats = cb.feature_names
    raw = read_table(spark, tables_dir, "survey_responses")
    current = latest_revision(raw.select(KEY, "revision", LABEL, *feats))
    valid = (current.where(invalid_reason(feats).isNull())
             .withColumn("split", split_name(split_bucket(KEY, seed), weights)))
    scaler = fit_scaler(valid.where(F.col("split") == "train"), feats)
    meta = {"scaler": {"features": list(scaler.features), "means": list(scaler.means),
                       "sds": list(scaler.sds), "n": scaler.n, "fit_on": "train"}}
    return valid.select(KEY, "split", F.col(LABEL).alias("label"),
                        scaler.scaled_array().alias("features", metadata=meta))


def random_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded random 70/15/15 split with ``randomSplit``: 0.7/0.3, then the 0.3 part halved.

    Which rows land where depends on the data layout, as with any ``randomSplit``. The current
    rows come out of the per-respondent aggregate hash-partitioned by key; sorting within those
    partitions fixes the order too, so a rerun on the same input repeats without another shuffle.
    """
    cb = codebook(spark, tables_dir)
    feats = cb.feature_names
    raw = read_table(spark, tables_dir, "survey_responses")
    current = latest_revision(raw.select(KEY, "revision", LABEL, *feats))
    valid = current.where(invalid_reason(feats).isNull()).select(KEY)
    laid = valid.sortWithinPartitions(KEY)
    train, rest = laid.randomSplit([0.7, 0.3], seed=seed)
    val, test = rest.randomSplit([0.5, 0.5], seed=seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(val.withColumn("split", F.lit("validation")))
            .unionByName(test.withColumn("split", F.lit("test"))))


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

_STATS = ", ".join(f"avg({f}) AS m{i}, stddev_samp({f}) AS s{i}" for i, f in enumerate(q.FEATURES))
_SCALED = "[" + ", ".join(
    f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE ({f} - m{i}) / s{i} END" for i, f in enumerate(q.FEATURES)) + "]"

PREPARE_DATASET_SQL = f"""WITH {q.VALID}, st AS (SELECT {_STATS} FROM valid)
SELECT respondent_id, {q.SPLIT} AS split, {LABEL} AS label, {_SCALED} AS features FROM valid, st"""

PREPARE_OR_REUSE_DATASET_SQL = PREPARE_DATASET_SQL

FEATURE_PIPELINE_SQL = f"""WITH {q.VALID}, st AS (SELECT {_STATS} FROM valid WHERE {q.SPLIT} = 'train')
SELECT respondent_id, {q.SPLIT} AS split, {LABEL} AS label, {_SCALED} AS features FROM valid, st"""
