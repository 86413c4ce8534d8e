"""Tuning, yearly backtests and seeded fits: what may influence them and what may not."""

import pytest
from pyspark.sql import functions as F

from glucoframe.functions.columns import FEATURES, KEY, LABEL
from glucoframe.operators import models as mdl
from glucoframe.operators.features import fit_scaler
from glucoframe.plans import training as tr
from glucoframe.plans.preparation import prepare_or_reuse_dataset
from glucoframe.sources.tables import read_table


def altered_tables(spark, tables, folder, changed):
    """The tables that training reads, with other labels on the ``changed`` rows."""
    for name in ("feature_codebook", "experiment_runs", "survey_responses"):
        rows = read_table(spark, tables, name)
        if name == "survey_responses":
            rows = rows.withColumn(LABEL, F.when(changed, 1 - F.col(LABEL)).otherwise(F.col(LABEL)))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_merged_scaler_equals_one_fitted_on_all(spark, sf001):
    rows = read_table(spark, sf001, "survey_responses").na.drop(subset=list(FEATURES)).withColumn("Sex", F.lit(1.0))
    parts = [fit_scaler(rows.where(F.col("survey_year") % 3 == i), FEATURES) for i in range(3)]
    merged, whole = parts[0].merged(parts[1]).merged(parts[2]), fit_scaler(rows, FEATURES)
    assert merged.n == whole.n and merged.means == pytest.approx(whole.means) and merged.sds == pytest.approx(whole.sds)
    assert merged.sds[FEATURES.index("Sex")] == 0


@pytest.mark.parametrize("algorithm,settings", [
    ("random_forest", {"num_trees": 5}), ("gradient_boosting", {"max_iter": 3}), ("mlp", {"max_iter": 5})])
def test_seeded_fits_repeat_however_rows_are_stored(spark, sf001, scratch, algorithm, settings):
    rows = prepare_or_reuse_dataset(spark, sf001)
    scores = []
    for files in (1, 13):
        rows.where("split = 'train'").repartition(files).write.parquet(f"{scratch}/{files}")
        train = mdl.training_frame(spark.read.parquet(f"{scratch}/{files}"), KEY, 4)
        scores.append({r[KEY]: r.raw_score for r in mdl.score(mdl.fit(algorithm, train, settings), rows).collect()})
        train.unpersist()
    assert scores[0] == scores[1]


@pytest.mark.parametrize("evaluate,fit", [
    (tr.train_evaluate_random_forest, tr.train_random_forest),
    (tr.train_evaluate_gradient_boosting, tr.train_gradient_boosting),
    (tr.train_evaluate_mlp, tr.train_mlp)])
def test_metrics_record_describes_the_scored_test_rows(spark, sf001, evaluate, fit):
    scored = fit(spark, sf001).collect()
    (record,) = evaluate(spark, sf001, run_label="recorded").collect()
    cells = {name: sum((r.prediction, r.label) == cell for r in scored)
             for name, cell in {"tp": (1, 1), "tn": (0, 0), "fp": (1, 0), "fn": (0, 1)}.items()}
    assert {name: record[name] for name in cells} == cells
    assert sum(cells.values()) == prepare_or_reuse_dataset(spark, sf001).where("split = 'test'").count()
    pairs = [(a.raw_score > b.raw_score) + (a.raw_score == b.raw_score) / 2 for a in scored if a.label for b in scored if not b.label]
    assert record.auc_roc == pytest.approx(sum(pairs) / len(pairs))
    assert record.accuracy == pytest.approx((cells["tp"] + cells["tn"]) / len(scored))
    assert record.run_label == "recorded" and record.train_time > 0 and record.pred_time > 0
