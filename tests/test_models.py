"""Model fits and scoring: laws of each trainer, repeatability, and the logistic regression
against an exact maximum-likelihood solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucoframe.operators import evaluate as ev
from glucoframe.operators import models as mdl
from glucoframe.plans import training as tr
from glucoframe.plans.preparation import prepare_or_reuse_dataset


@pytest.fixture(scope="module")
def prepared(spark, sf01):
    return prepare_or_reuse_dataset(spark, sf01)


def newton_logistic(x, y, iters=50):
    """Exact unpenalised logistic regression by Newton's method (intercept first)."""
    xa = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(xa.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (y - p)
        hess = xa.T @ (xa * (p * (1 - p))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_regression_matches_newton(spark, sf01, prepared):
    coef = {r.term: r.coefficient for r in tr.train_logistic_regression(spark, sf01).collect()}
    rows = prepared.where("split = 'train'").select("label", "features").collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    keep = x.std(axis=0) > 0
    beta = newton_logistic(x[:, keep], y)
    got = [coef["intercept"]] + [c for c, k in zip([v for t, v in coef.items() if t != "intercept"], keep) if k]
    for g, b in zip(got, beta):
        assert g == pytest.approx(b, rel=1e-3, abs=1e-4)


def test_forest_scores_follow_votes(spark, sf01, prepared):
    scored = tr.train_random_forest(spark, sf01)
    test_rows = prepared.where("split = 'test'").count()
    rows = scored.collect()
    assert len(rows) == test_rows
    for r in rows:
        assert r.raw_score / 100 == pytest.approx(r.probability, abs=1e-9)
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    again = {r.respondent_id: r.probability for r in tr.train_random_forest(spark, sf01).collect()}
    assert all(again[r.respondent_id] == r.probability for r in rows)


def test_boosting_probability_is_logistic_of_twice_margin(spark, sf01):
    for r in tr.train_gradient_boosting(spark, sf01).limit(500).collect():
        assert r.probability == pytest.approx(1 / (1 + np.exp(-2 * r.raw_score)), abs=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_mlp_scores_are_probabilities(spark, sf01):
    scored = tr.train_mlp(spark, sf01)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | (F.col("prediction") != (F.col("probability") > 0.5).cast("double")))
    assert bad.count() == 0
    auc = ev.auc_roc(scored.withColumn("g", F.lit(1)), ["g"]).first().auc_roc
    assert auc > 0.65


def test_score_rows_keeps_rows_and_repeats(spark, sf01, prepared):
    first = {r.respondent_id: r.probability for r in tr.score_rows(spark, sf01, split="validation").collect()}
    second = {r.respondent_id: r.probability for r in tr.score_rows(spark, sf01, split="validation").collect()}
    assert len(first) == prepared.where("split = 'validation'").count()
    assert first == second


def test_compare_models_sees_same_test_rows(spark, sf01, prepared):
    rows = tr.compare_models(spark, sf01, run_label="test-run").collect()
    assert sorted(r.algorithm for r in rows) == sorted(
        ["random_forest", "logistic_regression", "gradient_boosting", "mlp"])
    n_test = prepared.where("split = 'test'").count()
    for r in rows:
        assert r.tp + r.tn + r.fp + r.fn == n_test
        assert r.recall == pytest.approx(r.accuracy)
        assert r.train_time > 0 and r.pred_time > 0
    # Re-running the same label replaces its rows instead of adding more.
    again = tr.compare_models(spark, sf01, run_label="test-run", algorithms=("logistic_regression",))
    assert again.count() == 1


def test_select_model_on_validation_chooses_one(spark, sf01):
    rows = tr.select_model_on_validation(spark, sf01).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.validation_auc, [-ord(c) for c in r.algorithm]))
    assert next(r for r in rows if r.chosen).algorithm == best.algorithm


@pytest.mark.parametrize("rows", [100, 950_000, 9_500_000, 57_000_000])
def test_more_train_rows_make_more_tasks_instead_of_larger_ones(rows):
    assert mdl.train_partitions(rows, 12) >= 12
    assert rows / mdl.train_partitions(rows, 12) <= 200_000
