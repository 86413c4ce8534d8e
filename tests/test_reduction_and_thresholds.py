"""Feature selection, principal components, thresholds and importance against plain versions."""

import random

import numpy as np
import pytest
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from glucoframe.functions.columns import FEATURES, KEY, feature_array, split_bucket, split_name
from glucoframe.operators import evaluate as ev
from glucoframe.operators.association import chi_square, chi_square_tail
from glucoframe.operators.models import to_vectors
from glucoframe.plans.evaluation import recalibrate_probabilities
from glucoframe.plans.preparation import feature_pipeline, prepare_or_reuse_dataset
from glucoframe.plans.reduction import add_interactions, prepare_principal_components, select_features
from glucoframe.sources import store


def test_selected_features_match_mllib(spark, sf001, scratch):
    found = select_features(spark, sf001, k=6, out_dir=scratch).collect()
    train = spark.read.parquet(f"{scratch}/prepared/checked").where("status = 'valid' and split = 'train'")
    tests = {FEATURES[r.featureIndex]: r for r in ChiSquareTest.test(
        to_vectors(train.select(feature_array(FEATURES).alias("features"), F.col("Diabetes_binary").alias("label"))), "features", "label", True).collect()}
    for r in found:
        assert (r.statistic, r.degrees) == (pytest.approx(tests[r.feature].statistic), tests[r.feature].degreesOfFreedom)
        assert r.p_value == pytest.approx(tests[r.feature].pValue, abs=1e-6)
    assert [r.rank for r in found] == list(range(1, 22)) and [r.selected for r in found] == [r.rank <= 6 for r in found]
    assert [r.statistic for r in found] == sorted((r.statistic for r in found), reverse=True)

    places = sorted(FEATURES.index(r.feature) for r in found if r.selected)
    whole = {r[KEY]: (r.split, r.label, [r.features[i] for i in places]) for r in store.read_data(spark, f"{scratch}/prepared").collect()}
    assert {r[KEY]: (r.split, r.label, r.features) for r in store.read_data(spark, f"{scratch}/selected").collect()} == whole


def test_chi_square_of_constant_columns(spark):
    # Made-up rows: a constant feature, a perfect one and a constant label.
    rows = spark.createDataFrame([(1.0, float(i % 2), i % 2, 1) for i in range(40)], "same double, other double, label int, always int")
    assert chi_square(rows, ["same", "other"], "label") == {"same": (0.0, 0, 1.0), "other": (pytest.approx(40), 1, pytest.approx(chi_square_tail(40, 1)))}
    assert chi_square(rows, ["same", "other"], "always") == chi_square(rows.limit(0), ["same", "other"], "label") == dict.fromkeys(["same", "other"], (0.0, 0, 1.0))
    assert chi_square_tail(18.307, 10) == pytest.approx(0.05, abs=1e-5) and chi_square_tail(5_000, 4_999) == pytest.approx(0.4936, abs=1e-3)


def test_components_come_from_train_rows_alone(spark, sf001, scratch):
    found = {r[KEY]: r for r in prepare_principal_components(spark, sf001, k=5, out_dir=scratch).collect()}
    rows = feature_pipeline(spark, sf001).collect()
    train = np.array([r.features for r in rows if r.split == "train"])
    values, vectors = np.linalg.eigh(np.cov(train.T))
    vectors = vectors.T[::-1][:5]
    vectors *= np.sign(vectors[range(5), np.abs(vectors).argmax(axis=1)])[:, None]
    assert len(found) == len(rows)
    for r in rows:
        assert found[r[KEY]].split == r.split and found[r[KEY]].components == pytest.approx(vectors @ r.features, abs=1e-6)
    shares = store.stored_settings(spark, f"{scratch}/principal_components")["variance_shares"]
    assert shares == pytest.approx(values[::-1][:5] / values.sum())


def test_best_thresholds_match_all_thresholds(spark):
    rng = random.Random(4)
    rows = [(g, float(rng.random() < 0.3), rng.randrange(12) / 12) for g in "abcdef" for _ in range(30)]
    rows += [("tie", 1.0, 0.2), ("tie", 0.0, 0.4), ("tie", 1.0, 0.6), ("tie", 0.0, 0.1), ("positive", 1.0, 0.3), ("positive", 1.0, 0.7), ("negative", 0.0, 0.5)]

    def quality(own, t):
        right = [[(p >= t) == (y == 1) for _, y, p in own if y == label] for label in (0, 1)]
        return round(sum(sum(r) / len(r) for r in right if r), 12)
    wanted = {}
    for group in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == group]
        wanted[group] = max((quality(own, t), t) for t in {r[2] for r in own})[1]
    found = ev.best_thresholds(spark.createDataFrame(rows, "g string, label double, probability double"), ["g"])
    assert {r.g: r.threshold for r in found.collect()} == wanted


def test_partial_correlations_match_least_squares(spark, sf001, scratch):
    found = add_interactions(spark, sf001, k=4, out_dir=scratch).collect()
    rows = {r[KEY]: r for r in feature_pipeline(spark, sf001).collect()}
    train = [r for r in rows.values() if r.split == "train"]
    x, y = np.array([r.features for r in train]), np.array([r.label for r in train])
    design = np.column_stack([np.ones(len(x)), x])

    def left(v):
        return v - design @ np.linalg.lstsq(design, v, rcond=None)[0]
    assert len({(r.feature_a, r.feature_b) for r in found}) == 210
    for r in found:
        a, b = FEATURES.index(r.feature_a), FEATURES.index(r.feature_b)
        rest = left(x[:, a] * x[:, b])
        assert a < b and (r.partial_correlation is None) == (rest.std() < 1e-5)
        if r.partial_correlation is not None:
            assert r.partial_correlation == pytest.approx(np.corrcoef(rest, left(y))[0, 1], abs=1e-6)
    sizes = [abs(r.partial_correlation) for r in found if r.partial_correlation is not None]
    assert sizes == sorted(sizes, reverse=True) and [r.selected for r in found] == [r.rank <= 4 for r in found]
    pairs = [(FEATURES.index(r.feature_a), FEATURES.index(r.feature_b)) for r in found[:4]]
    for r in store.read_data(spark, f"{scratch}/interactions").collect():
        own = rows[r[KEY]].features
        assert r.features == pytest.approx([*own, *[own[a] * own[b] for a, b in pairs]])


def test_recalibration_is_the_best_monotone_fit(spark, scratch):
    # Made-up scores of three runs, one of them without labelled validation rows.
    rng = random.Random(8)
    rows = []
    for i in range(1_500):
        run, score = ("a", "b", "unlabelled")[i % 3], float(rng.randrange(60))
        label = None if run == "unlabelled" or i % 50 == 0 else float(rng.random() < score / 80)
        rows += [(i, run, "mlp", i, label, score if i % 70 else float("inf"), score / 60, 1.0)] * (1 + (i % 40 == 0))
    schema = "score_id long, run_id string, algorithm string, respondent_id long, label double, raw_score double, probability double, prediction double"
    table = spark.createDataFrame(rows, schema).withColumn("scored_at", F.lit("2023-03-01").cast("timestamp"))
    table.write.parquet(f"{scratch}/model_scores.parquet")
    split = {r.respondent_id: r.split for r in table.select("respondent_id", split_name(split_bucket("respondent_id")).alias("split")).collect()}
    used = {r[0]: r for r in rows if r[5] < float("inf")}.values()
    found = recalibrate_probabilities(spark, scratch).collect()
    assert sorted(r.score_id for r in found) == sorted(r[0] for r in used if split[r[3]] == "test")
    for run in ("a", "b"):
        learned = [(r[5], r[4]) for r in used if r[1] == run and split[r[3]] == "validation" and r[4] is not None]
        scores = sorted({s for s, _ in learned})
        # The best monotone fit at a score: over all starts up to it, the largest of the least means up to any end behind it.
        sums = [(sum(y for s, y in learned if s == x), sum(s == x for s, _ in learned)) for x in scores]

        def mean(i, j):
            return sum(y for y, _ in sums[i:j + 1]) / sum(n for _, n in sums[i:j + 1])
        fit = [max(min(mean(i, j) for j in range(k, len(scores))) for i in range(k + 1)) for k in range(len(scores))]
        for r in found:
            if r.run_id == run:
                assert r.calibrated_probability == pytest.approx(np.interp(r.probability * 60, scores, fit))
    assert all(r.calibrated_probability is None for r in found if r.run_id == "unlabelled")
