"""Evaluation operators against hand-worked cases and brute-force computation."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from glucoframe.operators import evaluate as ev
from glucoframe.operators.prefix import ordered_pairs, prefix_sums

# Small hand-checked case: (label, prediction, score), with tied scores.
TIES = [(1, 1, .9), (1, 1, .7), (0, 1, .7), (1, 0, .4), (0, 0, .4), (1, 0, .3),
        (0, 0, .2), (0, 0, .2), (0, 0, .1), (0, 0, .05)]


def _frame(spark, rows, run="r"):
    return spark.createDataFrame(
        [(run, float(y), float(p), float(s)) for y, p, s in rows],
        "run_id string, label double, prediction double, raw_score double")


def brute_auc(rows):
    pos = [s for y, _, s in rows if y == 1]
    neg = [s for y, _, s in rows if y == 0]
    if not pos:
        return 0.0
    if not neg:
        return 1.0
    tot = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return tot / (len(pos) * len(neg))


def test_metrics_with_ties(spark):
    df = _frame(spark, TIES)
    conf = ev.with_rate_metrics(ev.confusion_counts(df, ["run_id"])).first()
    assert (conf.tp, conf.tn, conf.fp, conf.fn) == (2, 5, 1, 2)
    assert conf.accuracy == pytest.approx(0.7)
    assert conf.weighted_recall == pytest.approx(0.7)
    assert conf.weighted_precision == pytest.approx(0.695238, abs=1e-6)
    assert conf.weighted_f1 == pytest.approx(0.690110, abs=1e-6)
    auc = ev.auc_roc(df, ["run_id"]).first().auc_roc
    assert auc == pytest.approx(0.833333, abs=1e-6)
    assert auc == pytest.approx(brute_auc(TIES))


def test_no_positive_predictions(spark):
    df = _frame(spark, [(0, 0, .1), (0, 0, .2), (0, 0, .3), (1, 0, .4)])
    r = ev.with_rate_metrics(ev.confusion_counts(df, ["run_id"])).first()
    assert r.accuracy == pytest.approx(0.75)
    assert r.weighted_precision == pytest.approx(0.5625)
    assert r.weighted_f1 == pytest.approx(0.642857, abs=1e-6)
    assert r.sensitivity == 0.0


def test_one_class_auc(spark):
    neg = _frame(spark, [t for t in TIES if t[0] == 0])
    pos = _frame(spark, [t for t in TIES if t[0] == 1])
    assert ev.auc_roc(neg, ["run_id"]).first().auc_roc == 0.0
    assert ev.auc_roc(pos, ["run_id"]).first().auc_roc == 1.0


def test_prefix_sums_match_brute_force(spark):
    rnd = random.Random(7)
    # Values span signs, zero, infinities, powers of two and near neighbours.
    pool = [0.0, -0.0, 1.0, 2.0, 4.0, 0.5, -1.0, -2.0, 3.0, 1e-300, -1e-300, 1e300,
            float("inf"), float("-inf"), 1.0000001, 0.9999999, 2.0 - 1e-15, 5e-324]
    rows = []
    for g in ["a", "b", None]:
        vals = set(rnd.sample(pool, 12)) | {rnd.uniform(-10, 10) for _ in range(40)}
        vals = {0.0 if v == 0 else v for v in vals}
        for v in vals:
            rows.append((g, v, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "g string, x double, w long")
    got = {(r.g, r.x): r.w_below for r in prefix_sums(df, ["g"], "x", ["w"]).collect()}
    for g, x, _ in rows:
        want = sum(w for g2, x2, w in rows if g2 == g and x2 < x)
        assert got[(g, x)] == want


def test_ordered_pairs_match_brute_force(spark):
    rnd = random.Random(8)
    pool = [0.0, 1.0, 2.0, 0.5, -1.0, -2.0, 1e-300, -1e300, float("inf"), float("-inf"), 1.0 + 1e-15, 1.0000001, 2.0 - 1e-15]
    rows = [(g, x, rnd.randint(0, 5), rnd.randint(0, 5)) for g in ("a", None) for x in pool + [rnd.uniform(-4, 4) for _ in range(40)]]
    df = spark.createDataFrame([*rows, ("none usable", None, 0, 0)], "g string, x double, p long, n long")
    got = {r.g: (r.pairs, r.upper, r.lower) for r in ordered_pairs(df, ["g"], "x", "p", "n").collect()}
    assert got.pop("none usable") == (0, 0, 0)
    assert got == {g: (sum(p * n * ((x > y) + (x == y) / 2) for h, x, p, _ in rows if h == g for k, y, _, n in rows if k == g),
                       *(sum(r[i] for r in rows if r[0] == g) for i in (2, 3))) for g in ("a", None)}


def test_auc_matches_brute_force_random(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), 0, round(rnd.gauss(0, 1), 1)) for _ in range(400)]
    df = _frame(spark, rows)
    assert ev.auc_roc(df, ["run_id"]).first().auc_roc == pytest.approx(brute_auc(rows), abs=1e-12)
    binned = ev.auc_roc_binned(df, ["run_id"], num_bins=1000).first().auc_roc
    assert binned == pytest.approx(brute_auc(rows), abs=1e-12)


def test_binned_auc_keeps_heavy_neighbours_apart(spark):
    # Made-up scores: most rows lie on a few neighbouring scores among thousands of rare ones.
    rnd = random.Random(5)
    rows = [(int(rnd.random() < 0.2 + 0.1 * k), 0, 0.5 + k / 1e6) for k in range(6) for _ in range(3_000)]
    rows += [(rnd.randint(0, 1), 0, rnd.random()) for _ in range(4_000)]
    df = _frame(spark, rows)
    exact = ev.auc_roc(df, ["run_id"]).first().auc_roc
    for bins in (50, 1000):
        assert ev.auc_roc_binned(df, ["run_id"], num_bins=bins).first().auc_roc == pytest.approx(exact, abs=2 / bins)


def test_pr_area_equals_that_of_mllib(spark):
    rnd = random.Random(6)
    df = _frame(spark, [(int(rnd.random() < 0.3), 0, round(rnd.random(), 2)) for _ in range(900)])
    mllib = BinaryClassificationEvaluator(rawPredictionCol="raw_score", metricName="areaUnderPR", numBins=0).evaluate(df)
    assert ev.auc_pr(df, ["run_id"]).first().auc_pr == pytest.approx(mllib)


def test_roc_curve_monotone_and_auc_pr(spark):
    df = _frame(spark, TIES)
    pts = sorted(ev.roc_curve(df, ["run_id"]).collect(), key=lambda r: -r.threshold)
    tprs = [p.tpr for p in pts]
    fprs = [p.fpr for p in pts]
    assert tprs == sorted(tprs) and fprs == sorted(fprs)
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0
    # Trapezoid over the curve (starting at the origin) equals the exact AUC.
    area, px, py = 0.0, 0.0, 0.0
    for p in pts:
        area += (p.fpr - px) * (p.tpr + py) / 2
        px, py = p.fpr, p.tpr
    assert area == pytest.approx(0.833333, abs=1e-6)
    pr = ev.auc_pr(df, ["run_id"]).first().auc_pr
    assert 0.0 < pr <= 1.0


def test_threshold_sweep_and_calibration(spark):
    rows = [(1, 0, .05), (0, 0, .05), (1, 0, .5), (0, 0, .95), (1, 0, 1.0), (0, 0, .0)]
    df = spark.createDataFrame([("r", float(y), float(s)) for y, _, s in rows],
                               "run_id string, label double, probability double")
    sweep = {round(r.threshold, 2): r for r in ev.threshold_sweep(df, ["run_id"]).collect()}
    assert len(sweep) == 19
    for t, r in sweep.items():
        called = [(y, s >= t) for y, _, s in rows]
        assert r.tp == sum(1 for y, c in called if c and y == 1)
        assert r.fp == sum(1 for y, c in called if c and y == 0)
    cal = {r.bin: r for r in ev.calibration_bins(df, ["run_id"]).collect()}
    assert cal[9].row_count == 2 and cal[0].row_count == 3
