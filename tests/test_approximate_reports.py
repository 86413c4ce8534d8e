"""Reports whose values are approximate or not fixed: their stated error bounds and laws."""

import math
import os

from pyspark.sql import functions as F

from glucoframe.plans import evaluation as ev
from glucoframe.plans import profiling as prof
from glucoframe.plans import quality as qa
from glucoframe.plans.common import valid_current


def test_quartiles_are_values_within_rank_error(spark, sf01):
    valid = valid_current(spark, sf01)
    got = {r.feature: r for r in prof.approx_feature_quantiles(spark, sf01).collect()}
    assert len(got) == 21
    for feature in ("BMI", "MentHlth", "Age", "HighBP"):
        values = sorted(r[0] for r in valid.select(feature).collect())
        n = len(values)
        for p, q in ((0.25, got[feature].q25), (0.5, got[feature].q50), (0.75, got[feature].q75)):
            assert q in values
            exact = math.ceil(p * n)
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_approx_respondents_within_five_percent(spark, sf01):
    approx = {r.site_code: r.respondents for r in qa.approx_respondents_per_site(spark, sf01).collect()}
    exact = {r.site_code: r.respondents for r in qa.responses_per_site(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n


def test_binned_auc_close_to_exact(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    exact = {r.run_id: r.auc_roc for r in ev.auc_roc_by_run(spark, tables).collect()}
    binned = {r.run_id: r.auc_roc for r in ev.auc_roc_binned_by_run(spark, tables).collect()}
    assert exact.keys() == binned.keys()
    for run, a in exact.items():
        assert abs(binned[run] - a) <= 0.002


def test_roc_curve_monotone_and_closes(spark, sf01):
    pts = ev.roc_curve_by_run(spark, sf01).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("threshold"), "tpr", "fpr")), asc=False).alias("pts")).collect()
    for r in pts:
        tprs = [p.tpr for p in r.pts]
        fprs = [p.fpr for p in r.pts]
        assert tprs == sorted(tprs) and fprs == sorted(fprs)
        assert tprs[-1] == 1.0 and fprs[-1] == 1.0


def test_auc_pr_bounds(spark, sf01):
    for r in ev.auc_pr_by_run(spark, sf01).collect():
        assert 0.0 <= r.auc_pr <= 1.0
