"""Physical plans: filters reach the scans, scans read only needed columns, no cartesian joins."""

import contextlib
import io

from glucoframe.plans import evaluation as ev
from glucoframe.plans import profiling as prof
from glucoframe.plans import quality as qa


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_outcome_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(ev.outcome_rows(spark, sf001))
    assert "EqualTo(run_id,lr_1vm)" in plan
    assert "EqualTo(prediction,1.0)" in plan and "EqualTo(label,1.0)" in plan


def test_feature_jobs_do_not_read_free_text(spark, sf001):
    for job in (prof.feature_moments, prof.class_distribution_by_year, prof.positive_rate_by_feature_value,
                qa.responses_per_site, qa.late_arrivals_by_site_month):
        plan = _plan(job(spark, sf001))
        assert "ReadSchema" in plan
        assert "interviewer_note" not in plan, job.__name__


def test_evaluation_plans_have_no_cartesian_joins(spark, sf001):
    for job in (ev.metrics_report, ev.metrics_by_region, ev.roc_curve_by_run, ev.model_disagreement,
                ev.node_count_consistency):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
