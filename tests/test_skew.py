"""Hot keys: results stay exact, and hot keys are pre-aggregated before any shuffle."""

import contextlib
import io
import random

import pytest

from glucoframe.operators import evaluate as ev
from glucoframe.operators.current import latest_revision


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hot_respondent_keeps_highest_revision(spark):
    rows = [(1, 1, "a")] * 20000 + [(1, 3, "c")] * 5000 + [(1, 2, "b")] * 5000
    rows += [(k, r, f"x{k}{r}") for k in range(2, 500) for r in (1, 2)]
    df = spark.createDataFrame(rows, "respondent_id long, revision int, note string").repartition(16)
    cur = latest_revision(df)
    got = {r.respondent_id: (r.revision, r.note) for r in cur.collect()}
    assert got[1] == (3, "c")
    assert len(got) == 499 and got[7] == (2, "x72")
    plan = _plan(cur)
    assert "partial_max_by" in plan


def brute_auc(pairs):
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    import bisect
    total = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_auc_with_a_hot_run_tied_scores_and_copies(spark):
    rnd = random.Random(3)
    rows, sid = [], 0
    for run, n in (("hot", 30000), ("a", 3000), ("b", 3000)):
        for _ in range(n):
            y = float(rnd.random() < 0.3)
            s = 0.5 if (run == "hot" and rnd.random() < 0.6) else round(rnd.gauss(y, 1.0), 2)
            rows.append((sid, run, y, s, float(s > 0.5)))
            sid += 1
    copies = [rows[0]] * 10000  # one score id re-sent many times
    df = spark.createDataFrame(rows + copies, "score_id long, run_id string, label double, raw_score double, prediction double")
    scored = ev.distinct_scored(df)
    got = {r.run_id: r for r in ev.confusion_and_auc(scored, ["run_id"]).collect()}
    for run in ("hot", "a", "b"):
        pairs = [(r[3], r[2]) for r in rows if r[1] == run]
        assert got[run].auc_roc == pytest.approx(brute_auc(pairs), abs=1e-12)
        assert got[run].tp + got[run].tn + got[run].fp + got[run].fn == len(pairs)
    assert "partial_first" in _plan(scored) or "partial_" in _plan(scored)
