"""Typical values and paired AUC comparisons against plain Python. All rows are made up."""

import math
import random
import statistics

import pytest

from glucoframe.operators.fills import medians, modes, value_counts
from glucoframe.operators.paired import auc_differences


def test_medians_and_modes_match_python(spark):
    rng = random.Random(1)
    columns = {"odd": [rng.gauss(0, 9) for _ in range(401)], "even": [rng.gauss(0, 1e-3) for _ in range(400)],
               "tied": [3.0, 3.0, -2.0, -2.0, 7.0], "one": [5.5], "none": []}
    rows = [[values[i] if i < len(values) else None for values in columns.values()] for i in range(401)]
    counts = value_counts(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), list(columns))
    assert {r.feature: r.median for r in medians(counts).collect()} == {c: statistics.median(v) for c, v in columns.items() if v}
    assert {r.feature: r.mode for r in modes(counts).where("feature in ('tied', 'one')").collect()} == {"tied": -2.0, "one": 5.5}


def expected(rows):
    """Every pair of runs, from all comparisons between rows of different labels."""
    runs = {run: [r for r in rows if r[0] == run] for run in sorted({r[0] for r in rows})}
    once = {run: {key: (label, score) for _, key, label, score in own if sum(o[1] == key for o in own) == 1} for run, own in runs.items()}
    for a in once:
        for b in (b for b in once if b > a):
            shared = {label: [k for k in once[a] if k in once[b] and once[a][k][0] == once[b][k][0] == label] for label in (0, 1)}
            if min(map(len, shared.values())) < 2:
                continue

            def place(run, key, label):
                own, sign = once[run][key][1], 1 if label else -1
                return statistics.mean((sign * own > sign * once[run][o][1]) + (own == once[run][o][1]) / 2 for o in shared[1 - label])
            places = {run: {label: [place(run, k, label) for k in shared[label]] for label in (0, 1)} for run in (a, b)}
            error = math.sqrt(sum(statistics.variance([x - y for x, y in zip(places[a][n], places[b][n])]) / len(shared[n]) for n in (0, 1)))
            auc = [statistics.mean(places[run][1]) for run in (a, b)]
            z = (auc[0] - auc[1]) / error if error > 1e-12 else None
            yield (a, b, len(shared[1]), len(shared[0]), *auc, error, z, None if z is None else abs(z) > 1.96)


def test_auc_differences_match_all_comparisons(spark):
    rng, rows = random.Random(2), []
    for key in range(90):
        label, base = float(key % 3 == 0), rng.gauss(key % 3 == 0, 1)
        rows += [("fine", key, label, base), ("doubled", key, label, 2 * base), ("coarse", key, label, float(round(base))),
                 ("noise", key, label, float(rng.randrange(4)))]
        if key < 5:
            rows += [("few", key, label, base), ("noise", key, label, 1.0)]  # scored twice by one run
        if key % 10 == 0:
            rows.append(("relabelled", key, 1 - label, base))
    found = auc_differences(spark.createDataFrame(rows, "run_id string, key long, label double, raw_score double"), "key")
    found = {r[:2]: tuple(r)[2:] for r in found.collect()}
    wanted = {r[:2]: r[2:] for r in expected(rows)}
    assert found.keys() == wanted.keys() and ("doubled", "fine") in found
    assert found["doubled", "fine"][4:] == (0.0, None, None)
    for pair in wanted:
        assert found[pair][:2] == wanted[pair][:2] and found[pair][-1] == wanted[pair][-1]
        assert found[pair][2:5] == pytest.approx(wanted[pair][2:5], abs=1e-9)
