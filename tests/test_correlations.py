"""Correlations of all pairs of columns."""

import os
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from glucoframe.operators.profile import merged_moments, pair_moments, pairwise_correlation


def test_pairs_are_summed_up_by_task_and_not_as_one_aggregate_each(spark):
    names = [f"x{i}" for i in range(12)]
    # One column is constant, and one is far from zero.
    values = np.random.RandomState(3).normal(size=(500, 12)).cumsum(axis=1)
    values[:, 4], values[:, 7] = 7.1, values[:, 7] + 1e7
    rows = spark.createDataFrame(values.tolist(), names).repartition(5)
    found = pairwise_correlation(rows, names)
    assert "corr(" not in found._jdf.queryExecution().toString()
    found = found.collect()
    assert [(r.feature_a, r.feature_b) for r in found] == list(combinations(names, 2))
    for r in found:
        a, b = (values[:, names.index(x)] for x in (r.feature_a, r.feature_b))
        assert r.correlation == (None if "x4" in r[:2] else pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9))


def test_correlation_uses_the_rows_that_have_both_values(spark):
    rows = spark.createDataFrame([(1.0, 2.0, None), (2.0, 1.0, 3.0), (4.0, None, 5.5), (8.0, 0.5, 1.0), (None, 4.0, 2.0)], "a double, b double, c double")
    for r in pairwise_correlation(rows.repartition(3), ["a", "b", "c"]).collect():
        assert r.correlation == pytest.approx(rows.agg(F.corr(r.feature_a, r.feature_b)).first()[0])
    assert [r.correlation for r in pairwise_correlation(rows.limit(0), ["a", "b"]).collect()] == [None]


def test_executors_need_no_copy_of_the_package(scratch):
    load = "import pickle, sys; [f.__name__ for f in pickle.load(sys.stdin.buffer)]"
    elsewhere = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps((merged_moments, pair_moments)), cwd=scratch, env=elsewhere, check=True)
