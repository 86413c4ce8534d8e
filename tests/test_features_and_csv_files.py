"""Feature preparation as columns and as MLlib stages, and reading CSV files."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from glucoframe.operators.features import fit_scaler, mllib_feature_pipeline
from glucoframe.sources.csv_files import read_survey_csv


def test_skip_then_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0), (float("nan"), 5.0)], "a double, b double")
    fitted = mllib_feature_pipeline(["a", "b"]).fit(df)
    got = [r.f for r in fitted.transform(df).select(vector_to_array("features").alias("f")).collect()]
    assert sorted(got) == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    valid = df.where(~F.isnan("a") & F.col("a").isNotNull())
    scaler = fit_scaler(valid, ["a", "b"])
    mine = sorted(r.f for r in valid.select(scaler.scaled_array().alias("f")).collect())
    assert mine == sorted(got)


def test_pipeline_matches_column_scaler_on_survey(spark, sf001):
    from glucoframe.plans.common import valid_current
    from glucoframe.functions.columns import FEATURES

    valid = valid_current(spark, sf001)
    scaler = fit_scaler(valid, FEATURES)
    ours = {r.respondent_id: r.f for r in valid.select("respondent_id", scaler.scaled_array().alias("f")).collect()}
    fitted = mllib_feature_pipeline(FEATURES).fit(valid)
    theirs = fitted.transform(valid).select("respondent_id", vector_to_array("features").alias("f")).collect()
    assert len(theirs) == len(ours)
    for r in theirs:
        for a, b in zip(r.f, ours[r.respondent_id]):
            assert a == pytest.approx(b, abs=1e-9)


def test_csv_inference_and_declared_schema(spark, scratch):
    # Made-up CSV file for the test.
    path = os.path.join(scratch, "small.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c\n1.0,1,1\n0.0,2,?\n")
    inferred = read_survey_csv(spark, path, schema=None, infer=True)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["double", "int", "string"]
    survey = os.path.join(scratch, "survey.csv")
    from glucoframe.functions.columns import SURVEY_COLUMNS
    with open(survey, "w") as fh:
        fh.write(",".join(SURVEY_COLUMNS) + "\n")
        fh.write(",".join(["1"] * 22) + "\n")
        fh.write(",".join(["0.0"] * 21 + [""]) + "\n")
    rows = read_survey_csv(spark, survey).collect()
    assert len(rows) == 2 and rows[1]["Income"] is None and rows[0]["BMI"] == 1.0
