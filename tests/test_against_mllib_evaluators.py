"""Our evaluation agrees with MLlib's evaluators on real model output."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from glucoframe.operators import evaluate as ev
from glucoframe.operators import models as mdl
from glucoframe.plans import training as tr


def test_metrics_match_mllib(spark, sf01):
    splits = tr.Splits(spark, sf01)
    try:
        model = tr.fitted_model(splits, "logistic_regression", tr.run_settings(spark, sf01, "logistic_regression"))
        raw = model.transform(mdl.to_vectors(splits.split("test")))
        auc_mllib = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                                  metricName="areaUnderROC", numBins=0).evaluate(raw)
        multi = {m: MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                      metricName=m).evaluate(raw)
                 for m in ("accuracy", "weightedPrecision", "weightedRecall", "f1")}
        scored = mdl.score(model, splits.split("test")).withColumn("g", F.lit(1))
        ours = ev.with_rate_metrics(ev.confusion_and_auc(scored, ["g"])).first()
    finally:
        splits.release()
    assert ours.auc_roc == pytest.approx(auc_mllib, abs=1e-12)
    assert ours.accuracy == pytest.approx(multi["accuracy"], abs=1e-12)
    assert ours.weighted_precision == pytest.approx(multi["weightedPrecision"], abs=1e-12)
    assert ours.weighted_recall == pytest.approx(multi["weightedRecall"], abs=1e-12)
    assert ours.weighted_f1 == pytest.approx(multi["f1"], abs=1e-12)
