"""Streams over tables stored as folders of part files, and the report on training sessions."""

from statistics import median

import pytest

from glucoframe.plans import evaluation, training
from glucoframe.streaming import jobs


@pytest.mark.parametrize("table, job", [
    ("survey_responses", jobs.stream_class_distribution), ("survey_responses", jobs.stream_dedupe_responses), ("model_scores", jobs.stream_daily_confusion)])
def test_stream_reads_folder_like_file(spark, sf001, scratch, table, job):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    from_parts = job(spark, scratch, out_dir=f"{scratch}/parts")
    from_file = job(spark, sf001, out_dir=f"{scratch}/file")
    assert from_parts.count() > 0
    assert from_parts.exceptAll(from_file).count() == from_file.exceptAll(from_parts).count() == 0


def test_training_times_match_medians(spark, sf001):
    nodes = {r["run_id"]: (r["algorithm"], r["nodes"]) for r in spark.read.parquet(f"{sf001}/experiment_runs.parquet").collect()}
    times = {}
    for r in spark.read.parquet(f"{sf001}/training_sessions.parquet").distinct().collect():
        if r["status"] == "finished" and r["run_id"] in nodes:
            algorithm, n = nodes[r["run_id"]]
            times.setdefault((algorithm, r["train_rows"]), {1: [], 2: []})[n].append(r["train_time"])
    found = training.training_time_scaling(spark, sf001).collect()
    assert {(r["algorithm"], r["train_rows"]) for r in found} == set(times)
    for r in found:
        for n, own in times[r["algorithm"], r["train_rows"]].items():
            assert r[f"sessions_{n}"] == len(own)
            if len(own) % 2:
                assert r[f"train_time_{n}"] == median(own)


def test_runs_without_shared_respondents_are_compared(spark, scratch):
    rows = [(1, "a1", 5, 1.0, 0.5, 0.7, 1.0), (2, "a2", 6, 0.0, 0.5, 0.2, 0.0)]
    scores = spark.createDataFrame(rows, "score_id long, run_id string, respondent_id long, label double, raw_score double, probability double, prediction double")
    scores.selectExpr("*", "'x' as algorithm", "timestamp'2023-03-01' as scored_at").write.parquet(f"{scratch}/model_scores.parquet")
    spark.createDataFrame([("a1", "x", 1), ("a2", "x", 2)], "run_id string, algorithm string, nodes int").write.parquet(f"{scratch}/experiment_runs.parquet")
    assert [tuple(r) for r in evaluation.node_count_consistency(spark, scratch).collect()] == [("x", 0, 0, 0.0)]
