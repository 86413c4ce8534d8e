"""The command-line runner finds every job and runs one."""

from glucoframe.__main__ import jobs, main


def test_runner_lists_jobs():
    found = jobs()
    for name in ("compare_models", "metrics_by_region", "stream_upsert_responses", "codebook_violations",
                 "prepare_or_reuse_dataset", "infer_csv_schema"):
        assert name in found
    assert "scored_rows" in found and "merge_current" not in found


def test_runner_writes_a_result(spark, sf001, scratch):
    main(["class_distribution", sf001, "--out", f"{scratch}/class_distribution"])
    rows = spark.read.parquet(f"{scratch}/class_distribution").collect()
    assert sum(r.row_count for r in rows) == spark.read.parquet(f"{sf001}/survey_responses.parquet").count()
