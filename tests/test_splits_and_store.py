"""Split assignment, scaling laws and reuse of the stored modelling dataset."""

import os

import pytest
from pyspark.sql import functions as F

from glucoframe.functions.columns import split_bucket
from glucoframe.plans import preparation as prep
from glucoframe.plans import profiling as prof
from glucoframe.sources import store


def test_random_split_shares_and_repeat(spark, sf01):
    a = prep.random_split(spark, sf01)
    rows = {r.respondent_id: r.split for r in a.collect()}
    valid = prof.split_assignment(spark, sf01).count()
    assert len(rows) == valid
    n = len(rows)
    for name, share in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
        assert abs(sum(1 for s in rows.values() if s == name) / n - share) <= 0.01
    again = {r.respondent_id: r.split for r in prep.random_split(spark, sf01).collect()}
    assert again == rows


def test_keyed_split_ignores_other_rows(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7919 + 10_000_000_000).alias("k"))
    full = {r.k: r.b for r in keys.select("k", split_bucket("k").alias("b")).collect()}
    part = {r.k: r.b for r in keys.where("k % 3 = 0").select("k", split_bucket("k").alias("b")).collect()}
    assert all(full[k] == b for k, b in part.items())
    assert all(0 <= b < 10_000 for b in full.values())


def _moments(df):
    n = len(df.first().features)
    aggs = []
    for i in range(n):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"), F.stddev_samp(F.col("features")[i]).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return [(row[f"m{i}"], row[f"s{i}"]) for i in range(n)]


def test_standardised_features_have_unit_moments(spark, sf01):
    for m, s in _moments(prof.standardize_features(spark, sf01)):
        assert m == pytest.approx(0.0, abs=1e-9)
        assert s == pytest.approx(1.0, abs=1e-9) or s == pytest.approx(0.0, abs=1e-12)


def test_feature_pipeline_scales_on_train_only(spark, sf01):
    df = prep.feature_pipeline(spark, sf01)
    meta = df.schema["features"].metadata["scaler"]
    assert meta["fit_on"] == "train" and len(meta["means"]) == 21
    for m, s in _moments(df.where("split = 'train'")):
        assert m == pytest.approx(0.0, abs=1e-9)
        assert s == pytest.approx(1.0, abs=1e-9)


def _files(root):
    out = {}
    for d, _, fs in os.walk(root):
        for f in fs:
            p = os.path.join(d, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_reuse_rewrites_nothing_and_rebuilds_partial(spark, sf001, scratch):
    first = prep.prepare_or_reuse_dataset(spark, sf001, out_dir=scratch)
    n = first.count()
    root = f"{scratch}/prepared"
    before = _files(root)
    second = prep.prepare_or_reuse_dataset(spark, sf001, out_dir=scratch)
    assert second.count() == n
    assert _files(root) == before

    # A stopped run leaves the marker in the building state: the next call rebuilds.
    settings = store.stored_settings(spark, root)
    store.mark_building(spark, root, settings)
    assert not store.is_complete(spark, root, settings)
    third = prep.prepare_or_reuse_dataset(spark, sf001, out_dir=scratch)
    assert third.count() == n
    assert store.is_complete(spark, root, store.stored_settings(spark, root))

    # Other settings (a new seed) are not reused either.
    other = prep.prepare_or_reuse_dataset(spark, sf001, out_dir=scratch, seed=7)
    assert store.stored_settings(spark, root)["seed"] == 7
    assert other.count() == n


def test_upsert_merges_into_stored_table(spark, odd_dir, scratch):
    from glucoframe.plans import ingestion as ing
    from oracle import rows_of_spark

    want = rows_of_spark(ing.current_responses(spark, odd_dir))
    first = ing.upsert_current_responses(spark, odd_dir, out_dir=scratch, batches=3)
    assert rows_of_spark(first) == want
    # Merging the same submissions again into the stored table changes nothing.
    again = ing.upsert_current_responses(spark, odd_dir, out_dir=scratch)
    assert rows_of_spark(again) == want
    assert store.stored_settings(spark, f"{scratch}/current_responses")["version"] == 3


def test_metrics_report_replaces_only_its_partitions(spark, sf001, scratch):
    from glucoframe.plans import evaluation as pe

    # A record of another run, stored earlier, must survive.
    other = pe.metrics_table(spark, sf001).limit(1).withColumn("run_id", F.lit("kept_run"))
    other.write.mode("overwrite").partitionBy("algorithm", "run_id").parquet(f"{scratch}/metrics_report")
    first = pe.metrics_report(spark, sf001, out_dir=scratch)
    runs = sorted(r.run_id for r in first.collect())
    assert runs == sorted(r.run_id for r in pe.metrics_table(spark, sf001).collect())
    stored = spark.read.parquet(f"{scratch}/metrics_report")
    assert sorted(r.run_id for r in stored.collect()) == sorted([*runs, "kept_run"])
    again = pe.metrics_report(spark, sf001, out_dir=scratch)
    assert sorted(r.run_id for r in again.collect()) == runs
