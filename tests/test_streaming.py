"""Streaming jobs: drained results equal the batch results, across micro-batches and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from glucoframe.plans import ingestion as ing
from glucoframe.streaming import jobs as sj
from oracle import rows_of_spark


def _write_parts(src_dir, out_dir, name, parts, order=None):
    """Cut a table into ``parts`` files, in stored order or sorted by ``order``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        paths.append((p, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return paths


def _stage(paths, upto):
    """Write the first ``upto`` parts, each with a later modification time than the one before:
    a file stream takes new files in modification-time order."""
    base = 1_700_000_000
    for i, (p, t) in enumerate(paths[:upto]):
        if not os.path.exists(p):
            pq.write_table(t, p)
            os.utime(p, (base + i * 10, base + i * 10))


@pytest.fixture()
def source(scratch, odd_dir):
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    return src


def test_upsert_stream_survives_restart(spark, odd_dir, source, scratch):
    # Copies and corrections of a respondent land in different micro-batches.
    paths = _write_parts(odd_dir, source, "survey_responses", 5, [("received_at", "ascending")])
    _stage(paths, 2)
    out = os.path.join(scratch, "out")
    sj.stream_upsert_responses(spark, source, out_dir=out, max_files_per_trigger=1)
    _stage(paths, 5)
    got = sj.stream_upsert_responses(spark, source, out_dir=out, max_files_per_trigger=1)
    want = ing.current_responses(spark, odd_dir)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    # A further restart with no new input changes nothing.
    again = sj.stream_upsert_responses(spark, source, out_dir=out, max_files_per_trigger=1)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_dedupe_and_counts_across_batches(spark, odd_dir, source, scratch):
    paths = _write_parts(odd_dir, source, "survey_responses", 4, [("respondent_id", "ascending")])
    _stage(paths, 4)
    out = os.path.join(scratch, "out")
    dedup = sj.stream_dedupe_responses(spark, source, out_dir=out, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(odd_dir, "survey_responses.parquet"))
    assert dedup.count() == raw.dropDuplicates(["respondent_id", "revision"]).count()
    counts = sj.stream_class_distribution(spark, source, out_dir=out, max_files_per_trigger=1)
    assert sum(r.row_count for r in counts.collect()) == raw.count()


def test_csv_stream_with_files_spanning_batches(spark, odd_dir, source, scratch):
    paths = _write_parts(odd_dir, source, "survey_csv_lines", 6, [("line_id", "ascending")])
    _stage(paths, 3)
    out = os.path.join(scratch, "out")
    sj.stream_ingest_csv_lines(spark, source, out_dir=out, max_files_per_trigger=1)
    _stage(paths, 6)
    got = sj.stream_ingest_csv_lines(spark, source, out_dir=out, max_files_per_trigger=1)
    want = ing.parse_survey_csv(spark, odd_dir)
    assert rows_of_spark(got) == rows_of_spark(want)
    quarantine = sj.stream_csv_quarantine(spark, source, out_dir=out)
    assert rows_of_spark(quarantine) == rows_of_spark(ing.csv_quarantine_lines(spark, odd_dir))


def test_csv_stream_in_stored_order_with_late_headers(spark, odd_dir, source, scratch):
    # In stored order some files' lines come before their header line: those lines are
    # classified again once the header arrives.
    paths = _write_parts(odd_dir, source, "survey_csv_lines", 8)
    _stage(paths, 8)
    out = os.path.join(scratch, "out")
    got = sj.stream_ingest_csv_lines(spark, source, out_dir=out, max_files_per_trigger=1)
    assert rows_of_spark(got) == rows_of_spark(ing.parse_survey_csv(spark, odd_dir))
    quarantine = sj.stream_csv_quarantine(spark, source, out_dir=out)
    assert rows_of_spark(quarantine) == rows_of_spark(ing.csv_quarantine_lines(spark, odd_dir))


def test_daily_confusion_dedupes_across_batches(spark, odd_dir, source, scratch):
    from glucoframe.plans import evaluation as pe

    # Re-sent score rows land in different micro-batches.
    paths = _write_parts(odd_dir, source, "model_scores", 4, [("scored_at", "ascending")])
    _stage(paths, 2)
    out = os.path.join(scratch, "out")
    sj.stream_daily_confusion(spark, source, out_dir=out, max_files_per_trigger=1)
    _stage(paths, 4)
    got = sj.stream_daily_confusion(spark, source, out_dir=out, max_files_per_trigger=1)
    totals = {}
    for r in got.collect():
        t = totals.setdefault(r.run_id, [0, 0, 0, 0])
        for i, v in enumerate((r.tp, r.tn, r.fp, r.fn)):
            t[i] += v
    want = {r.run_id: [r.tp, r.tn, r.fp, r.fn] for r in pe.confusion_matrix(spark, odd_dir).collect()}
    assert totals == want


def test_stream_scores_each_valid_current_respondent(spark, sf001, scratch):
    from glucoframe.plans.common import valid_current

    got = sj.stream_score_responses(spark, sf001, out_dir=scratch)
    rows = got.collect()
    valid = {r.respondent_id: r.revision for r in valid_current(spark, sf001).collect()}
    assert {r.respondent_id: r.revision for r in rows} == valid
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
