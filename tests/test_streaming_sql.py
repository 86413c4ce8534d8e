"""Drained streaming jobs equal the SQL statement of their result, on sf0.01 and the odd tables."""

import os

import pytest

from glucoframe.plans import ingestion as ing
from glucoframe.streaming import jobs as sj
from oracle import assert_matches

CASES = [
    (sj.stream_class_distribution, sj.STREAM_CLASS_DISTRIBUTION_SQL),
    (sj.stream_dedupe_responses, sj.STREAM_DEDUPE_RESPONSES_SQL),
    (sj.stream_upsert_responses, sj.STREAM_UPSERT_RESPONSES_SQL),
    (sj.stream_daily_confusion, sj.STREAM_DAILY_CONFUSION_SQL),
    (sj.stream_ingest_csv_lines, ing.INGEST_SURVEY_CSV_SQL),
    (sj.stream_csv_quarantine, ing.CSV_QUARANTINE_LINES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_root, scratch, dataset, job, sql):
    tables = os.path.join(data_root, dataset)
    assert_matches(job(spark, tables, out_dir=scratch), tables, sql)
