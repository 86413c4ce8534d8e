"""Weekly submission windows drop rows that arrive behind the watermark."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from glucoframe.sources.tables import SURVEY_RESPONSES
from glucoframe.streaming import jobs as sj


def _sheet(rid, interviewed):
    # Made-up answer sheets for the test: only the times matter here.
    t = dt.datetime.fromisoformat(interviewed).replace(tzinfo=dt.timezone.utc)
    row = {f.name: None for f in SURVEY_RESPONSES.fields}
    row.update(respondent_id=rid, revision=1, survey_year=t.year, interviewed_at=t, received_at=t)
    return row


def _write(path, rows, mtime):
    schema = pa.schema([pa.field(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                          "timestamp": pa.timestamp("us", tz="UTC"), "double": pa.float64()}
                                 [f.dataType.simpleString()]) for f in SURVEY_RESPONSES.fields])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    os.utime(path, (mtime, mtime))


def test_rows_behind_the_watermark_are_dropped(spark, scratch):
    src = os.path.join(scratch, "source")
    os.makedirs(src)
    _write(os.path.join(src, "survey_responses-000.parquet"),
           [_sheet(1, "2020-06-01T10:00:00"), _sheet(2, "2020-06-02T10:00:00")], 1_700_000_000)
    # The clock then moves on a year. Spark drops a row when it is older than the watermark of
    # the previous micro-batch, so the late May 2020 sheet comes two batches after the jump.
    _write(os.path.join(src, "survey_responses-001.parquet"),
           [_sheet(3, "2021-06-01T10:00:00")], 1_700_000_010)
    _write(os.path.join(src, "survey_responses-002.parquet"),
           [_sheet(6, "2021-06-05T10:00:00")], 1_700_000_020)
    _write(os.path.join(src, "survey_responses-003.parquet"),
           [_sheet(4, "2020-05-20T10:00:00"), _sheet(5, "2021-05-22T10:00:00")], 1_700_000_030)
    out = os.path.join(scratch, "out")
    windows = sj.stream_late_submission_windows(spark, src, out_dir=out, max_files_per_trigger=1)
    total = sum(r.submissions for r in windows.collect())
    assert total == 5  # the May 2020 sheet arrived behind the 30-day watermark
    starts = {r.window_start.date() for r in windows.collect()}
    assert all(s.year in (2020, 2021) for s in starts)
