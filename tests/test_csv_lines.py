"""Raw CSV export lines: headers, blank and repeated lines, malformed fields and typing."""

from pyspark.sql import functions as F

from glucoframe.functions.columns import SURVEY_COLUMNS
from glucoframe.sources import csv_lines as cl

CANON = ",".join(SURVEY_COLUMNS)
GOOD = ",".join(["1.0"] + ["0"] * 20 + ["7"])


def _lines(spark, files):
    rows, lid = [], 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            rows.append((lid, name, no, text))
            lid += 1
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_classify_and_type(spark):
    # Made-up export files for the test.
    reordered = ",".join(["  income ", *[c.upper() for c in SURVEY_COLUMNS[:-1]]])
    files = {
        "a.csv": ["﻿" + CANON, GOOD + "\r", "", "   ", CANON, GOOD, "1,2,3",
                  ",".join(["NA"] + ["?"] + ["nan"] + [""] + ["1"] * 18),
                  ",".join(["yes"] + ["0"] * 21), ",".join(['"2.0"'] + ["0"] * 21),
                  ",".join(["1e400"] + ["0"] * 21), GOOD + ","],
        "b.csv": ["", reordered, ",".join(["8"] + ["1"] + ["0"] * 20)],
    }
    classified = cl.classify_lines(_lines(spark, files))
    kinds = {(r.file_name, r.line_no): r.kind for r in classified.collect()}
    assert kinds[("a.csv", 1)] == cl.HEADER
    assert kinds[("a.csv", 2)] == cl.DATA
    assert kinds[("a.csv", 3)] == cl.BLANK and kinds[("a.csv", 4)] == cl.BLANK
    assert kinds[("a.csv", 5)] == cl.REPEATED_HEADER
    assert kinds[("a.csv", 7)] == cl.FIELD_COUNT
    assert kinds[("a.csv", 8)] == cl.DATA
    assert kinds[("a.csv", 9)] == cl.BAD_VALUE
    assert kinds[("a.csv", 10)] == cl.BAD_VALUE
    assert kinds[("a.csv", 11)] == cl.BAD_VALUE
    assert kinds[("a.csv", 12)] == cl.FIELD_COUNT
    assert kinds[("b.csv", 1)] == cl.BLANK and kinds[("b.csv", 2)] == cl.HEADER

    typed = {(r.file_name, r.line_no): r for r in cl.typed_rows(classified).collect()}
    assert set(typed) == {("a.csv", 2), ("a.csv", 6), ("a.csv", 8), ("b.csv", 3)}
    row = typed[("a.csv", 8)]
    assert row.Diabetes_binary is None and row.HighBP is None and row.HighChol is None and row.CholCheck is None
    assert row.Income == 1.0
    moved = typed[("b.csv", 3)]
    assert moved.Income == 8.0 and moved.Diabetes_binary == 1.0 and moved.Education == 0.0

    headers = {r.file_name: r.canonical_order for r in cl.file_headers(_lines(spark, files)).collect()}
    assert headers == {"a.csv": True, "b.csv": False}
    assert cl.quarantined_lines(classified).where(F.col("reason") == "bad_value").count() == 3
