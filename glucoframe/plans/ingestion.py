"""Ingestion of raw CSV exports and merging of survey submissions into current rows."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoframe.functions.columns import SURVEY_COLUMNS
from glucoframe.operators.current import latest_revision
from glucoframe.sources import csv_lines as cl
from glucoframe.sources import store
from glucoframe.sources.tables import job_root, read_stored, read_table, table_path


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.classify_lines(read_table(spark, tables_dir, "survey_csv_lines"))


def csv_quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw data lines that cannot be parsed, with reason field_count or bad_value."""
    return cl.quarantined_lines(_classified(spark, tables_dir))


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: well-formed, malformed, blank and repeated-header lines, and whether the
    header is in canonical order."""
    k = F.col("kind")
    return _classified(spark, tables_dir).groupBy("file_name").agg(
        F.count_if(k == cl.DATA).cast("long").alias("data_lines"),
        F.count_if(k.isin(cl.FIELD_COUNT, cl.BAD_VALUE)).cast("long").alias("malformed"),
        F.count_if(k == cl.BLANK).cast("long").alias("blank"),
        F.count_if(k == cl.REPEATED_HEADER).cast("long").alias("repeated_headers"),
        F.coalesce(F.max("canonical_order"), F.lit(False)).alias("canonical_order"))


def infer_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each canonical column as header-and-inference CSV reading would infer it.

    Over lines with exactly 22 fields (blank and header lines skipped): int when every non-empty
    field is a signed integer within 32 bits, double when every one is a finite number, else
    string. Lines are exploded into (column, field) pairs and aggregated per column.
    """
    lines = _classified(spark, tables_dir).where(F.col("kind").isin(cl.DATA, cl.BAD_VALUE))
    f = F.col("field")
    present = f != ""
    agg = cl.field_facts(lines).groupBy("column_name").agg(
        F.count_if(present).cast("long").alias("values"),
        F.count_if(~present).cast("long").alias("missing"),
        F.bool_and(~present | (f.rlike(cl.INTEGER_RE) & f.try_cast("int").isNotNull())).alias("all_int"),
        F.bool_and(~present | cl.is_number(f)).alias("all_num"))
    inferred = (F.when(F.col("values") == 0, "string").when(F.col("all_int"), "int")
                .when(F.col("all_num"), "double").otherwise("string"))
    # Columns that appear on no line still get a row (typed string, no values).
    names = spark.createDataFrame([(c,) for c in SURVEY_COLUMNS], "column_name string")
    out = names.join(agg, "column_name", "left")
    return out.select("column_name", F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
                      F.coalesce("values", F.lit(0)).cast("long").alias("values"),
                      F.coalesce("missing", F.lit(0)).cast("long").alias("missing"))


def parse_survey_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed export lines as typed rows: file_name, line_no and the 22 columns as double."""
    return cl.typed_rows(_classified(spark, tables_dir))


def ingest_survey_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the exports, append the typed rows to the survey table and quarantine the malformed lines.

    A run stores only lines that earlier runs haven't stored. Its rows form a batch named by a
    snapshot of the source files, and a rerun of the same batch replaces itself; so every line is stored
    once, whatever stops a run and however many files arrive later. Returns all stored rows.
    """
    root = job_root(spark, tables_dir, out_dir)
    batch = store.digest({"snapshot": store.source_snapshot(spark, table_path(tables_dir, "survey_csv_lines"))})[:16]
    paths = {kind: f"{root}/{name}" for kind, name in (("data", "survey_from_csv"), ("malformed", "survey_csv_quarantine"))}
    line, batch_of = ["file_name", "line_no"], T.StructField("ingest_batch", T.StringType())
    keys = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()), batch_of])
    known = reduce(DataFrame.unionAll, [read_stored(spark, path, keys) for path in paths.values()])
    new = _classified(spark, tables_dir).where(F.col("kind").isin(cl.DATA, cl.FIELD_COUNT, cl.BAD_VALUE)).join(
        known.where(F.col("ingest_batch") != batch).select(*line), line, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    for kind, rows in (("data", cl.typed_rows(new)), ("malformed", cl.quarantined_lines(new))):
        (rows.withColumn("ingest_batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_batch").parquet(paths[kind]))
    new.unpersist()
    columns = T.StructType([*keys.fields[:2], *[T.StructField(c, T.DoubleType()) for c in SURVEY_COLUMNS], batch_of])
    return read_stored(spark, paths["data"], columns).select(*line, *SURVEY_COLUMNS)


def current_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per respondent (highest revision), every column unchanged."""
    return latest_revision(read_table(spark, tables_dir, "survey_responses"))


def merge_current(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of submissions into a current-row table keyed by respondent.

    The union of both keeps, per respondent, the row with the highest revision; identical
    copies collapse. The result does not depend on batch order or grouping, and merging a batch
    again changes nothing, so replays are harmless.
    """
    combined = batch if existing is None else existing.unionByName(batch)
    return latest_revision(combined)


def upsert_current_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             batches: int = 1) -> DataFrame:
    """Merge the survey submissions into the stored current-row table, keyed by respondent_id.

    The table is kept as numbered snapshots with a pointer (a completion marker naming the
    latest). A run merges the submissions -- in ``batches`` slices of arrival time when asked --
    into the latest snapshot and writes the next one, then moves the pointer; a stopped run
    leaves the pointer on the last complete snapshot. Merging keeps the highest revision per
    respondent, so re-merging the same submissions changes nothing and order does not matter.
    Older snapshots stay readable for audits until a retention policy removes them.
    """
    root = f"{job_root(spark, tables_dir, out_dir)}/current_responses"
    pointer = store.stored_settings(spark, root)
    version = int(pointer["version"]) if pointer else -1
    current = spark.read.parquet(f"{root}/v{version}") if version >= 0 else None
    subs = read_table(spark, tables_dir, "survey_responses")
    slices = [subs] if batches <= 1 else [
        subs.where(F.abs(F.xxhash64(F.unix_micros("received_at"))) % batches == b) for b in range(batches)]
    for piece in slices:
        version += 1
        merged = merge_current(current, piece)
        merged.write.mode("overwrite").parquet(f"{root}/v{version}")
        store.mark_complete(spark, root, {"version": version})
        current = spark.read.parquet(f"{root}/v{version}")
    return current


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

_CANON = ",".join(c.lower() for c in SURVEY_COLUMNS)
_NORM = "trim(regexp_replace(regexp_replace(lower({x}), '^' || chr(65279), ''), ' *, *', ',', 'g'))"

_CLASSIFIED = f"""l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM survey_csv_lines),
h AS (SELECT file_name, min(line_no) AS header_no, arg_min({_NORM.format(x='t')}, line_no) AS header_norm
      FROM l WHERE NOT regexp_matches(t, '^\\s*$') GROUP BY file_name),
c AS (SELECT l.*, h.header_no, h.header_norm, string_split(l.t, ',') AS fields,
        string_split(h.header_norm, ',') AS names,
        CASE WHEN regexp_matches(l.t, '^\\s*$') THEN 'blank'
             WHEN l.line_no = h.header_no THEN 'header'
             WHEN {_NORM.format(x='l.t')} = h.header_norm THEN 'repeated_header'
             WHEN len(string_split(l.t, ',')) <> 22 THEN 'field_count'
             WHEN len(list_filter(string_split(l.t, ','), lambda f: NOT (f IN ('', 'NA', '?', 'nan')
                  OR (regexp_matches(f, '{cl.DECIMAL_RE}') AND TRY_CAST(f AS DOUBLE) IS NOT NULL
                      AND isfinite(TRY_CAST(f AS DOUBLE)))))) > 0 THEN 'bad_value'
             ELSE 'data' END AS kind
      FROM l LEFT JOIN h USING (file_name))"""

CSV_QUARANTINE_LINES_SQL = f"""WITH {_CLASSIFIED}
SELECT file_name, line_no, kind AS reason, line FROM c WHERE kind IN ('field_count', 'bad_value')"""

CSV_FILE_SUMMARY_SQL = f"""WITH {_CLASSIFIED}
SELECT file_name, count(*) FILTER (WHERE kind = 'data')::BIGINT AS data_lines,
       count(*) FILTER (WHERE kind IN ('field_count', 'bad_value'))::BIGINT AS malformed,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank,
       count(*) FILTER (WHERE kind = 'repeated_header')::BIGINT AS repeated_headers,
       coalesce(bool_or(header_norm = '{_CANON}'), false) AS canonical_order
FROM c GROUP BY file_name"""


def _typed_sql() -> str:
    cols = ", ".join(
        f"CASE WHEN fields[list_position(names, '{c.lower()}')] IN ('', 'NA', '?', 'nan') THEN NULL "
        f"ELSE TRY_CAST(fields[list_position(names, '{c.lower()}')] AS DOUBLE) END AS {c}"
        for c in SURVEY_COLUMNS)
    return f"WITH {_CLASSIFIED} SELECT file_name, line_no, {cols} FROM c WHERE kind = 'data'"


INGEST_SURVEY_CSV_SQL = _typed_sql()


def _infer_sql() -> str:
    parts = []
    for c in SURVEY_COLUMNS:
        f = f"fields[list_position(names, '{c.lower()}')]"
        parts.append(f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> '')::BIGINT AS vals,
  count(*) FILTER (WHERE {f} = '')::BIGINT AS missing,
  coalesce(bool_and({f} IS NULL OR {f} = '' OR (regexp_matches({f}, '{cl.INTEGER_RE}') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)), true) AS all_int,
  coalesce(bool_and({f} IS NULL OR {f} = '' OR (regexp_matches({f}, '{cl.DECIMAL_RE}') AND isfinite(TRY_CAST({f} AS DOUBLE)))), true) AS all_num
FROM c WHERE kind IN ('data', 'bad_value')""")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH {_CLASSIFIED}, s AS ({body})
SELECT column_name, CASE WHEN vals = 0 THEN 'string' WHEN all_int THEN 'int' WHEN all_num THEN 'double' ELSE 'string' END
       AS inferred_type, vals AS "values", missing FROM s"""


INFER_CSV_SCHEMA_SQL = _infer_sql()

UPSERT_CURRENT_RESPONSES_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id
    ORDER BY revision DESC) AS rn FROM survey_responses) WHERE rn = 1"""
