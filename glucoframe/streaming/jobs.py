"""Streaming jobs over the survey and score tables.

Every job reads its table as a stream, keeps its progress and state in a checkpoint under the
job folder, and writes through an idempotent sink, so it can be stopped and restarted at any
point without losing or repeating input. Calling a job runs it until the input available now is
drained and returns the resulting table.

State grows with the number of distinct keys (respondents, score ids) kept for dedupe; on large
inputs, run these jobs with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoframe.functions.columns import utc_date
from glucoframe.functions.columns import KEY, LABEL, SURVEY_COLUMNS
from glucoframe.operators import evaluate as ev
from glucoframe.operators import models as mdl
from glucoframe.operators.current import latest_revision, valid_condition
from glucoframe.plans.preparation import stored_scaler
from glucoframe.plans.training import Splits, fitted_model, run_settings
from glucoframe.sources import csv_lines as cl
from glucoframe.sources.tables import SCHEMAS, job_root
from glucoframe.streaming.common import drain, latest_rows, read_epochs, table_stream, write_epoch

D = T.DoubleType()


def _root(spark, tables_dir, out_dir, name) -> str:
    return f"{job_root(spark, tables_dir, out_dir)}/streams/{name}"


# --- running class counts ------------------------------------------------------------------


def stream_class_distribution(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of survey rows per label value (NULL and NaN are groups), every row counted."""
    root = _root(spark, tables_dir, out_dir, "class_distribution")
    counts = (table_stream(spark, tables_dir, "survey_responses", max_files_per_trigger=max_files_per_trigger)
              .groupBy(F.col(LABEL).alias("label")).agg(F.count("*").cast("long").alias("row_count")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # Complete mode hands over the whole (small) result; keep each epoch's snapshot.
        write_epoch(batch, f"{root}/snapshots", epoch_id)

    drain(counts, f"{root}/checkpoint", "complete", publish)
    snaps = read_epochs(spark, f"{root}/snapshots", counts.schema)
    last = snaps.agg(F.max("epoch").alias("e")).first()["e"]
    return snaps.where(F.col("epoch") == F.lit(last)).drop("epoch")


# --- dedupe --------------------------------------------------------------------------------


def stream_dedupe_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct (respondent_id, revision) once, however far apart its copies arrive."""
    root = _root(spark, tables_dir, out_dir, "dedupe_responses")
    stream = table_stream(spark, tables_dir, "survey_responses", max_files_per_trigger=max_files_per_trigger)
    distinct = stream.dropDuplicates([KEY, "revision"])
    drain(distinct, f"{root}/checkpoint", "append", sink_path=f"{root}/rows")
    return spark.read.schema(SCHEMAS["survey_responses"]).parquet(f"{root}/rows")


# --- upsert of current rows ----------------------------------------------------------------


def stream_upsert_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current-row table (highest revision per respondent) from the submission stream.

    Each micro-batch writes the highest revision of each respondent it brings under its epoch
    (a replayed epoch overwrites itself), and the table is the highest revision of all epochs. So
    the stream keeps no state, and no row is too late.
    """
    root = _root(spark, tables_dir, out_dir, "upsert_responses")
    stream = table_stream(spark, tables_dir, "survey_responses", max_files_per_trigger=max_files_per_trigger)
    drain(stream, f"{root}/checkpoint", batch=lambda batch, epoch_id: write_epoch(latest_revision(batch), f"{root}/rows", epoch_id))
    current = latest_rows(spark, f"{root}/rows", SCHEMAS["survey_responses"], [KEY], "revision")
    return current.select(*SCHEMAS["survey_responses"].fieldNames())


# --- scoring of current rows ---------------------------------------------------------------


def stream_score_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           algorithm: str = "logistic_regression",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each respondent's current answers with a fitted model as submissions stream in.

    The model and its scaling come from the stored modelling dataset and model store (fitted
    once when absent). Each micro-batch scores the highest revision of each respondent it brings; the
    result is the highest revision of all batches. A respondent whose current row is invalid gets no
    score (and loses an earlier one).
    """
    root = _root(spark, tables_dir, out_dir, f"score_responses_{algorithm}")
    splits = Splits(spark, tables_dir, out_dir)
    try:
        model = fitted_model(splits, algorithm, run_settings(spark, tables_dir, algorithm))
    finally:
        splits.release()
    scaler = stored_scaler(spark, splits.root)
    feats = list(scaler.features)
    stream = table_stream(spark, tables_dir, "survey_responses", max_files_per_trigger=max_files_per_trigger)
    out_schema = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("revision", T.IntegerType()),
                               T.StructField("valid", T.BooleanType()), T.StructField("probability", D),
                               T.StructField("prediction", D)])

    def score_batch(batch: DataFrame, epoch_id: int) -> None:
        checked = latest_revision(batch).withColumn("valid", valid_condition(feats, LABEL)).persist()
        valid = checked.where("valid").select(KEY, "revision", "valid", scaler.scaled_array().alias("features"))
        scored = mdl.score(model, valid, keep=("revision", "valid")).select(*out_schema.fieldNames())
        dropped = checked.where(~F.col("valid")).select(
            KEY, "revision", "valid", F.lit(None).cast(D).alias("probability"), F.lit(None).cast(D).alias("prediction"))
        write_epoch(scored.unionByName(dropped), f"{root}/rows", epoch_id)
        checked.unpersist()

    drain(stream.select(KEY, "revision", LABEL, *feats), f"{root}/checkpoint", batch=score_batch)
    current = latest_rows(spark, f"{root}/rows", out_schema, [KEY], "revision")
    return current.where("valid").select(KEY, "revision", "probability", "prediction")


# --- confusion counts per day --------------------------------------------------------------


def stream_daily_confusion(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Confusion counts per model run and scoring day from the score stream; a score_id seen
    before is ignored, rows with a NULL label are skipped."""
    root = _root(spark, tables_dir, out_dir, "daily_confusion")
    stream = table_stream(spark, tables_dir, "model_scores", max_files_per_trigger=max_files_per_trigger)
    distinct = stream.dropDuplicates(["score_id"]).where(F.col("label").isNotNull())
    counts = ev.confusion_counts(distinct.withColumn("day", utc_date("scored_at")), ["run_id", "day"])

    # Each update carries the group's full running counts, so the last epoch of a group wins.
    drain(counts, f"{root}/checkpoint", "update", lambda batch, epoch_id: write_epoch(batch, f"{root}/counts", epoch_id))
    return latest_rows(spark, f"{root}/counts", counts.schema, ["run_id", "day"]).select("run_id", "day", "tp", "tn", "fp", "fn")


# --- weekly submissions with a watermark ---------------------------------------------------


def stream_late_submission_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   watermark: str = "30 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly submission counts by interview time, with a watermark on interview time.

    Rows whose interview is older than the watermark (the latest interview time seen minus
    ``watermark``) when they arrive are dropped as too late, and closed windows' state is
    released. As in Spark's stateful operators, a micro-batch judges lateness by the watermark
    of the batch before it. Each micro-batch upserts the windows it changed.
    """
    root = _root(spark, tables_dir, out_dir, "late_submission_windows")
    stream = table_stream(spark, tables_dir, "survey_responses", max_files_per_trigger=max_files_per_trigger)
    weekly = (stream.withWatermark("interviewed_at", watermark)
              .groupBy(F.window("interviewed_at", "7 days").alias("w"))
              .agg(F.count("*").cast("long").alias("submissions"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "submissions"))

    drain(weekly, f"{root}/checkpoint", "update", lambda batch, epoch_id: write_epoch(batch, f"{root}/counts", epoch_id))
    return latest_rows(spark, f"{root}/counts", weekly.schema, ["window_start", "window_end"]).select("window_start", "window_end", "submissions")


# --- CSV line ingestion --------------------------------------------------------------------

_HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("header_no", T.IntegerType()),
    T.StructField("header_norm", T.StringType()), T.StructField("canonical_order", T.BooleanType()),
    *[T.StructField(f"_idx_{i}", T.IntegerType()) for i in range(len(SURVEY_COLUMNS))]])

_LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                             T.StructField("line", T.StringType())])

_CLASSIFIED_SCHEMA = T.StructType([*_LINE_SCHEMA.fields, T.StructField("kind", T.StringType()),
                                   *[T.StructField(c, D) for c in SURVEY_COLUMNS]])


def _drained_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """Every CSV line that has arrived, with its kind and typed values.

    A file's lines may arrive over several micro-batches and in any order. Each micro-batch
    lands its raw lines (epoch-keyed), records the lowest non-blank line of each file it saw as
    that file's header candidate, and classifies its lines against the headers known so far.
    When a batch brings a file an earlier header line, the file's previously landed lines are
    classified again. The last epoch of a line holds its valid classification.
    """
    root = _root(spark, tables_dir, out_dir, "ingest_csv_lines")
    stream = table_stream(spark, tables_dir, "survey_csv_lines", max_files_per_trigger=max_files_per_trigger)

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line").persist()
        write_epoch(lines, f"{root}/raw_lines", epoch_id)
        write_epoch(cl.file_headers(lines), f"{root}/headers", epoch_id)
        fields = [c for c in _HEADER_SCHEMA.fieldNames() if c != "file_name"]
        headers = (read_epochs(spark, f"{root}/headers", _HEADER_SCHEMA).where(F.col("epoch") <= epoch_id).groupBy("file_name")
                   .agg(F.min_by(F.struct(*fields), "header_no").alias("h"),
                        F.min(F.when(F.col("epoch") < epoch_id, F.col("header_no"))).alias("before"))
                   .select("file_name", "h.*", "before").persist())
        moved = headers.where("header_no < before").select("file_name")
        earlier = (read_epochs(spark, f"{root}/raw_lines", _LINE_SCHEMA).where(F.col("epoch") < epoch_id)
                   .join(moved, "file_name", "left_semi").drop("epoch"))
        classified = cl.classify_lines(lines.unionByName(earlier), headers=headers.drop("before"))
        write_epoch(classified.select(
            "file_name", "line_no", "line", "kind",
            *[F.when(F.col("kind") == cl.DATA, cl.typed_value(i)).alias(c) for i, c in enumerate(SURVEY_COLUMNS)]),
            f"{root}/classified", epoch_id)
        headers.unpersist()
        lines.unpersist()

    drain(stream, f"{root}/checkpoint", batch=ingest)
    return latest_rows(spark, f"{root}/classified", _CLASSIFIED_SCHEMA, ["file_name", "line_no"])


def stream_ingest_csv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ingestion of CSV export lines into typed survey rows; once drained, they equal the batch ingestion."""
    lines = _drained_csv_lines(spark, tables_dir, out_dir, max_files_per_trigger)
    return lines.where(F.col("kind") == cl.DATA).select("file_name", "line_no", *SURVEY_COLUMNS)


def stream_csv_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The malformed lines of the same stream as :func:`stream_ingest_csv_lines`, with the reason."""
    return cl.quarantined_lines(_drained_csv_lines(spark, tables_dir, out_dir, max_files_per_trigger))


# --- Equivalent SQL (DuckDB): what each drained stream must equal --------------------------

STREAM_CLASS_DISTRIBUTION_SQL = (
    f"SELECT {LABEL} AS label, count(*)::BIGINT AS row_count FROM survey_responses GROUP BY 1")

STREAM_DEDUPE_RESPONSES_SQL = "SELECT DISTINCT * FROM survey_responses"

STREAM_UPSERT_RESPONSES_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id
    ORDER BY revision DESC) AS rn FROM survey_responses) WHERE rn = 1"""

STREAM_DAILY_CONFUSION_SQL = """WITH s AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL)
SELECT run_id, (scored_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (WHERE prediction = 1 AND label = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE prediction = 0 AND label = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE prediction = 1 AND label = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1)::BIGINT AS fn
FROM s GROUP BY ALL"""
