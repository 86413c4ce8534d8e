"""Declared schemas of the survey tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable across files and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glucoframe.functions.columns import FEATURES, LABEL

D = T.DoubleType()

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("respondent_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("interviewed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(LABEL, D),
        *[T.StructField(f, D) for f in FEATURES],
        T.StructField("interviewer_note", T.StringType()),
    ]
)

SURVEY_CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("respondent_id", T.LongType()),
        T.StructField("label", D),
        T.StructField("raw_score", D),
        T.StructField("probability", D),
        T.StructField("prediction", D),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

FEATURE_CODEBOOK = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("min_value", D),
        T.StructField("max_value", D),
        T.StructField("missing_codes", T.ArrayType(D)),
        T.StructField("description", T.StringType()),
    ]
)

EXPERIMENT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("nodes", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", D),
        T.StructField("elastic_net_param", D),
        T.StructField("step_size", D),
        T.StructField("layers", T.ArrayType(T.IntegerType())),
        T.StructField("block_size", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("split_weights", T.ArrayType(D)),
        T.StructField("split_seed", T.LongType()),
        T.StructField("scaler_fit_on", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "survey_responses": SURVEY_RESPONSES,
    "survey_csv_lines": SURVEY_CSV_LINES,
    "model_scores": MODEL_SCORES,
    "sites": SITES,
    "feature_codebook": FEATURE_CODEBOOK,
    "experiment_runs": EXPERIMENT_RUNS,
}


# Version of the folder layout under the shared root; a new layout never reads an older one.
LAYOUT_VERSION = "v3"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table's Parquet file in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that a job has stored under ``path``; none before its first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). Jobs that
    must survive lost executors write their intermediate state here. On a cluster it must be
    set to a folder every executor can reach; only a local-mode session without one gets a
    fresh scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_root(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Output folder of the jobs over one tables folder.

    ``out_dir`` wins when given; otherwise a folder under the shared root, named after the
    tables folder so that different inputs never share stored splits, models or metrics.
    """
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/glucoframe/{LAYOUT_VERSION}/{tag}"
