"""Read survey CSV files with Spark's CSV reader.

Exports that are clean enough for a plain CSV reader (one header line, comma separated) can be
read directly. A declared schema is the default, so types never depend on the data; schema
inference is available for exploring unknown files and, like any header-and-inference read,
turns a column with one stray token into a string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glucoframe.functions.columns import SURVEY_COLUMNS

# Survey export columns, all read as double.
SURVEY_CSV_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in SURVEY_COLUMNS])


def read_survey_csv(spark: SparkSession, path: str, schema: T.StructType | None = SURVEY_CSV_SCHEMA,
                    infer: bool = False, null_values: str = "") -> DataFrame:
    """Read CSV files with a header line.

    With ``infer=True`` (and ``schema=None``) column types are inferred from the data, which costs
    an extra pass over the files. Malformed lines are kept with NULLs in PERMISSIVE mode; use
    the line-level parser in :mod:`glucoframe.sources.csv_lines` to quarantine them instead.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("nullValue", null_values)
    if infer and schema is None:
        reader = reader.option("inferSchema", True)
    elif schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
