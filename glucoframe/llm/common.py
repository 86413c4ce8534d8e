"""Shared pieces of the corpus operators: word patterns, table reads and stored intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.sources.tables import shared_root, table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rows of a few numbers that are broadcast at most; larger tables are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
# Setting by which Spark deletes what a query shuffled once the query has ended.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


class Stored:
    """Rows written as a table in the shared folder, to be deleted once nothing reads them again.

    Cuts the lineage, so a lost executor costs one task's re-read, and lets several branches
    read rows that were expensive to make. Parquet also keeps them smaller than a checkpoint.
    What was shuffled to make the rows is deleted, as nothing reads it again.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self.path = f"{shared_root(spark)}/glucoframe/llm/{uuid.uuid4().hex}"
        before = spark.conf.get(DROP_SHUFFLED, "false")
        spark.conf.set(DROP_SHUFFLED, "true")
        try:
            df.write.parquet(self.path)
        finally:
            spark.conf.set(DROP_SHUFFLED, before)
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def delete(self) -> None:
        """Delete the table, which this object wrote itself."""
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written as a table that stays; see :class:`Stored`."""
    return Stored(df).rows


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` whose doc_id isn't in the one column of ``ids``; rows without a doc_id stay.

    The ids grow with the documents, so they are never broadcast.
    """
    ids = ids.toDF("dropped_id").where("dropped_id is not null").distinct().hint("merge")
    return documents.join(ids, documents["doc_id"] == ids["dropped_id"], "left_anti")
