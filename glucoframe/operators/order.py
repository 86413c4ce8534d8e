"""Places of rows in a distributed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoframe.operators.sizing import materialize


def placed(df: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """Add each row's place (from 0) in the given order, without sorting all rows in one task.

    A distributed sort numbers the rows within each partition, and the sizes of the partitions
    before it are added: one number for each partition.
    """
    number, part = F.monotonically_increasing_id(), F.shiftright("_row", 33)
    rows = materialize(df.orderBy(*order).withColumn("_row", number)).withColumn("_part", part)
    parts = rows.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return rows.join(shifts, "_part").select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
