"""Shared pieces of the streaming jobs: table streams, epoch-keyed sinks and run-to-drain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoframe.sources.tables import SCHEMAS, read_stored


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table from ``source_dir``.

    The table is ``<name>.parquet`` and any ``<name>-*.parquet`` (new parts of it), each a file or
    a folder of part files. Files are picked up oldest first; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}")


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows under ``epoch=<id>``, replacing only that partition.

    A micro-batch replayed after a failure writes the same partition again, so the sink is
    idempotent and every row lands exactly once.
    """
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_epoch` (empty with ``schema`` when nothing was written)."""
    return read_stored(spark, path, T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))


def drain(stream: DataFrame, checkpoint: str, output_mode: str = "append",
          batch: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None,
          sink_format: str = "parquet") -> None:
    """Run a streaming query until everything available now is processed, then stop.

    Progress is kept in ``checkpoint``; a later call resumes from it, so no input is lost or
    processed twice across restarts.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: str | None = None) -> DataFrame:
    """The latest row per key of what :func:`write_epoch` wrote: the highest ``order``, then the last epoch."""
    rows = read_epochs(spark, path, schema)
    others = [c for c in schema.fieldNames() if c not in keys]
    ranking = F.struct(*([order] if order else []), "epoch")
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), ranking).alias("_row")).select(
        *keys, *[F.col(f"_row.`{c}`").alias(c) for c in others])
