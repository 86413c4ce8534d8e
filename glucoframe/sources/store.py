"""Stored outputs with settings and a completion marker.

A stored dataset is a folder holding ``data/`` (the rows) and ``_marker/`` (written last: a
state, every setting that determined the rows, and their digest). A reader trusts the data only when the marker says complete and its digest equals the
digest of the settings it wants; partial output of a stopped run, or output made with other
settings, is therefore never reused. All reads and writes go through Spark, so the folder may
live on any file system the cluster can reach.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def digest(settings: dict) -> str:
    """Stable digest of a settings record."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True, default=str).encode()).hexdigest()


def source_snapshot(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files behind ``path``: count plus a hash of (path, size, mtime).

    Uses Spark's binary-file listing without its content column, so no file is opened: the
    cost is a listing, and the result is two numbers whatever the number of files.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = files.agg(F.count("*").alias("n"),
                    F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def _write_record(spark: SparkSession, path: str, record: dict) -> None:
    spark.createDataFrame([(json.dumps(record, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _read_record(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.text(path).limit(2).collect()
    except AnalysisException:
        return None
    if len(rows) != 1:
        return None
    try:
        return json.loads(rows[0]["value"])
    except ValueError:
        return None


def mark_building(spark: SparkSession, root: str, settings: dict) -> None:
    """Mark the output under ``root`` as being rebuilt (not reusable)."""
    _write_record(spark, f"{root}/_marker", {"state": "building", "digest": digest(settings)})


def mark_complete(spark: SparkSession, root: str, settings: dict) -> None:
    """Record the settings and the complete state in one marker file, written last."""
    _write_record(spark, f"{root}/_marker",
                  {"state": "complete", "digest": digest(settings), "settings": settings})


def complete_settings(spark: SparkSession, root: str) -> dict | None:
    """The settings of complete output under ``root`` (one read), or None when there is none."""
    marker = _read_record(spark, f"{root}/_marker")
    if not marker or marker.get("state") != "complete" or "settings" not in marker:
        return None
    settings = marker["settings"]
    return settings if marker.get("digest") == digest(settings) else None


def is_complete(spark: SparkSession, root: str, settings: dict) -> bool:
    """Whether complete output made with exactly these settings is stored under ``root``."""
    stored = complete_settings(spark, root)
    return stored is not None and digest(stored) == digest(settings)


def stored_settings(spark: SparkSession, root: str) -> dict | None:
    """Settings recorded by :func:`mark_complete` (None while building or absent)."""
    return complete_settings(spark, root)


def read_data(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows under ``root``."""
    return spark.read.parquet(f"{root}/data")
