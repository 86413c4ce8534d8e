"""Inputs shared by the survey jobs: codebook-ordered features and valid current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from glucoframe.functions.columns import FEATURES, KEY, LABEL
from glucoframe.operators.current import latest_revision, valid_rows
from glucoframe.sources.codebook import Codebook, load_codebook
from glucoframe.sources.tables import read_table


def codebook(spark: SparkSession, tables_dir: str) -> Codebook:
    """The feature codebook of a tables folder."""
    return load_codebook(read_table(spark, tables_dir, "feature_codebook"))


def feature_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """The model's features in vector order, as the codebook lists them."""
    return codebook(spark, tables_dir).feature_names


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored survey answer sheets, read with their declared schema."""
    return read_table(spark, tables_dir, "survey_responses")


def current_rows(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """Each respondent's highest revision, with key, revision and ``columns``."""
    wanted = list(dict.fromkeys([KEY, "revision", *columns]))
    return latest_revision(responses(spark, tables_dir).select(*wanted))


def valid_current(spark: SparkSession, tables_dir: str, columns: Sequence[str] = (),
                  features: Sequence[str] | None = None) -> DataFrame:
    """Valid current rows: all features present and a 0/1 label."""
    feats = list(features) if features is not None else list(FEATURES)
    cur = current_rows(spark, tables_dir, [LABEL, *feats, *columns])
    return valid_rows(cur, feats, LABEL)
