"""Parse raw CSV export lines (one table row per physical line) into typed survey rows.

Each ``file_name`` is one export file; its first non-blank line is the header. Header names are
matched to the canonical survey columns after removing a leading byte-order mark, trimming
spaces and ignoring case, so files may order their columns differently. A trailing carriage
return is dropped; blank lines and repeats of the header are skipped. A data line is
well-formed when it has exactly 22 comma-separated fields and every field is a missing token
(empty, ``NA``, ``?``, ``nan``) or a finite decimal number.

Everything is column expressions plus one aggregate per file (the header) and one join of
lines to their file's header; a file with a huge number of lines is never handled by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoframe.functions.columns import SURVEY_COLUMNS

# Tokens that mean "no answer" in the exports.
MISSING_TOKENS = ("", "NA", "?", "nan")
# An optionally signed decimal number, with optional fraction and exponent.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed run of digits.
INTEGER_RE = r"^[+-]?[0-9]+$"
BOM = "﻿"

# Line kinds, from classify_lines.
BLANK, HEADER, REPEATED_HEADER, FIELD_COUNT, BAD_VALUE, DATA = (
    "blank", "header", "repeated_header", "field_count", "bad_value", "data")


def _normalised_header(text: Column) -> Column:
    """Lower-cased line without a leading BOM and without spaces around names."""
    no_bom = F.regexp_replace(F.lower(text), f"^{BOM}", "")
    return F.trim(F.regexp_replace(no_bom, " *, *", ","))


def is_number(field: Column) -> Column:
    """A finite decimal number (``1e400`` overflows and fails)."""
    value = field.try_cast("double")
    return field.rlike(DECIMAL_RE) & value.isNotNull() & (F.abs(value) < F.lit(float("inf")))


def is_missing_token(field: Column) -> Column:
    """A field that means no answer: empty, NA, ? or nan."""
    return field.isin(*MISSING_TOKENS)


def file_headers(lines: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS) -> DataFrame:
    """One row per file: header line number, normalised header and each canonical column's
    1-based field index (NULL when the header lacks it), and whether the order is canonical."""
    text = F.regexp_replace("line", "\r$", "")
    first = (lines.where(~text.rlike(r"^\s*$"))
             .groupBy("file_name")
             .agg(F.min_by(F.struct(F.col("line_no"), text.alias("t")), F.col("line_no")).alias("h")))
    norm = _normalised_header(F.col("h.t"))
    headers = first.select("file_name", F.col("h.line_no").alias("header_no"), norm.alias("header_norm"))
    names = F.split("header_norm", ",", -1)
    canonical = ",".join(c.lower() for c in columns)
    return headers.select(
        "file_name", "header_no", "header_norm",
        (F.col("header_norm") == F.lit(canonical)).alias("canonical_order"),
        *[F.nullif(F.array_position(names, c.lower()), F.lit(0)).cast("int").alias(f"_idx_{i}")
          for i, c in enumerate(columns)])


def classify_lines(lines: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS,
                   headers: DataFrame | None = None) -> DataFrame:
    """Every line with its file's header facts, its fields and its kind.

    Kinds: blank, header, repeated_header, field_count (not exactly len(columns) fields),
    bad_value (a field neither missing nor a finite number) or data. ``headers`` (as from
    :func:`file_headers`) may be given when the lines are only part of their files.
    """
    headers = file_headers(lines, columns) if headers is None else headers
    t = F.regexp_replace("line", "\r$", "")
    base = lines.select("file_name", "line_no", "line", t.alias("_t")).join(headers, "file_name", "left")
    fields = F.split("_t", ",", -1)
    n = len(columns)
    all_ok = ~F.exists("_fields", lambda f: ~(is_missing_token(f) | is_number(f)))
    kind = (F.when(F.col("_t").rlike(r"^\s*$"), F.lit(BLANK))
            .when(F.col("line_no") == F.col("header_no"), F.lit(HEADER))
            .when(_normalised_header(F.col("_t")) == F.col("header_norm"), F.lit(REPEATED_HEADER))
            .when(F.size("_fields") != n, F.lit(FIELD_COUNT))
            .when(~all_ok, F.lit(BAD_VALUE))
            .otherwise(F.lit(DATA)))
    return base.withColumn("_fields", fields).withColumn("kind", kind)


def field_of(column_index: int) -> Column:
    """The raw field of canonical column ``column_index`` on a classified line."""
    return F.try_element_at(F.col("_fields"), F.col(f"_idx_{column_index}"))


def field_facts(classified: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS) -> DataFrame:
    """One row per field of each line: the canonical column it belongs to (by the file's header)
    and the raw field text. Each line is split once; fields under no canonical name are dropped."""
    canonical = F.create_map(*[x for c in columns for x in (F.lit(c.lower()), F.lit(c))])
    per = classified.select(F.split("header_norm", ",", -1).alias("_names"),
                            F.posexplode("_fields").alias("_pos", "field"))
    return (per.select(canonical[F.get(F.col("_names"), F.col("_pos"))].alias("column_name"), "field")
            .where(F.col("column_name").isNotNull()))


def typed_value(column_index: int) -> Column:
    """Canonical column ``column_index`` of a classified line as double (missing tokens -> NULL)."""
    f = field_of(column_index)
    return F.when(is_missing_token(f), F.lit(None).cast("double")).otherwise(f.try_cast("double"))


def typed_rows(classified: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS) -> DataFrame:
    """Well-formed data lines as (file_name, line_no, <canonical columns as double>)."""
    return (classified.where(F.col("kind") == DATA)
            .select("file_name", "line_no", *[typed_value(i).alias(c) for i, c in enumerate(columns)]))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank nor headers and not well-formed, with the reason."""
    return (classified.where(F.col("kind").isin(FIELD_COUNT, BAD_VALUE))
            .select("file_name", "line_no", F.col("kind").alias("reason"), "line"))
