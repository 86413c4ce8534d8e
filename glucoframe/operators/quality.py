"""Codebook validation: classify each survey value as null, NaN, coded, out of range, fractional or ok."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from glucoframe.sources.codebook import CodebookEntry

# Validation outcomes, in the order they are tested; a value takes the first that applies.
CHECKS = ("null", "nan", "coded", "out_of_range", "fractional")
WHOLE_NUMBER_KINDS = ("binary", "ordinal", "count")


def violation(entry: CodebookEntry) -> Column:
    """The first codebook rule the column's value breaks, or NULL when it passes all of them."""
    x = F.col(entry.column_name).cast("double")
    expr = F.when(x.isNull(), F.lit("null")).when(F.isnan(x), F.lit("nan"))
    if entry.missing_codes:
        expr = expr.when(x.isin(*entry.missing_codes), F.lit("coded"))
    expr = expr.when((x < F.lit(entry.min_value)) | (x > F.lit(entry.max_value)), F.lit("out_of_range"))
    if entry.kind in WHOLE_NUMBER_KINDS:
        expr = expr.when(x != F.floor(x), F.lit("fractional"))
    return expr


def first_violation(entries: list[CodebookEntry]) -> Column:
    """'<column>:<check>' for the first column (in the given order) that breaks a rule, else NULL."""
    return F.coalesce(*[F.concat(F.lit(e.column_name + ":"), violation(e)) for e in entries])
