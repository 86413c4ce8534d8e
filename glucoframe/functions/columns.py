"""Column expressions used across the library.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation and are pushed into scans where possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target column of the health survey: 1 = diabetes or prediabetes, 0 = neither.
LABEL = "Diabetes_binary"

# Respondent key of the survey tables.
KEY = "respondent_id"

# The 21 survey indicators, in the order they take in the model vector (positions 0 to 20).
FEATURES: tuple[str, ...] = (
    "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke", "HeartDiseaseorAttack",
    "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost",
    "GenHlth", "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
)

# Canonical column order of a survey export: the label, then the 21 features.
SURVEY_COLUMNS: tuple[str, ...] = (LABEL, *FEATURES)

# Split bucket space: a respondent's bucket is an integer in [0, BUCKETS).
BUCKETS = 10_000


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double value is NULL or NaN (infinity is a value)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def features_present(features: Sequence[str]) -> Column:
    """True when every feature is non-null and not NaN, as an assembler that skips invalid rows requires."""
    return reduce(lambda a, b: a & b, [~is_missing(f) for f in features])


def label_is_binary(label: str | Column = LABEL) -> Column:
    """True when the label is exactly 0 or 1 (NULL and NaN fail)."""
    c = col_(label)
    return F.coalesce(c.isin(0.0, 1.0), F.lit(False))


def feature_array(features: Sequence[str]) -> Column:
    """Pack feature columns, cast to double, into one ``array<double>`` in the given order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as double, or ``default`` when the denominator is zero (ANSI-safe)."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def site_key(c: str | Column) -> Column:
    """Normalised site code: surrounding white space trimmed, upper-cased, dashes removed."""
    trimmed = F.regexp_replace(col_(c), r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, "-", ""))


def split_bucket(key: str | Column, seed: int = 42) -> Column:
    """Keyed split bucket in [0, 10000).

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned integer, modulo
    10,000. It depends only on the seed and the key, so a respondent keeps its split whatever
    other rows, partitioning or run it meets.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (as_int % F.lit(BUCKETS)).cast("int")


def split_bounds(weights: Sequence[float]) -> list[int]:
    """Bucket thresholds for cumulative split weights, e.g. (0.7, 0.15, 0.15) -> [7000, 8500]."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        bounds.append(int(round(acc / total * BUCKETS)))
    return bounds


def split_name(bucket: str | Column, weights: Sequence[float] = (0.7, 0.15, 0.15),
               names: Sequence[str] = ("train", "validation", "test")) -> Column:
    """Map a bucket to a split name by cumulative weights."""
    b = col_(bucket)
    bounds = split_bounds(weights)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(b < bound, name) if expr is None else expr.when(b < bound, name)
    return expr.otherwise(names[len(bounds)])


def utc_date(timestamp: str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(F.col(timestamp)) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
