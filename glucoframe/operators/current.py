"""Current survey rows: the highest revision of each respondent, and their validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucoframe.functions.columns import FEATURES, KEY, LABEL, features_present, label_is_binary


def latest_revision(df: DataFrame, key: str = KEY, order: str = "revision") -> DataFrame:
    """One row per key: the row with the highest ``order`` value, all columns unchanged.

    Rows equal in key and order are identical copies, so any one of them may be kept. This is a
    ``max_by`` aggregate, which Spark runs as a partial aggregate before the shuffle: a key with
    millions of copies or revisions is reduced to one row per map task before it moves, so one
    hot respondent cannot overload a reducer. Select only the columns you need before calling
    it; the scan then reads only those.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    # Column by column, numbers stay in a hash aggregate; a struct would be sorted.
    return df.groupBy(key).agg(*[F.max_by(F.col(f"`{c}`"), F.col(order)).alias(c) for c in others])


def valid_condition(features: Sequence[str] = FEATURES, label: str = LABEL):
    """A row is valid when every feature is present (not NULL, not NaN) and the label is 0 or 1."""
    return features_present(features) & label_is_binary(label)


def valid_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows whose features are all present and whose label is 0 or 1."""
    return df.where(valid_condition(features, label))


def valid_current_rows(responses: DataFrame, columns: Sequence[str],
                       features: Sequence[str] = FEATURES, label: str = LABEL,
                       key: str = KEY) -> DataFrame:
    """Valid current rows, carrying ``columns`` besides key, revision, label and features."""
    wanted = list(dict.fromkeys([key, "revision", label, *features, *columns]))
    current = latest_revision(responses.select(*wanted), key=key)
    return valid_rows(current, features, label)
