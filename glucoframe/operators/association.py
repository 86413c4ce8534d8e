"""Pearson's chi-square test of many features against a 0/1 label."""

from __future__ import annotations

from collections.abc import Sequence
from math import erfc, exp, lgamma, log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Probability that a chi-square variable is at least ``statistic``.

    The tail for two more degrees of freedom adds one term, starting from the closed forms for one
    degree and for none.
    """
    half = statistic / 2
    if half <= 0:
        return 1.0
    start = degrees % 2 / 2
    terms = (exp((start + i) * log(half) - half - lgamma(start + i + 1)) for i in range(degrees // 2))
    return min(1.0, (erfc(sqrt(half)) if degrees % 2 else 0.0) + sum(terms))


def chi_square(rows: DataFrame, features: Sequence[str], label: str) -> dict[str, tuple[float, int, float]]:
    """Statistic, degrees of freedom and p-value of the independence of each feature and the label.

    Every distinct value is a category. One pass counts the rows of each feature, value and label
    before anything is shuffled; a constant feature or label gives (0, 0, 1).
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    cells = (rows.select(F.explode(pairs).alias("p"), (F.col(label) == 1).cast("long").alias("positive"))
             .groupBy("p.feature", "p.value").agg(F.count("*").alias("n"), F.sum("positive").alias("positives")))
    # All features have the same rows, so any one of them gives the totals.
    n, positives = cells.where(F.col("feature") == features[0]).agg(F.sum("n"), F.sum("positives")).first()
    found = dict.fromkeys(features, (0.0, 0, 1.0))
    if n and 0 < positives < n:
        # The cells of both labels are equally far from their expected counts.
        expected = F.col("n") * (positives / n)
        apart = F.pow(F.col("positives") - expected, 2) * (1 / expected + 1 / (F.col("n") - expected))
        for feature, statistic, values in cells.groupBy("feature").agg(F.sum(apart), F.count("*")).collect():
            if values > 1:
                found[feature] = (statistic, values - 1, chi_square_tail(statistic, values - 1))
    return found
