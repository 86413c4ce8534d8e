"""Exact medians and most frequent values of many columns at once, from distributed value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoframe.operators.prefix import prefix_sums


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows hold each non-NULL value of each column: feature, value, n.

    Pairs are counted before they are shuffled, so a scan task sends each distinct value once.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return (rows.select(F.explode(pairs).alias("p")).where("p.value is not null")
            .groupBy("p.feature", "p.value").agg(F.count("*").alias("n")))


def modes(counts: DataFrame) -> DataFrame:
    """The most frequent value of each feature in :func:`value_counts`, the smallest on a tie: feature, mode."""
    best = F.max(F.struct(F.col("n"), (-F.col("value")).alias("negated")))
    return counts.groupBy("feature").agg((-best["negated"]).alias("mode"))


def medians(counts: DataFrame) -> DataFrame:
    """The exact median of each feature in :func:`value_counts`: feature, median.

    With its rows in order, a value takes the places after those of all smaller values. The median is
    the mean of the values at the two middle places, which are one place if the number of rows is
    odd. Places come from distributed prefix sums, so no task needs all values of a feature.
    """
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    placed = prefix_sums(counts, ["feature"], "value", ["n"]).join(totals, "feature")

    def value_at(place: Column) -> Column:
        held = (F.col("n_below") <= place) & (place < F.col("n_below") + F.col("n"))
        return F.max(F.when(held, F.col("value")))
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    return placed.groupBy("feature").agg(((value_at(low) + value_at(high)) / 2).alias("median"))
