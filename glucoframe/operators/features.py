"""Feature assembly and standardisation as plain column expressions.

A fitted scaler is a small record (one mean and one deviation per feature), computed by a single
aggregate and applied as arithmetic on columns, so scaling stays inside whole-stage code
generation. Model training converts the resulting ``array<double>`` to an MLlib vector only at
the estimator boundary.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from glucoframe.functions.columns import feature_array


@dataclass(frozen=True)
class Scaler:
    """Means and sample standard deviations (n - 1) of features, in vector order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float | None, ...]
    n: int

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "sds": self.sds, "n": self.n})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(tuple(d["features"]), tuple(d["means"]), tuple(d["sds"]), int(d["n"]))

    def merged(self, other: "Scaler") -> "Scaler":
        """The scaler of both sets of rows together, as if fitted on their union."""
        n = self.n + other.n
        means, sds = [], []
        for m1, s1, m2, s2 in zip(self.means, self.sds, other.means, other.sds):
            apart = m2 - m1
            squares = (s1 or 0.0) ** 2 * (self.n - 1) + (s2 or 0.0) ** 2 * (other.n - 1) + apart**2 * self.n * other.n / n
            means.append(m1 + apart * other.n / n)
            sds.append(math.sqrt(squares / (n - 1)))
        return Scaler(self.features, tuple(means), tuple(sds), n)

    def scaled(self, i: int) -> Column:
        """(x - mean) / sd for feature i; a zero (or undefined) deviation gives 0.0."""
        x, m, s = F.col(self.features[i]).cast("double"), self.means[i], self.sds[i]
        if m is None or s is None or s == 0:
            return F.lit(0.0)
        return (x - F.lit(float(m))) / F.lit(float(s))

    def scaled_array(self) -> Column:
        return F.array(*[self.scaled(i) for i in range(len(self.features))])

    def transform(self, df: DataFrame, out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, self.scaled_array().alias(out))


def moments(features: Sequence[str]) -> list[Column]:
    """The aggregates that make up a :class:`Scaler`."""
    aggs = [F.count("*").alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{i}"),
                 F.stddev_samp(F.col(f).cast("double")).alias(f"s{i}")]
    return aggs


def scaler_of(row: Row, features: Sequence[str]) -> Scaler:
    """The :class:`Scaler` in a row of :func:`moments`."""
    means = tuple(row[f"m{i}"] for i in range(len(features)))
    sds = tuple(row[f"s{i}"] for i in range(len(features)))
    return Scaler(tuple(features), means, sds, int(row["n"]))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a :class:`Scaler` with one aggregate pass; only 2 x len(features) numbers reach the driver."""
    return scaler_of(df.agg(*moments(features)).first(), features)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Pack features into one ``array<double>`` column in the given order."""
    return df.select(*keep, feature_array(features).alias(out))


def mllib_feature_pipeline(features: Sequence[str], output: str = "features"):
    """The same preparation as MLlib stages: assemble (skipping rows with NULL/NaN features) and
    standardise with centring and the sample standard deviation.

    Returns an unfitted ``Pipeline``; ``fit`` computes the moments in one pass (MLlib's summariser)
    and the fitted model adds a vector column. Use it to hand a whole preparation to MLlib
    tooling (model persistence, cross-validation); :class:`Scaler` gives the same numbers as
    plain columns.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    assembler = VectorAssembler(inputCols=list(features), outputCol=f"{output}_raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol=f"{output}_raw", outputCol=output, withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler])
