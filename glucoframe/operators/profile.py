"""Profiling operators: per-feature statistics computed in one pass and returned in long form."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucoframe.functions.columns import LABEL


def unpivot_rows(wide: DataFrame, keys: Sequence[str], items: Sequence[tuple[dict, dict]]) -> DataFrame:
    """Turn one wide row per key into one row per item.

    ``items`` is a list of ``(literals, columns)``: the literal values and the wide columns that
    make up each output row. Used after an aggregate that computed every item's statistics as
    columns of the same pass.
    """
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in lits.items()],
                        *[F.col(c).alias(k) for k, c in cols.items()])
               for lits, cols in items]
    return wide.select(*keys, F.explode(F.array(*structs)).alias("_item")).select(*keys, "_item.*")


def feature_moments(df: DataFrame, features: Sequence[str], positions: Sequence[int] | None = None,
                    by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample standard deviation (n - 1) of each feature, optionally per group."""
    aggs = [F.count("*").cast("long").alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.stddev_samp(f).alias(f"_s{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    items = []
    for i, f in enumerate(features):
        lits = {"feature": f}
        if positions is not None:
            lits["position"] = positions[i]
        items.append((lits, {"n": "_n", "mean": f"_m{i}", "sd": f"_s{i}"}))
    out = unpivot_rows(wide, list(by), items)
    if positions is not None:
        out = out.withColumn("position", F.col("position").cast("int"))
    return out


def feature_label_correlation(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label; NULL when either side is constant."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.corr(f, label).alias(f"_c{i}"), F.var_pop(f).alias(f"_vx{i}")]
    aggs.append(F.var_pop(label).alias("_vy"))
    wide = df.agg(*aggs)
    for i in range(len(features)):
        ok = (F.col(f"_vx{i}") > 0) & (F.col("_vy") > 0)
        wide = wide.withColumn(f"_c{i}", F.when(ok, F.col(f"_c{i}")))
    items = [({"feature": f, "position": i}, {"correlation": f"_c{i}"}) for i, f in enumerate(features)]
    return unpivot_rows(wide, [], items)


def merged_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together; see :func:`pair_moments`."""
    n1, n2, apart = first[0], second[0], second[1] - first[1]
    n = n1 + n2
    weight = n1 * n2 / np.maximum(n, 1)
    return np.stack([n, np.where(n1 > 0, first[1] + apart * n2 / np.maximum(n, 1), second[1]),
                     first[2] + second[2] + apart**2 * weight, first[3] + second[3] + apart * apart.T * weight])


def pair_moments(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    """For each pair (i, j) of columns, over the rows that have both: number of rows, mean of i, sum
    of its squared deviations, and sum of the products of both deviations."""
    # Seen from a value of its own, a constant column has deviations of exactly 0.
    start = values[present.argmax(axis=0), np.arange(values.shape[1])] * present.any(axis=0)
    moved, present = np.where(present, values - start, 0.0), present.astype(float)
    n, sums = present.T @ present, moved.T @ present
    mean = sums / np.maximum(n, 1)
    return np.stack([n, start[:, None] + mean, (moved**2).T @ present - sums * mean, moved.T @ moved - mean * sums.T])


def pairwise_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (a before b in the given order) over the rows that have both;
    NULL when either feature is constant.

    One pass over ``df``: each task sums up its batches as small matrices, one cell for each pair,
    and only these are brought together.
    """
    k = len(features)
    none = np.zeros((4, k, k))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = none
        for batch in batches:
            if batch.num_rows:
                values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
                found = merged_moments(found, pair_moments(np.where(present, values, 0.0), present))
        yield pa.RecordBatch.from_pydict({"moments": pa.array([found.tobytes()], pa.binary())})

    def correlations(parts: pd.Series) -> pd.Series:
        rows = []
        for part in parts:
            _, _, squares, products = reduce(merged_moments, (np.frombuffer(p).reshape(none.shape) for p in part), none)
            rows.append([products[i, j] / np.sqrt(squares[i, j] * squares[j, i]) if squares[i, j] and squares[j, i] else None
                         for i, j in combinations(range(k), 2)])
        return pd.Series(rows)

    parts = df.select(*[F.col(f).cast("double") for f in features]).mapInArrow(summed, "moments binary")
    # The list is gathered first, so that an empty table has its pairs as well.
    found = parts.agg(F.collect_list("moments").alias("parts")).select(F.pandas_udf(correlations, "array<double>")("parts").alias("found"))
    pairs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.get("found", F.lit(at)).alias("correlation"))
             for at, (a, b) in enumerate(combinations(features, 2))]
    return found.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")


def feature_values_long(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, feature): ``feature`` name and its ``value``, plus ``keep`` columns.

    Followed by an aggregate, Spark fuses the explode with the partial aggregation, so the
    multiplied rows never reach the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return df.select(*keep, F.explode(pairs).alias("_fv")).select(*keep, "_fv.*")


def approx_quartiles(df: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of each feature (values taken from the data).

    ``percentile_approx`` keeps a mergeable sketch per partition, so the cost is one pass and a
    small merge whatever the table size; relative rank error is about 1 / accuracy.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = df.agg(*[F.percentile_approx(f, probs, accuracy).alias(f"_q{i}") for i, f in enumerate(features)])
    flat = wide.select(*[F.col(f"_q{i}")[j].alias(f"_q{i}_{j}") for i in range(len(features)) for j in range(3)])
    items = [({"feature": f}, {"q25": f"_q{i}_0", "q50": f"_q{i}_1", "q75": f"_q{i}_2"})
             for i, f in enumerate(features)]
    return unpivot_rows(flat, [], items)


def rate_columns(positives: Column, rows: Column) -> list[Column]:
    """row_count, positives and positive_rate columns for a grouped aggregate."""
    return [rows.cast("long").alias("row_count"), positives.cast("long").alias("positives"),
            (positives.cast("double") / rows.cast("double")).alias("positive_rate")]
