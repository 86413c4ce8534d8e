"""Distributed ordered prefix sums within groups.

Exact ROC and precision-recall measures need, for every distinct score, how many positive and
negative rows score below it. A window ordered over a whole group would put every distinct score
of a model run into one task. Instead the order column is cut into nested, data-independent
ranges:

* level 2: the binade of the value (sign and exponent), a few thousand ranges at most;
* level 1: the binade plus the top 20 mantissa bits;
* level 0: the exact value.

Range totals are summed at each level, prefix sums run over ranges of the level above (each
window holds at most a few thousand level-2 rows or 2**20 level-1 rows per range), and the
offsets are joined back down. Every window is bounded by the width of its range, whatever the
size of the group, and the ranges come from the value itself, so reruns and retried tasks always
cut the data the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA_BITS = 20
_SCALE = 1 << _MANTISSA_BITS
_INF_KEY = 1 << 42


def order_key(x: Column) -> Column:
    """A long that is non-decreasing in the double ``x`` (NaN excluded).

    For finite non-zero values it is the exponent and the top 20 mantissa bits; zero maps to 0
    and infinities to +/-2**42. The exponent from ``log2`` is corrected with exact powers of two,
    so values next to a power of two land in the right binade.
    """
    ax = F.abs(x)
    e0 = F.floor(F.log2(ax))
    e = (F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1)
         .when(F.pow(F.lit(2.0), e0 + 1) <= ax, e0 + 1)
         .otherwise(e0))
    m = F.floor((ax / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(_SCALE)))
    mag = (e + F.lit(1075)) * F.lit(_SCALE) + m + F.lit(1)
    return (F.when(x == 0, F.lit(0))
            .when(x == float("inf"), F.lit(_INF_KEY))
            .when(x == float("-inf"), F.lit(-_INF_KEY))
            .when(x > 0, mag)
            .otherwise(-mag)).cast("long")


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
        cond = term if cond is None else cond & term
    return cond


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                value_cols: Sequence[str]) -> DataFrame:
    """Add ``<v>_below`` = sum of ``v`` over rows of the same group with a smaller ``order_col``.

    ``df`` must hold at most one row per (group, order value) -- aggregate first. NULL group values form their own group.
    ``order_col`` must be a non-NaN, non-null double.
    """
    g = list(group_cols)
    below = {v: f"{v}_below" for v in value_cols}
    before = (Window.unboundedPreceding, -1)
    rows = (df.withColumn("_k1", order_key(F.col(order_col)))
              .withColumn("_k2", F.floor(F.col("_k1") / F.lit(_SCALE)).cast("long")))

    # Level 1 and level 2 range totals (pre-aggregated, so they shuffle little).
    t1 = rows.groupBy(*g, "_k2", "_k1").agg(*[F.sum(v).alias(v) for v in value_cols])
    t2 = t1.groupBy(*g, "_k2").agg(*[F.sum(v).alias(v) for v in value_cols])

    w2 = Window.partitionBy(*g).orderBy("_k2").rowsBetween(*before)
    t2o = t2.select(*g, "_k2", *[F.coalesce(F.sum(v).over(w2), F.lit(0)).alias(f"_o2_{v}")
                                 for v in value_cols])

    t1j = t1.alias("t1").join(t2o.alias("t2o"), _null_safe_on("t1", "t2o", [*g, "_k2"]))
    t1j = t1j.select(*[F.col(f"t1.`{c}`").alias(c) for c in g], F.col("t1._k2").alias("_k2"),
                     F.col("t1._k1").alias("_k1"),
                     *[F.col(f"t1.`{v}`").alias(v) for v in value_cols],
                     *[F.col(f"t2o._o2_{v}").alias(f"_o2_{v}") for v in value_cols])
    w1 = Window.partitionBy(*g, "_k2").orderBy("_k1").rowsBetween(*before)
    t1o = t1j.select(*g, "_k1", *[(F.col(f"_o2_{v}") + F.coalesce(F.sum(v).over(w1), F.lit(0)))
                                  .alias(f"_o1_{v}") for v in value_cols])

    rj = rows.alias("r").join(t1o.alias("t1o"), _null_safe_on("r", "t1o", [*g, "_k1"]))
    keep = [c for c in df.columns]
    rj = rj.select(*[F.col(f"r.`{c}`").alias(c) for c in keep], F.col("r._k1").alias("_k1"),
                   *[F.col(f"t1o._o1_{v}").alias(f"_o1_{v}") for v in value_cols])
    w0 = Window.partitionBy(*g, "_k1").orderBy(order_col).rowsBetween(*before)
    return rj.select(*keep, *[(F.col(f"_o1_{v}") + F.coalesce(F.sum(v).over(w0), F.lit(0)))
                              .alias(below[v]) for v in value_cols])


def ordered_pairs(df: DataFrame, group_cols: Sequence[str], order_col: str, upper: str, lower: str) -> DataFrame:
    """(group, pairs, upper, lower): how often one of ``upper`` stands above one of ``lower``, and their sums.

    Both columns are counts, and equal places count one half. Pairs are counted within the narrowest ranges,
    then between the ranges inside each wider one, so only sums leave a range and no row is joined with offsets.
    A NULL ``order_col`` keeps its group, for which it should count nothing. Rows are as for :func:`prefix_sums`.
    """
    g = list(group_cols)
    rows = (df.select(*g, F.col(order_col).alias("_k0"), F.col(upper).alias("_upper"), F.col(lower).alias("_lower"),
                      (F.col(upper) * F.col(lower) * F.lit(0.5)).alias("_pairs"), order_key(F.col(order_col)).alias("_k1"))
            .withColumn("_k2", F.floor(F.col("_k1") / F.lit(_SCALE)).cast("long")))
    for outer, order in ((["_k2", "_k1"], "_k0"), (["_k2"], "_k1"), ([], "_k2")):
        w = Window.partitionBy(*g, *outer).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("_lower").over(w), F.lit(0))
        rows = (rows.withColumn("_pairs", F.col("_pairs") + F.col("_upper") * below.cast("double"))
                .groupBy(*g, *outer).agg(*[F.sum(c).alias(c) for c in ("_pairs", "_upper", "_lower")]))
    return rows.select(*g, F.col("_pairs").alias("pairs"), F.col("_upper").alias("upper"), F.col("_lower").alias("lower"))
