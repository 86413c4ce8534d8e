"""Evaluation of scored rows: confusion counts, class-weighted metrics, ROC and PR measures.

Every operator takes a scored DataFrame with a label, a predicted class and/or a score column,
plus grouping columns (a model run, a region, a year ...), and returns one row per group (or per
group and threshold). All work is aggregates and bounded windows; no group is ever gathered into
one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucoframe.functions.columns import safe_ratio
from glucoframe.operators.prefix import ordered_pairs, prefix_sums
from glucoframe.operators.sizing import materialize

CONFUSION = ("tp", "tn", "fp", "fn")


def distinct_scored(scores: DataFrame, ids: Sequence[str] = ("score_id", "run_id"), label_col: str = "label") -> DataFrame:
    """Scored rows counted once per id, with NULL labels dropped.

    Copies of one id are identical, so ``dropDuplicates`` keeps any one; it runs as a partial
    aggregate, so a heavily repeated id collapses before the shuffle. The run is part of the id:
    as a key its name stays in a hash aggregate, while any other text would have to be sorted.
    """
    return scores.where(F.col(label_col).isNotNull()).dropDuplicates(list(ids))


def confusion_counts(scored: DataFrame, group_cols: Sequence[str], label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    """tp, tn, fp, fn per group; rows whose prediction or label is not 0/1 count in none."""
    p, y = F.col(pred_col), F.col(label_col)
    return scored.groupBy(*group_cols).agg(
        F.count_if((p == 1) & (y == 1)).cast("long").alias("tp"),
        F.count_if((p == 0) & (y == 0)).cast("long").alias("tn"),
        F.count_if((p == 1) & (y == 0)).cast("long").alias("fp"),
        F.count_if((p == 0) & (y == 1)).cast("long").alias("fn"),
    )


def _n() -> Column:
    return F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")


def accuracy() -> Column:
    """(tp + tn) / n over confusion-count columns; NULL when n is 0."""
    return safe_ratio(F.col("tp") + F.col("tn"), _n(), default=None)


def sensitivity() -> Column:
    """tp / (tp + fn), 0.0 when undefined."""
    return safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def specificity() -> Column:
    """tn / (tn + fp), 0.0 when undefined."""
    return safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"))


def _class_terms():
    tp, tn, fp, fn = (F.col(c) for c in CONFUSION)
    n = _n()
    w1, w0 = safe_ratio(tp + fn, n), safe_ratio(tn + fp, n)
    p1, p0 = safe_ratio(tp, tp + fp), safe_ratio(tn, tn + fn)
    r1, r0 = safe_ratio(tp, tp + fn), safe_ratio(tn, tn + fp)
    return w0, w1, p0, p1, r0, r1


def _f1(p: Column, r: Column) -> Column:
    return safe_ratio(F.lit(2.0) * p * r, p + r)


def weighted_precision() -> Column:
    """Class precisions weighted by the share of true labels; a never-predicted class adds 0."""
    w0, w1, p0, p1, _, _ = _class_terms()
    return w0 * p0 + w1 * p1


def weighted_recall() -> Column:
    """Class recalls weighted by the share of true labels (equals accuracy)."""
    w0, w1, _, _, r0, r1 = _class_terms()
    return w0 * r0 + w1 * r1


def weighted_f1() -> Column:
    """Class F1 scores weighted by the share of true labels."""
    w0, w1, p0, p1, r0, r1 = _class_terms()
    return w0 * _f1(p0, r0) + w1 * _f1(p1, r1)


def with_rate_metrics(confusion: DataFrame) -> DataFrame:
    """Add accuracy, weighted precision/recall/F1, sensitivity and specificity to confusion counts."""
    return confusion.select(
        "*",
        accuracy().alias("accuracy"),
        weighted_precision().alias("weighted_precision"),
        weighted_recall().alias("weighted_recall"),
        weighted_f1().alias("weighted_f1"),
        sensitivity().alias("sensitivity"),
        specificity().alias("specificity"),
    )


def score_summary(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
                  label_col: str = "label", pred_col: str | None = "prediction",
                  materialized: bool = True) -> DataFrame:
    """Per (group, distinct score): positives, negatives and, when a prediction column is given,
    the four confusion cells.

    This one aggregate is all the evaluation needs from the scored rows: confusion counts are its
    sums, and ROC/PR measures run over its distinct scores. It is computed once (partial
    aggregation before the shuffle) and checkpointed, so the scored rows are scanned once
    however many measures are derived. NULL and NaN scores keep a row of their own (they count
    for confusion, never for ranking).
    """
    y = F.col(label_col)
    aggs = [F.count_if(y == 1).cast("long").alias("pos"), F.count_if(y == 0).cast("long").alias("neg")]
    if pred_col is not None:
        p = F.col(pred_col)
        aggs += [F.count_if((p == 1) & (y == 1)).cast("long").alias("tp"),
                 F.count_if((p == 0) & (y == 0)).cast("long").alias("tn"),
                 F.count_if((p == 1) & (y == 0)).cast("long").alias("fp"),
                 F.count_if((p == 0) & (y == 1)).cast("long").alias("fn")]
    summary = scored.groupBy(*group_cols, F.col(score_col).alias("score")).agg(*aggs)
    return materialize(summary) if materialized else summary


def confusion_from_summary(summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Confusion counts per group: the sums of a score summary's cells."""
    return summary.groupBy(*group_cols).agg(*[F.sum(c).cast("long").alias(c) for c in CONFUSION])


def _ranked(summary: DataFrame) -> DataFrame:
    s = F.col("score")
    return summary.where(s.isNotNull() & ~F.isnan(s) & ((F.col("pos") + F.col("neg")) > 0))


def cumulative_counts(summary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per (group, distinct usable score): pos, neg, and pos_below / neg_below of lower scores."""
    ranked = _ranked(summary).select(*group_cols, "score", "pos", "neg")
    return prefix_sums(ranked, group_cols, "score", ["pos", "neg"])


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    if not cols:
        raise ValueError("a join of per-group results needs at least one group column")
    la, ra = left.alias("_l"), right.alias("_r")
    cond = None
    for c in cols:
        term = F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`"))
        cond = term if cond is None else cond & term
    joined = la.join(ra, cond, how)
    rest = [c for c in right.columns if c not in cols]
    return joined.select(*[F.col(f"_l.`{c}`").alias(c) for c in left.columns],
                         *[F.col(f"_r.`{c}`").alias(c) for c in rest])


def _grouped(scored: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Give an ungrouped evaluation one constant group, so per-group code serves both cases."""
    if group_cols:
        return scored, list(group_cols), []
    return scored.withColumn("_all", F.lit(0)), ["_all"], ["_all"]


def _auc_from(num: Column, p: Column, n: Column) -> Column:
    p, n = F.coalesce(p, F.lit(0)), F.coalesce(n, F.lit(0))
    return (F.when(p == 0, F.lit(0.0)).when(n == 0, F.lit(1.0))
            .otherwise(num / (p.cast("double") * n.cast("double"))))


def auc_from_summary(summary: DataFrame, group_cols: Sequence[str], out: str = "auc_roc") -> DataFrame:
    """Exact ROC AUC per group of a :func:`score_summary`, ties counting one half.

    AUC = sum over distinct scores of pos * (negatives scoring lower + neg / 2), over P * N.
    With no negatives it is 1.0; with no positives (or no usable score) 0.0.
    """
    usable = F.col("score").isNotNull() & ~F.isnan("score")
    counted = summary.select(*group_cols, F.when(usable, F.col("score")).alias("_score"),
                             *[F.when(usable, F.col(c)).otherwise(0).alias(f"_{c}") for c in ("pos", "neg")])
    found = ordered_pairs(counted, group_cols, "_score", "_pos", "_neg")
    return found.select(*group_cols, _auc_from(F.col("pairs"), F.col("upper"), F.col("lower")).alias(out))


def auc_roc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
            label_col: str = "label", out: str = "auc_roc") -> DataFrame:
    """Exact area under the ROC curve per group of scored rows (see :func:`auc_from_summary`).

    The scored rows are read once, and only the result is checkpointed.
    """
    scored, group_cols, extra = _grouped(scored, group_cols)
    summary = score_summary(scored, group_cols, score_col, label_col, pred_col=None, materialized=False)
    return materialize(auc_from_summary(summary, group_cols, out).drop(*extra))


def roc_curve(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
              label_col: str = "label") -> DataFrame:
    """One ROC point per (group, distinct score t): tpr and fpr of calling score >= t positive."""
    scored, group_cols, extra = _grouped(scored, group_cols)
    summary = score_summary(scored, group_cols, score_col, label_col, pred_col=None)
    cum = cumulative_counts(summary, group_cols)
    totals = _ranked(summary).groupBy(*group_cols).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    j = _null_safe_join(cum, totals, group_cols)
    res = j.select(*group_cols, F.col("score").alias("threshold"),
                   safe_ratio(F.col("_p") - F.col("pos_below"), F.col("_p")).alias("tpr"),
                   safe_ratio(F.col("_n") - F.col("neg_below"), F.col("_n")).alias("fpr"))
    return res.drop(*extra)


def auc_pr(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
           label_col: str = "label", out: str = "auc_pr") -> DataFrame:
    """Area under the precision-recall curve per group (trapezoid rule).

    Points are taken at every distinct score threshold, from the highest down; the curve starts
    at recall 0 with the precision of the first point, as MLlib's binary metrics do. Groups with
    no positives get 0.0.
    """
    scored, group_cols, extra = _grouped(scored, group_cols)
    summary = score_summary(scored, group_cols, score_col, label_col, pred_col=None)
    cum = cumulative_counts(summary, group_cols)
    totals = _ranked(summary).groupBy(*group_cols).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    j = _null_safe_join(cum, totals, group_cols)
    tp = F.col("_p") - F.col("pos_below")
    fp = F.col("_n") - F.col("neg_below")
    tp_prev, fp_prev = tp - F.col("pos"), fp - F.col("neg")
    prec = safe_ratio(tp, tp + fp)
    prec_prev = F.when(tp_prev + fp_prev == 0, prec).otherwise(safe_ratio(tp_prev, tp_prev + fp_prev))
    rec, rec_prev = safe_ratio(tp, F.col("_p")), safe_ratio(tp_prev, F.col("_p"))
    area = j.groupBy(*group_cols).agg(
        F.sum((rec - rec_prev) * (prec + prec_prev) / F.lit(2.0)).alias(out))
    res = _null_safe_join(summary.select(*group_cols).distinct(), area, group_cols, "left")
    return res.select(*group_cols, F.coalesce(F.col(out), F.lit(0.0)).alias(out)).drop(*extra)


def auc_roc_binned(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
                   label_col: str = "label", num_bins: int = 1000, out: str = "auc_roc") -> DataFrame:
    """ROC AUC from a curve with few points per group, at most 1 / ``num_bins`` * 2 off.

    Neighbouring scores share a point, as if tied, while they hold less than 2 / ``num_bins`` of the
    positives and of the negatives; a score that holds as much alone has a point of its own. So a
    group has about ``num_bins`` points, however its rows are spread over the scores.
    """
    scored, group_cols, extra = _grouped(scored, group_cols)
    summary = score_summary(scored, group_cols, score_col, label_col, pred_col=None)
    totals = _ranked(summary).groupBy(*group_cols).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    cum = _null_safe_join(cumulative_counts(summary, group_cols), totals, group_cols)
    steps = num_bins // 2

    def share(count: str, total: str) -> Column:
        return F.coalesce(F.try_divide(F.col(count) * steps, F.col(total)), F.lit(0.0))
    alone = (share("pos", "_p") >= 1) | (share("neg", "_n") >= 1)
    binned = cum.groupBy(*group_cols, F.floor(share("pos_below", "_p")).alias("_bp"), F.floor(share("neg_below", "_n")).alias("_bn"),
                         F.when(alone, F.col("score")).alias("_alone")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("neg_below").alias("neg_below"))
    parts = binned.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    res = _null_safe_join(summary.select(*group_cols).distinct(), parts, group_cols, "left")
    res = res.select(*group_cols, _auc_from(F.col("_num"), F.col("_p"), F.col("_n")).alias(out))
    return res.drop(*extra)


def confusion_and_auc(scored: DataFrame, group_cols: Sequence[str], score_col: str = "raw_score",
                      label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """Confusion counts and exact AUC per group from one pass over the scored rows."""
    summary = score_summary(scored, group_cols, score_col, label_col, pred_col)
    conf = confusion_from_summary(summary, group_cols)
    auc = auc_from_summary(summary, group_cols)
    return _null_safe_join(conf, auc, group_cols, "left")


def threshold_sweep(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "probability",
                    label_col: str = "label", steps: int = 20) -> DataFrame:
    """Confusion counts when rows with ``probability >= k/steps`` are called positive, k = 1..steps-1.

    One pass: every threshold's four counts are conditional counts of the same aggregate, then
    the wide row is unpivoted to one row per threshold.
    """
    p, y = F.col(prob_col), F.col(label_col)
    thresholds = [k / steps for k in range(1, steps)]
    aggs = []
    for i, t in enumerate(thresholds):
        called = F.coalesce(p >= F.lit(t), F.lit(False))
        aggs += [F.count_if(called & (y == 1)).cast("long").alias(f"tp{i}"),
                 F.count_if(~called & (y == 0)).cast("long").alias(f"tn{i}"),
                 F.count_if(called & (y == 0)).cast("long").alias(f"fp{i}"),
                 F.count_if(~called & (y == 1)).cast("long").alias(f"fn{i}")]
    wide = scored.groupBy(*group_cols).agg(*aggs)
    points = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                                F.col(f"tn{i}").alias("tn"), F.col(f"fp{i}").alias("fp"),
                                F.col(f"fn{i}").alias("fn"))
                       for i, t in enumerate(thresholds)])
    long = wide.select(*group_cols, F.explode(points).alias("_pt")).select(*group_cols, "_pt.*")
    return long.select("*", sensitivity().alias("sensitivity"), specificity().alias("specificity"))


def best_thresholds(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "probability",
                    label_col: str = "label") -> DataFrame:
    """The probability per group from which rows are best called positive: threshold.

    Of all probabilities in the group it is the one with the highest sensitivity + specificity, on a
    tie the highest. Both are compared as whole numbers, so rounding never decides.
    """
    summary = score_summary(scored, group_cols, prob_col, label_col, pred_col=None)
    totals = _ranked(summary).groupBy(*group_cols).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    cum = _null_safe_join(cumulative_counts(summary, group_cols), totals, group_cols)
    p, n = (F.greatest(F.col(c), F.lit(1)).cast("decimal(19,0)") for c in ("_p", "_n"))
    quality = (F.col("_p") - F.col("pos_below")) * n + F.col("neg_below") * p
    best = F.max(F.struct(quality.alias("quality"), F.col("score").alias("threshold")))
    return cum.groupBy(*group_cols).agg(best["threshold"].alias("threshold"))


def calibration_bins(scored: DataFrame, group_cols: Sequence[str], prob_col: str = "probability",
                     label_col: str = "label", bins: int = 10) -> DataFrame:
    """Reliability table: per group and equal-width probability bin, rows, mean probability and
    observed share of label 1. Probability 1.0 falls in the last bin."""
    p = F.col(prob_col)
    b = F.least(F.floor(p * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    # An exact decimal sum makes the mean independent of summation order (and so of layout).
    exact_sum = F.sum(p.cast("decimal(28,18)")).cast("double")
    return (scored.where(p.isNotNull() & ~F.isnan(p))
            .groupBy(*group_cols, b.alias("bin"))
            .agg(F.count("*").cast("long").alias("row_count"),
                 (exact_sum / F.count("*").cast("double")).alias("mean_probability"),
                 F.avg((F.col(label_col) == 1).cast("double")).alias("observed_rate")))
