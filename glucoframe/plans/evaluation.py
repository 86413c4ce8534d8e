"""Evaluation reports over stored model scores (one row per scored respondent and model run).

Scores are counted once per ``score_id`` (re-sent copies are identical) and rows with a NULL
label are ignored; the positive class is 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.functions.columns import KEY, safe_ratio, split_bucket, split_name
from glucoframe.operators import evaluate as ev
from glucoframe.operators import paired
from glucoframe.operators.current import latest_revision
from glucoframe.operators.sites import attach_site
from glucoframe.operators.sizing import materialize
from glucoframe.sources.tables import job_root, read_table

RUN = ["run_id"]
MLP_ARCHITECTURE = "21->32->16->2"


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored model scores, one row per score id, labelled rows only."""
    return ev.distinct_scored(read_table(spark, tables_dir, "model_scores"))


def _confusion(spark, tables_dir) -> DataFrame:
    return ev.confusion_counts(scored_rows(spark, tables_dir), RUN)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp, fn per model run."""
    return _confusion(spark, tables_dir)


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correctly classified scored rows per model run: (tp + tn) / (tp + tn + fp + fn)."""
    return _confusion(spark, tables_dir).select("run_id", ev.accuracy().alias("accuracy"))


def weighted_precision_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision of each class weighted by its share of true labels, per model run."""
    return _confusion(spark, tables_dir).select("run_id", ev.weighted_precision().alias("weighted_precision"))


def weighted_recall_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall of each class weighted by its share of true labels (equal to accuracy), per model run."""
    return _confusion(spark, tables_dir).select("run_id", ev.weighted_recall().alias("weighted_recall"))


def weighted_f1_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of each class weighted by its share of true labels, per model run."""
    return _confusion(spark, tables_dir).select("run_id", ev.weighted_f1().alias("weighted_f1"))


def sensitivity_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True positive rate per model run; 0.0 for a run without positive labels."""
    return _confusion(spark, tables_dir).select("run_id", ev.sensitivity().alias("sensitivity"))


def specificity_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True negative rate per model run; 0.0 for a run without negative labels."""
    return _confusion(spark, tables_dir).select("run_id", ev.specificity().alias("specificity"))


def auc_roc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per run, ranking by raw score."""
    return ev.auc_roc(scored_rows(spark, tables_dir), RUN, "raw_score")


def auc_roc_binned_by_run(spark: SparkSession, tables_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC per run from a curve down-sampled to about ``num_bins`` points."""
    return ev.auc_roc_binned(scored_rows(spark, tables_dir), RUN, "raw_score", num_bins=num_bins)


def roc_curve_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model run, one per distinct raw score threshold."""
    return ev.roc_curve(scored_rows(spark, tables_dir), RUN, "raw_score")


def auc_pr_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the precision-recall curve per run, by raw score."""
    return ev.auc_pr(scored_rows(spark, tables_dir), RUN, "raw_score")


def threshold_sweep_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, sensitivity and specificity per run at probability thresholds 0.05 to 0.95."""
    return ev.threshold_sweep(scored_rows(spark, tables_dir), RUN, "probability")


def calibration_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability table per run: ten equal-width probability bins with mean probability and observed positive rate."""
    return ev.calibration_bins(scored_rows(spark, tables_dir), RUN, "probability")


def outcome_rows(spark: SparkSession, tables_dir: str, run_id: str = "lr_1vm",
                 p: float = 1.0, l: float = 1.0) -> DataFrame:
    """Scored rows of one run in one confusion cell (prediction = p, label = l)."""
    s = read_table(spark, tables_dir, "model_scores")
    cell = s.where((F.col("run_id") == run_id) & (F.col("prediction") == p) & (F.col("label") == l))
    return (cell.dropDuplicates(["score_id"])
            .select("score_id", "respondent_id", "label", "prediction", "raw_score"))


def _runs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_runs").select("run_id", "algorithm", "nodes")


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every evaluation measure per run: the result record of a training run, without timings."""
    scored = scored_rows(spark, tables_dir)
    conf = ev.with_rate_metrics(ev.confusion_and_auc(scored, RUN))
    runs = _runs(spark, tables_dir)
    j = conf.join(runs, "run_id", "left")
    return j.select(
        "run_id", "algorithm", "nodes", "accuracy", "auc_roc",
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"), "sensitivity", "specificity",
        F.struct(F.col("tp").alias("TP"), F.col("tn").alias("TN"), F.col("fp").alias("FP"),
                 F.col("fn").alias("FN")).alias("confusion"),
        F.when(F.col("algorithm") == "mlp", F.lit(MLP_ARCHITECTURE)).alias("network_architecture"),
    )


def metrics_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute :func:`metrics_table`, store it partitioned by algorithm and run_id (replacing only
    the partitions written) and return the records computed, one per run."""
    path = f"{job_root(spark, tables_dir, out_dir)}/metrics_report"
    table = materialize(metrics_table(spark, tables_dir))
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("algorithm", "run_id").parquet(path))
    return table


def _scores_with_current(spark, tables_dir, columns) -> DataFrame:
    """Distinct labelled scores joined to their respondent's current survey row (inner)."""
    responses = read_table(spark, tables_dir, "survey_responses").select("respondent_id", "revision", *columns)
    current = latest_revision(responses).drop("revision")
    return scored_rows(spark, tables_dir).join(current, "respondent_id")


def _confusion_and_auc(scored: DataFrame, groups: list[str]) -> DataFrame:
    return ev.confusion_and_auc(scored, groups).select(
        *groups, "tp", "tn", "fp", "fn", ev.accuracy().alias("accuracy"), "auc_roc")


def metrics_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and AUC per run and survey region of the respondent's current row."""
    scored = _scores_with_current(spark, tables_dir, ["site_code"])
    scored = attach_site(scored, read_table(spark, tables_dir, "sites"))
    return _confusion_and_auc(scored, ["run_id", "region"])


def metrics_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and AUC per run and matched site of the respondent's current row
    (unmatched or missing codes form one group with site_code NULL)."""
    scored = scored_rows(spark, tables_dir).join(_current_site(spark, tables_dir), "respondent_id")
    return _confusion_and_auc(scored, ["run_id", "site_code"])


def _current_site(spark, tables_dir) -> DataFrame:
    responses = read_table(spark, tables_dir, "survey_responses").select("respondent_id", "revision", "site_code")
    current = latest_revision(responses).drop("revision")
    matched = attach_site(current, read_table(spark, tables_dir, "sites"))
    return matched.select("respondent_id", F.col("site").alias("site_code"))


def metrics_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and AUC per run and survey year of the respondent's current row."""
    scored = _scores_with_current(spark, tables_dir, ["survey_year"])
    return _confusion_and_auc(scored, ["run_id", "survey_year"])


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked by exact AUC (equal AUC shares a rank), with accuracy and weighted F1."""
    scored = scored_rows(spark, tables_dir)
    conf = ev.confusion_and_auc(scored, RUN).select(
        "run_id", "auc_roc", ev.accuracy().alias("accuracy"), ev.weighted_f1().alias("weighted_f1"))
    runs = _runs(spark, tables_dir).select("run_id", "algorithm")
    board = conf.join(runs, "run_id", "left")
    # One row per run: the ranking window covers the (small) list of runs, not scored rows.
    rank = F.rank().over(Window.orderBy(F.col("auc_roc").desc_nulls_last())).cast("int")
    return board.select("run_id", "algorithm", "auc_roc", "accuracy", "weighted_f1", rank.alias("rank"))


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always guessing the majority label, beside the run's own accuracy."""
    scored = scored_rows(spark, tables_dir)
    y, p = F.col("label"), F.col("prediction")
    agg = scored.groupBy("run_id").agg(
        F.count("*").alias("n"), F.count_if(y == 1).alias("ones"), F.count_if(y == 0).alias("zeros"),
        F.count_if((p == y) & y.isin(0.0, 1.0)).alias("correct"),
        F.count_if(p.isin(0.0, 1.0) & y.isin(0.0, 1.0)).alias("counted"))
    majority = F.when(F.col("ones") > F.col("zeros"), F.lit(1.0)).otherwise(F.lit(0.0))
    base = safe_ratio(F.greatest("ones", "zeros"), F.col("ones") + F.col("zeros"), default=None)
    acc = safe_ratio(F.col("correct"), F.col("counted"), default=None)
    return agg.select("run_id", majority.alias("majority_label"), base.alias("baseline_accuracy"),
                      acc.alias("accuracy"), (acc - base).alias("gain"))


def _run_respondent(scored: DataFrame) -> DataFrame:
    """Per (run, respondent): the run's prediction when its rows agree, and whether it was wrong."""
    return (scored.groupBy("run_id", "respondent_id")
            .agg(F.min("prediction").alias("pmin"), F.max("prediction").alias("pmax"),
                 F.max((F.col("prediction") != F.col("label")).cast("int")).alias("wrong"),
                 F.min("probability").alias("qmin"), F.max("probability").alias("qmax")))


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of runs, shared respondents, how many they classify differently, and how
    many both misclassify."""
    per = _run_respondent(scored_rows(spark, tables_dir)).where(F.col("pmin") == F.col("pmax"))
    return paired.run_pairs(per, KEY, "pmin", "wrong").groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.count("*").alias("shared"), F.count_if(F.col("a.pmin") != F.col("b.pmin")).alias("disagree"),
        F.count_if((F.col("a.wrong") == 1) & (F.col("b.wrong") == 1)).alias("both_wrong"))


def node_count_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per algorithm, compare its 1-node run with its 2-node run on the respondents both scored."""
    scored = scored_rows(spark, tables_dir)
    runs = _runs(spark, tables_dir)
    per = _run_respondent(scored).join(runs, "run_id")
    one = per.where(F.col("nodes") == 1).select(
        "algorithm", "respondent_id", *[F.col(c).alias(f"a_{c}") for c in ("pmin", "pmax", "qmin", "qmax")])
    two = per.where(F.col("nodes") == 2).select(
        "algorithm", "respondent_id", *[F.col(c).alias(f"b_{c}") for c in ("pmin", "pmax", "qmin", "qmax")])
    both = one.join(two, ["algorithm", "respondent_id"])
    same = ((F.col("a_pmin") == F.col("a_pmax")) & (F.col("b_pmin") == F.col("b_pmax"))
            & (F.col("a_pmin") == F.col("b_pmin")))
    gap = F.greatest(F.abs(F.col("a_qmax") - F.col("b_qmin")), F.abs(F.col("b_qmax") - F.col("a_qmin")))
    found = both.groupBy("algorithm").agg(
        F.count("*").alias("shared"), F.count_if(same).alias("same_prediction"), F.max(gap).alias("gap"))
    # Two runs that share no respondent are compared as well.
    ran = per.groupBy("algorithm").agg(F.count_if(F.col("nodes") == 1).alias("one"), F.count_if(F.col("nodes") == 2).alias("two"))
    return ran.where("one > 0 and two > 0").join(found, "algorithm", "left").select(
        "algorithm", F.coalesce("shared", F.lit(0)).cast("long").alias("shared"),
        F.coalesce("same_prediction", F.lit(0)).cast("long").alias("same_prediction"),
        F.coalesce("gap", F.lit(0.0)).alias("max_probability_gap"))


def orphan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scored rows whose respondent has no survey row at all (an anti join)."""
    scores = read_table(spark, tables_dir, "model_scores").select("score_id", "run_id", "respondent_id")
    # Distinct ids first: a respondent with many rows collapses before the join shuffle.
    known = read_table(spark, tables_dir, "survey_responses").select("respondent_id").distinct()
    return scores.join(known, "respondent_id", "left_anti").dropDuplicates(["score_id"]).select(
        "score_id", "run_id", "respondent_id")


def auc_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of model runs, whether their AUCs differ by more than chance on the respondents both scored."""
    ranked = scored_rows(spark, tables_dir).where(F.col("label").isin(0.0, 1.0) & F.col("raw_score").isNotNull() & ~F.isnan("raw_score"))
    return paired.auc_differences(ranked.select("run_id", KEY, "label", "raw_score"), KEY)


def recalibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct each run's probabilities to observed rates: learned on validation respondents, applied to test ones.

    The correction is the isotonic regression of the label on the raw score, interpolated between
    scores. Equal scores are averaged before the fit. One row per scored test respondent: score_id, run_id, respondent_id, probability
    and calibrated_probability, NULL for a run without labelled validation rows.
    """
    score = F.col("raw_score")
    rows = read_table(spark, tables_dir, "model_scores").where(score.isNotNull() & ~F.isnan(score) & (F.abs(score) < float("inf")))
    rows = rows.dropDuplicates(["score_id"]).withColumn("split", split_name(split_bucket(KEY)))
    learned = materialize(rows.where((F.col("split") == "validation") & F.col("label").isin(0.0, 1.0)).groupBy("run_id", "raw_score").agg(
        F.avg("label").alias("rate"), F.count("*").cast("double").alias("n")))
    runs = [r["run_id"] for r in learned.select("run_id").distinct().collect()]
    tested = materialize(rows.where("split = 'test'").select("score_id", "run_id", KEY, "probability", "raw_score"))
    fitted = IsotonicRegression(featuresCol="raw_score", labelCol="rate", weightCol="n", predictionCol="calibrated_probability")
    parts = [fitted.fit(learned.where(F.col("run_id") == run)).transform(tested.where(F.col("run_id") == run)) for run in runs]
    parts.append(tested.where(~F.col("run_id").isin(runs)).withColumn("calibrated_probability", F.lit(None).cast("double")))
    return reduce(DataFrame.unionAll, parts).drop("raw_score")


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

SCORED_CTE = """scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
confusion AS (
  SELECT run_id,
         count(*) FILTER (WHERE prediction = 1 AND label = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE prediction = 0 AND label = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE prediction = 1 AND label = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1)::BIGINT AS fn
  FROM scored GROUP BY run_id),
terms AS (
  SELECT *, tp + tn + fp + fn AS n,
    coalesce((tp + fn)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS w1,
    coalesce((tn + fp)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS w0,
    coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1,
    coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0,
    coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
    coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0
  FROM confusion)"""

AUC_CTE = """usable AS (SELECT run_id, raw_score, label FROM scored
            WHERE raw_score IS NOT NULL AND NOT isnan(raw_score) AND label IN (0, 1)),
score_counts AS (SELECT run_id, raw_score, count(*) FILTER (WHERE label = 1) AS pos,
                        count(*) FILTER (WHERE label = 0) AS neg FROM usable GROUP BY run_id, raw_score),
below AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY raw_score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM score_counts),
auc_parts AS (SELECT run_id, sum(pos * (neg_below + neg / 2.0))::DOUBLE AS num,
                     sum(pos)::DOUBLE AS p, sum(neg)::DOUBLE AS n FROM below GROUP BY run_id),
auc AS (SELECT r.run_id, CASE WHEN coalesce(a.p, 0) = 0 THEN 0.0 WHEN coalesce(a.n, 0) = 0 THEN 1.0
                              ELSE a.num / (a.p * a.n) END AS auc_roc
        FROM (SELECT DISTINCT run_id FROM scored) r LEFT JOIN auc_parts a USING (run_id))"""

CONFUSION_MATRIX_SQL = f"WITH {SCORED_CTE} SELECT run_id, tp, tn, fp, fn FROM confusion"
ACCURACY_SQL = f"WITH {SCORED_CTE} SELECT run_id, (tp + tn)::DOUBLE / nullif(n, 0) AS accuracy FROM terms"
WEIGHTED_PRECISION_SQL = f"WITH {SCORED_CTE} SELECT run_id, w0 * p0 + w1 * p1 AS weighted_precision FROM terms"
WEIGHTED_RECALL_SQL = f"WITH {SCORED_CTE} SELECT run_id, w0 * r0 + w1 * r1 AS weighted_recall FROM terms"
WEIGHTED_F1_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0)
             + w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS weighted_f1 FROM terms"""
SENSITIVITY_SQL = f"WITH {SCORED_CTE} SELECT run_id, r1 AS sensitivity FROM terms"
SPECIFICITY_SQL = f"WITH {SCORED_CTE} SELECT run_id, r0 AS specificity FROM terms"
AUC_ROC_SQL = f"WITH {SCORED_CTE}, {AUC_CTE} SELECT run_id, auc_roc FROM auc"

METRICS_REPORT_SQL = f"""WITH {SCORED_CTE}, {AUC_CTE}
SELECT t.run_id, e.algorithm, e.nodes, (tp + tn)::DOUBLE / nullif(n, 0) AS accuracy, a.auc_roc,
       w0 * p0 + w1 * p1 AS precision, w0 * r0 + w1 * r1 AS recall,
       w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) + w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
       r1 AS sensitivity, r0 AS specificity,
       {{'TP': tp, 'TN': tn, 'FP': fp, 'FN': fn}} AS confusion,
       CASE WHEN e.algorithm = 'mlp' THEN '{MLP_ARCHITECTURE}' END AS network_architecture
FROM terms t LEFT JOIN auc a USING (run_id) LEFT JOIN experiment_runs e USING (run_id)"""

ROC_CURVE_SQL = f"""WITH {SCORED_CTE}, {AUC_CTE},
tot AS (SELECT run_id, sum(pos) AS p, sum(neg) AS n FROM score_counts GROUP BY run_id),
cum AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY run_id ORDER BY raw_score
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below FROM below)
SELECT c.run_id, c.raw_score AS threshold,
       coalesce((t.p - c.pos_below)::DOUBLE / nullif(t.p, 0), 0) AS tpr,
       coalesce((t.n - c.neg_below)::DOUBLE / nullif(t.n, 0), 0) AS fpr
FROM cum c JOIN tot t USING (run_id)"""

THRESHOLD_SWEEP_SQL = """WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
th AS (SELECT k / 20 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT s.run_id, th.threshold,
        count(*) FILTER (WHERE probability >= threshold AND label = 1)::BIGINT AS tp,
        count(*) FILTER (WHERE NOT coalesce(probability >= threshold, false) AND label = 0)::BIGINT AS tn,
        count(*) FILTER (WHERE probability >= threshold AND label = 0)::BIGINT AS fp,
        count(*) FILTER (WHERE NOT coalesce(probability >= threshold, false) AND label = 1)::BIGINT AS fn
      FROM scored s, th GROUP BY s.run_id, th.threshold)
SELECT run_id, threshold, tp, tn, fp, fn,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS sensitivity,
       coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS specificity FROM c"""

CALIBRATION_BINS_SQL = """WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL)
SELECT run_id, least(floor(probability * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS row_count,
       sum(probability::DECIMAL(30, 10))::DOUBLE / count(*)::DOUBLE AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS observed_rate
FROM scored WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY ALL"""

OUTCOME_ROWS_SQL = """SELECT DISTINCT score_id, respondent_id, label, prediction, raw_score FROM model_scores
WHERE run_id = 'lr_1vm' AND prediction = 1 AND label = 1"""

MODEL_LEADERBOARD_SQL = f"""WITH {SCORED_CTE}, {AUC_CTE},
b AS (SELECT t.run_id, e.algorithm, a.auc_roc, (tp + tn)::DOUBLE / nullif(n, 0) AS accuracy,
             w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) + w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS weighted_f1
      FROM terms t LEFT JOIN auc a USING (run_id) LEFT JOIN experiment_runs e USING (run_id))
SELECT run_id, algorithm, auc_roc, accuracy, weighted_f1,
       (rank() OVER (ORDER BY auc_roc DESC NULLS LAST))::INTEGER AS rank FROM b"""

MAJORITY_CLASS_BASELINE_SQL = """WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
a AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS ones, count(*) FILTER (WHERE label = 0) AS zeros,
             count(*) FILTER (WHERE prediction = label AND label IN (0, 1)) AS correct,
             count(*) FILTER (WHERE prediction IN (0, 1) AND label IN (0, 1)) AS counted
      FROM scored GROUP BY run_id)
SELECT run_id, CASE WHEN ones > zeros THEN 1.0 ELSE 0.0 END::DOUBLE AS majority_label,
       greatest(ones, zeros)::DOUBLE / nullif(ones + zeros, 0) AS baseline_accuracy,
       correct::DOUBLE / nullif(counted, 0) AS accuracy,
       correct::DOUBLE / nullif(counted, 0) - greatest(ones, zeros)::DOUBLE / nullif(ones + zeros, 0) AS gain
FROM a"""

CURRENT_CTE = """current_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY respondent_id
                 ORDER BY revision DESC) AS rn FROM survey_responses) WHERE rn = 1)"""

SITES_CTE = """site_keys AS (SELECT upper(replace(regexp_replace(site_code, '^\\s+|\\s+$', '', 'g'), '-', '')) AS k,
                      min(site_code) AS site, min(region) AS region FROM sites GROUP BY 1)"""


def _group_metrics_sql(group_expr: str, group_name: str, join_sites: bool) -> str:
    site_join = ("LEFT JOIN site_keys k ON upper(replace(regexp_replace(c.site_code, '^\\s+|\\s+$', '', 'g'), '-', '')) = k.k"
                 if join_sites else "")
    sites_cte = f", {SITES_CTE}" if join_sites else ""
    return f"""WITH scored0 AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL), {CURRENT_CTE}{sites_cte},
g AS (SELECT s.*, {group_expr} AS grp FROM scored0 s JOIN current_rows c USING (respondent_id) {site_join}),
conf AS (SELECT run_id, grp,
          count(*) FILTER (WHERE prediction = 1 AND label = 1)::BIGINT AS tp,
          count(*) FILTER (WHERE prediction = 0 AND label = 0)::BIGINT AS tn,
          count(*) FILTER (WHERE prediction = 1 AND label = 0)::BIGINT AS fp,
          count(*) FILTER (WHERE prediction = 0 AND label = 1)::BIGINT AS fn FROM g GROUP BY run_id, grp),
sc AS (SELECT run_id, grp, raw_score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM g WHERE raw_score IS NOT NULL AND NOT isnan(raw_score) AND label IN (0, 1) GROUP BY ALL),
bl AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, grp ORDER BY raw_score
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM sc),
ap AS (SELECT run_id, grp, sum(pos * (nb + neg / 2.0))::DOUBLE AS num, sum(pos)::DOUBLE AS p, sum(neg)::DOUBLE AS n
       FROM bl GROUP BY ALL)
SELECT c.run_id, c.grp AS {group_name}, tp, tn, fp, fn, (tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0) AS accuracy,
       CASE WHEN coalesce(a.p, 0) = 0 THEN 0.0 WHEN coalesce(a.n, 0) = 0 THEN 1.0 ELSE a.num / (a.p * a.n) END AS auc_roc
FROM conf c LEFT JOIN ap a ON c.run_id = a.run_id AND c.grp IS NOT DISTINCT FROM a.grp"""


METRICS_BY_REGION_SQL = _group_metrics_sql("k.region", "region", True)
METRICS_BY_YEAR_SQL = _group_metrics_sql("c.survey_year", "survey_year", False)
METRICS_BY_SITE_SQL = _group_metrics_sql("k.site", "site_code", True)

NODE_COUNT_CONSISTENCY_SQL = """WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
per AS (SELECT e.algorithm, e.nodes, s.respondent_id, min(prediction) AS pmin, max(prediction) AS pmax,
               min(probability) AS qmin, max(probability) AS qmax
        FROM scored s JOIN experiment_runs e USING (run_id) GROUP BY ALL)
SELECT a.algorithm, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE a.pmin = a.pmax AND b.pmin = b.pmax AND a.pmin = b.pmin)::BIGINT AS same_prediction,
       coalesce(max(greatest(abs(a.qmax - b.qmin), abs(b.qmax - a.qmin))), 0.0) AS max_probability_gap
FROM per a JOIN per b ON a.algorithm = b.algorithm AND a.respondent_id = b.respondent_id AND a.nodes = 1 AND b.nodes = 2
GROUP BY a.algorithm"""

MODEL_DISAGREEMENT_SQL = """WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE label IS NOT NULL),
per AS (SELECT run_id, respondent_id, min(prediction) AS p, max((prediction <> label)::INTEGER) AS w
        FROM scored GROUP BY ALL HAVING min(prediction) = max(prediction))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE a.p <> b.p)::BIGINT AS disagree,
       count(*) FILTER (WHERE a.w = 1 AND b.w = 1)::BIGINT AS both_wrong
FROM per a JOIN per b ON a.respondent_id = b.respondent_id AND a.run_id < b.run_id GROUP BY ALL"""

ORPHAN_SCORES_SQL = """SELECT DISTINCT score_id, run_id, respondent_id FROM model_scores m
WHERE NOT EXISTS (SELECT 1 FROM survey_responses s WHERE s.respondent_id = m.respondent_id)"""

AUC_DIFFERENCES_SQL = """WITH once AS (SELECT run_id, respondent_id, any_value(label) AS label, any_value(raw_score) AS score
    FROM (SELECT DISTINCT score_id, run_id, respondent_id, label, raw_score FROM model_scores)
    WHERE label IN (0, 1) AND NOT isnan(raw_score) GROUP BY ALL HAVING count(*) = 1),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.label, a.score AS score_a, b.score AS score_b
    FROM once a JOIN once b ON a.respondent_id = b.respondent_id AND a.label = b.label AND a.run_id < b.run_id),
places AS (SELECT *, count(*) FILTER (label = 1) OVER p AS positives, count(*) FILTER (label = 0) OVER p AS negatives,
    (count(*) FILTER (label = 0) OVER a + coalesce(count(*) FILTER (label = 0) OVER a_below, 0)) / 2 AS neg_a,
    (count(*) FILTER (label = 0) OVER b + coalesce(count(*) FILTER (label = 0) OVER b_below, 0)) / 2 AS neg_b,
    (count(*) FILTER (label = 1) OVER a + coalesce(count(*) FILTER (label = 1) OVER a_below, 0)) / 2 AS pos_a,
    (count(*) FILTER (label = 1) OVER b + coalesce(count(*) FILTER (label = 1) OVER b_below, 0)) / 2 AS pos_b
    FROM pairs WINDOW p AS (PARTITION BY run_a, run_b),
        a AS (PARTITION BY run_a, run_b ORDER BY score_a RANGE UNBOUNDED PRECEDING),
        b AS (PARTITION BY run_a, run_b ORDER BY score_b RANGE UNBOUNDED PRECEDING),
        a_below AS (PARTITION BY run_a, run_b ORDER BY score_a RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        b_below AS (PARTITION BY run_a, run_b ORDER BY score_b RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)),
measured AS (SELECT run_a, run_b, positives, negatives, avg(neg_a / negatives) FILTER (label = 1) AS auc_a,
    avg(neg_b / negatives) FILTER (label = 1) AS auc_b,
    sqrt(var_samp((neg_a - neg_b) / negatives) FILTER (label = 1) / positives
        + var_samp((pos_a - pos_b) / positives) FILTER (label = 0) / negatives) AS standard_error
    FROM places WHERE positives >= 2 AND negatives >= 2 GROUP BY run_a, run_b, positives, negatives)
SELECT *, CASE WHEN standard_error > 0 THEN (auc_a - auc_b) / standard_error END AS z,
    CASE WHEN standard_error > 0 THEN abs(auc_a - auc_b) / standard_error > 1.96 END AS differs FROM measured"""
