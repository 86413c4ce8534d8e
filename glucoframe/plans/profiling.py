"""Profiling reports over the raw and current survey rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucoframe.functions.columns import KEY, LABEL, features_present, split_bucket, split_name
from glucoframe.operators import profile as pr
from glucoframe.operators.sites import attach_site
from glucoframe.plans import sqlparts as q
from glucoframe.plans.common import codebook, current_rows, feature_names, responses, valid_current
from glucoframe.sources.tables import read_table, table_path


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count, column count (label included) and feature count of the survey table."""
    raw = responses(spark, tables_dir)
    # Columns as stored (read from the file footers), not only those of the declared schema.
    stored_columns = len(spark.read.parquet(table_path(tables_dir, "survey_responses")).columns)
    n_features = len(codebook(spark, tables_dir).features)
    return raw.agg(F.count("*").cast("long").alias("row_count")).select(
        "row_count", F.lit(stored_columns).cast("int").alias("column_count"),
        F.lit(n_features).cast("int").alias("feature_count"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows by (respondent_id, revision), all columns (a top-n, not a sort)."""
    return responses(spark, tables_dir).orderBy(KEY, "revision").limit(n)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per label value; NULL and NaN are groups of their own."""
    return (responses(spark, tables_dir).groupBy(F.col(LABEL).alias("label"))
            .agg(F.count("*").cast("long").alias("row_count")))


def labelled_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as (key, revision, label, features in codebook order), values unchanged."""
    feats = codebook(spark, tables_dir).feature_names
    return responses(spark, tables_dir).select(
        KEY, "revision", F.col(LABEL).alias("label"),
        F.array(*[F.col(f).cast("double") for f in feats]).alias("features"))


def drop_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose features are all present (not NULL, not NaN); all columns kept."""
    feats = codebook(spark, tables_dir).feature_names
    return responses(spark, tables_dir).where(features_present(feats))


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean and sample sd of each feature over valid current rows (the scaler's inputs)."""
    cb = codebook(spark, tables_dir)
    valid = valid_current(spark, tables_dir, features=cb.feature_names)
    return pr.feature_moments(valid, cb.feature_names, [e.position for e in cb.features]).select(
        "feature", "position", "n", "mean", "sd")


def feature_moments_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean and sample sd of each feature per survey year, over valid current rows."""
    cb = codebook(spark, tables_dir)
    valid = valid_current(spark, tables_dir, ["survey_year"], features=cb.feature_names)
    return pr.feature_moments(valid, cb.feature_names, by=["survey_year"]).select(
        "survey_year", "feature", "n", "mean", "sd")


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by absolute value."""
    cb = codebook(spark, tables_dir)
    valid = valid_current(spark, tables_dir, features=cb.feature_names)
    corr = pr.feature_label_correlation(valid, cb.feature_names)
    # The ranking window spans one row per feature.
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col("position"))
    return corr.select("feature", "correlation", F.row_number().over(order).cast("int").alias("rank"))


def positive_rate_by_feature_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows and diabetes share for every (feature, stored value)."""
    cb = codebook(spark, tables_dir)
    valid = valid_current(spark, tables_dir, features=cb.feature_names)
    long = pr.feature_values_long(valid, cb.feature_names, keep=[LABEL])
    return long.groupBy("feature", "value").agg(
        *pr.rate_columns(F.count_if(F.col(LABEL) == 1), F.count("*")))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each feature over valid current rows."""
    cb = codebook(spark, tables_dir)
    valid = valid_current(spark, tables_dir, features=cb.feature_names)
    return pr.approx_quartiles(valid, cb.feature_names)


def class_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows, positives and positive rate per survey year."""
    valid = valid_current(spark, tables_dir, ["survey_year"])
    return valid.groupBy("survey_year").agg(*pr.rate_columns(F.count_if(F.col(LABEL) == 1), F.count("*")))


def class_distribution_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows, positives and positive rate per region and matched site."""
    valid = valid_current(spark, tables_dir, ["site_code"])
    matched = attach_site(valid, read_table(spark, tables_dir, "sites"))
    return (matched.groupBy("region", F.col("site").alias("site_code"))
            .agg(*pr.rate_columns(F.count_if(F.col(LABEL) == 1), F.count("*"))))


def keyed_splits(spark: SparkSession, tables_dir: str, columns=(), seed: int = 42,
                 weights=(0.7, 0.15, 0.15)) -> DataFrame:
    """Valid current rows with their keyed split bucket and split name."""
    valid = valid_current(spark, tables_dir, columns)
    return (valid.withColumn("bucket", split_bucket(KEY, seed))
            .withColumn("split", split_name("bucket", weights)))


def split_feature_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean and sample sd of each raw feature per keyed split, to confirm the unstratified
    split keeps the feature distributions as well as the class balance."""
    feats = codebook(spark, tables_dir).feature_names
    rows = keyed_splits(spark, tables_dir)
    return pr.feature_moments(rows, feats, by=["split"]).select("split", "feature", "n", "mean", "sd")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features (in codebook order, a before b) over valid
    current rows, NULL when either feature is constant: collinear indicators show here before
    they destabilise an unregularised logistic regression. One aggregate pass for all pairs."""
    feats = codebook(spark, tables_dir).feature_names
    valid = valid_current(spark, tables_dir, features=feats)
    return pr.pairwise_correlation(valid, feats)


def split_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid current respondent's bucket and split, from a hash of seed and key only."""
    return keyed_splits(spark, tables_dir).select(KEY, "bucket", "split")


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows per keyed split."""
    return keyed_splits(spark, tables_dir).groupBy("split").agg(F.count("*").cast("long").alias("row_count"))


def split_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives and positive rate per keyed split."""
    return (keyed_splits(spark, tables_dir).groupBy("split")
            .agg(*pr.rate_columns(F.count_if(F.col(LABEL) == 1), F.count("*"))))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows with every feature present, packed into a raw feature array (label unchecked)."""
    feats = codebook(spark, tables_dir).feature_names
    cur = current_rows(spark, tables_dir, [LABEL, *feats]).where(features_present(feats))
    return cur.select(KEY, F.col(LABEL).alias("label"),
                      F.array(*[F.col(f).cast("double") for f in feats]).alias("features"))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows with features centred and scaled over all valid current rows."""
    from glucoframe.operators.features import fit_scaler

    feats = codebook(spark, tables_dir).feature_names
    valid = valid_current(spark, tables_dir, features=feats)
    scaler = fit_scaler(valid, feats)
    return valid.select(KEY, F.col(LABEL).alias("label"), scaler.scaled_array().alias("features"))


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each split have answers that the train split holds too, and what such repeats allow.

    One row per split: row_count, seen_in_train (rows with the same 21 answers as another respondent
    of the train split), conflicting (rows whose answers occur with both labels in the split) and
    best_accuracy (what the best rule over the answers alone would reach on the split).
    """
    features = feature_names(spark, tables_dir)
    rows = valid_current(spark, tables_dir, features=features).withColumn("split", split_name(split_bucket(KEY)))
    counts = rows.groupBy(*features, "split").agg(F.count_if(F.col(LABEL) == 1).alias("ones"), F.count_if(F.col(LABEL) == 0).alias("zeros"))
    # One row per distinct answers, with the counts of its few splits.
    n = F.col("c.ones") + F.col("c.zeros")
    answers = counts.groupBy(*features).agg(
        F.collect_list(F.struct("split", "ones", "zeros")).alias("splits"),
        F.sum(F.when(F.col("split") == "train", F.col("ones") + F.col("zeros")).otherwise(0)).alias("trained"))
    seen = F.col("trained") > F.when(F.col("c.split") == "train", 1).otherwise(0)
    return answers.select("trained", F.explode("splits").alias("c")).groupBy("c.split").agg(
        F.sum(n).alias("row_count"), F.sum(F.when(seen, n).otherwise(0)).alias("seen_in_train"),
        F.sum(F.when((F.col("c.ones") > 0) & (F.col("c.zeros") > 0), n).otherwise(0)).alias("conflicting"),
        (F.sum(F.greatest("c.ones", "c.zeros")) / F.sum(n)).alias("best_accuracy"))


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

TABLE_SHAPE_SQL = """SELECT (SELECT count(*) FROM survey_responses)::BIGINT AS row_count,
  (SELECT count(*) FROM (DESCRIBE survey_responses))::INTEGER AS column_count,
  (SELECT count(*) FROM feature_codebook WHERE role = 'feature')::INTEGER AS feature_count"""

PREVIEW_ROWS_SQL = "SELECT * FROM survey_responses ORDER BY respondent_id, revision LIMIT 5"

CLASS_DISTRIBUTION_SQL = f"SELECT {LABEL} AS label, count(*)::BIGINT AS row_count FROM survey_responses GROUP BY 1"

LABELLED_PROJECTION_SQL = f"""SELECT respondent_id, revision, {LABEL} AS label, {q.FEATURE_ARRAY} AS features
FROM survey_responses"""

DROP_INVALID_ROWS_SQL = f"SELECT * FROM survey_responses WHERE {q.PRESENT}"

FEATURE_MOMENTS_SQL = f"""WITH {q.VALID}, fv AS ({q.feature_rows('valid')})
SELECT feature, position::INTEGER AS position, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM fv GROUP BY feature, position"""

FEATURE_MOMENTS_BY_YEAR_SQL = f"""WITH {q.VALID}, fv AS ({q.feature_rows('valid', ', survey_year')})
SELECT survey_year, feature, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd
FROM fv GROUP BY survey_year, feature"""

FEATURE_LABEL_CORRELATION_SQL = f"""WITH {q.VALID}, fv AS ({q.feature_rows('valid', f', {LABEL}::DOUBLE AS y')}),
c AS (SELECT feature, position, CASE WHEN var_pop(value) > 0 AND var_pop(y) > 0 THEN corr(value, y) END AS correlation
      FROM fv GROUP BY feature, position)
SELECT feature, correlation, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, position))::INTEGER AS rank
FROM c"""

POSITIVE_RATE_BY_FEATURE_VALUE_SQL = f"""WITH {q.VALID}, fv AS ({q.feature_rows('valid', f', {LABEL} AS y')})
SELECT feature, value, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE y = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) AS positive_rate
FROM fv GROUP BY feature, value"""

CLASS_DISTRIBUTION_BY_YEAR_SQL = f"""WITH {q.VALID}
SELECT survey_year, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {LABEL} = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE {LABEL} = 1))::DOUBLE / count(*) AS positive_rate
FROM valid GROUP BY survey_year"""

CLASS_DISTRIBUTION_BY_REGION_SQL = f"""WITH {q.VALID}, {q.SITES}
SELECT k.region, k.site AS site_code, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE {LABEL} = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE {LABEL} = 1))::DOUBLE / count(*) AS positive_rate
FROM valid v LEFT JOIN site_keys k ON {q.site_key('v.site_code')} = k.k GROUP BY 1, 2"""

SPLIT_ASSIGNMENT_SQL = f"""WITH {q.VALID}
SELECT respondent_id, {q.BUCKET} AS bucket, {q.SPLIT} AS split FROM valid"""

SPLIT_SIZES_SQL = f"""WITH {q.VALID}
SELECT {q.SPLIT} AS split, count(*)::BIGINT AS row_count FROM valid GROUP BY 1"""

SPLIT_CLASS_BALANCE_SQL = f"""WITH {q.VALID}
SELECT {q.SPLIT} AS split, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {LABEL} = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE {LABEL} = 1))::DOUBLE / count(*) AS positive_rate FROM valid GROUP BY 1"""

ASSEMBLE_FEATURES_SQL = f"""WITH {q.CURRENT}
SELECT respondent_id, {LABEL} AS label, {q.FEATURE_ARRAY} AS features FROM current_rows WHERE {q.PRESENT}"""

_STATS = ", ".join(f"avg({f}) AS m{i}, stddev_samp({f}) AS s{i}" for i, f in enumerate(q.FEATURES))
_SCALED = "[" + ", ".join(
    f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE ({f} - m{i}) / s{i} END"
    for i, f in enumerate(q.FEATURES)) + "]"

STANDARDIZE_FEATURES_SQL = f"""WITH {q.VALID}, st AS (SELECT {_STATS} FROM valid)
SELECT respondent_id, {LABEL} AS label, {_SCALED} AS features FROM valid, st"""

SPLIT_FEATURE_BALANCE_SQL = f"""WITH {q.VALID}, fv AS ({q.feature_rows('valid', f', {q.SPLIT} AS split')})
SELECT split, feature, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd FROM fv GROUP BY split, feature"""


def _pairs_sql() -> str:
    feats = q.FEATURES
    parts = []
    for i, a in enumerate(feats):
        for b in feats[i + 1:]:
            parts.append(f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
  CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS correlation FROM valid""")
    return f"WITH {q.VALID} " + "\nUNION ALL ".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = _pairs_sql()

_ANSWERS = ", ".join(f"{f} + 0.0" for f in q.FEATURES)
SPLIT_OVERLAP_SQL = f"""WITH {q.VALID},
rows AS (SELECT {q.SPLIT} AS split, {LABEL} AS label, hash({_ANSWERS}) AS answers FROM valid),
counts AS (SELECT split, answers, count(*) AS n, count(*) FILTER (label = 1) AS ones FROM rows GROUP BY ALL)
SELECT c.split, sum(c.n)::BIGINT AS row_count,
    sum(CASE WHEN coalesce(t.n, 0) > (c.split = 'train')::INT THEN c.n ELSE 0 END)::BIGINT AS seen_in_train,
    sum(CASE WHEN c.ones BETWEEN 1 AND c.n - 1 THEN c.n ELSE 0 END)::BIGINT AS conflicting,
    sum(greatest(c.ones, c.n - c.ones)) / sum(c.n) AS best_accuracy
FROM counts c LEFT JOIN counts t ON t.split = 'train' AND t.answers = c.answers GROUP BY c.split"""
