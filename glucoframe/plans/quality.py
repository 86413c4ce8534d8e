"""Data-quality reports and curation of the survey table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.functions.columns import utc_date, KEY, LABEL
from glucoframe.operators import quality as qa
from glucoframe.operators.current import latest_revision
from glucoframe.operators.sites import attach_site
from glucoframe.plans import sqlparts as q
from glucoframe.plans.common import codebook, responses
from glucoframe.sources.tables import job_root, read_table


def codebook_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per codebook column, stored rows that are null, NaN, coded, out of range, fractional or ok.

    Each row yields one (column, outcome) pair per codebook column; the pairs are counted with a
    partial aggregate fused to the explode, so only (column, outcome) counts are shuffled. The
    final pivot runs over at most 22 x 6 rows.
    """
    cb = codebook(spark, tables_dir)
    raw = responses(spark, tables_dir)
    pairs = F.array(*[F.struct(F.lit(e.column_name).alias("column_name"),
                               F.coalesce(qa.violation(e), F.lit("ok")).alias("outcome"))
                      for e in cb.entries])
    counts = (raw.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.outcome")
              .agg(F.count("*").alias("n")))
    names = {"null": "nulls", "nan": "nans", "coded": "coded", "out_of_range": "out_of_range",
             "fractional": "fractional", "ok": "ok"}
    return counts.groupBy("column_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("outcome") == c, F.col("n"))), F.lit(0)).cast("long").alias(out)
          for c, out in names.items()])


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows (all columns) with the first codebook rule they break, NULL when clean."""
    cb = codebook(spark, tables_dir)
    cur = latest_revision(responses(spark, tables_dir))
    return cur.withColumn("reason", qa.first_violation(cb.checked_columns))


def quarantine_invalid_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split current rows into a curated table of clean rows and a quarantine of tagged rows.

    Both tables are written under the job folder in one pass over the checked rows; the
    quarantine (respondent, revision, reason) is returned.
    """
    root = job_root(spark, tables_dir, out_dir)
    checked = quarantine_reasons(spark, tables_dir)
    (checked.withColumn("_table", F.when(F.col("reason").isNull(), "curated").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("_table").parquet(f"{root}/survey_checked"))
    stored = spark.read.parquet(f"{root}/survey_checked")
    return stored.where(F.col("_table") == "quarantine").select(KEY, "revision", "reason")


def responses_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct respondents per matched site (unmatched codes form one group)."""
    raw = responses(spark, tables_dir).select(KEY, "site_code")
    matched = attach_site(raw, read_table(spark, tables_dir, "sites"))
    return matched.groupBy(F.col("site").alias("site_code"), "region").agg(
        F.count("*").cast("long").alias("row_count"), F.countDistinct(KEY).cast("long").alias("respondents"))


def approx_respondents_per_site(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondents per matched site, from a HyperLogLog++ sketch."""
    raw = responses(spark, tables_dir).select(KEY, "site_code")
    matched = attach_site(raw, read_table(spark, tables_dir, "sites"))
    return matched.groupBy(F.col("site").alias("site_code")).agg(
        F.approx_count_distinct(KEY, rsd).cast("long").alias("respondents"))


DAY_MICROS = 86_400 * 1_000_000


def late_arrivals_by_site_month(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Rows, late rows (received more than ``late_days`` after the interview) and the longest
    delay in whole days, per matched site and interview month."""
    raw = responses(spark, tables_dir).select("site_code", "interviewed_at", "received_at")
    matched = attach_site(raw, read_table(spark, tables_dir, "sites"))
    delay = F.unix_micros("received_at") - F.unix_micros("interviewed_at")
    return (matched.withColumn("_delay", delay)
            .groupBy(F.col("site").alias("site_code"),
                     F.trunc(utc_date("interviewed_at"), "month").alias("month"))
            .agg(F.count("*").cast("long").alias("row_count"),
                 F.count_if(F.col("_delay") > F.lit(late_days * DAY_MICROS)).cast("long").alias("late_count"),
                 F.floor(F.max("_delay") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days")))


def correction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site of first submission: respondents, corrected respondents, and corrections that
    changed the label. One aggregate per respondent (min_by / max_by), then one per site."""
    raw = responses(spark, tables_dir).select(KEY, "revision", "site_code", LABEL)
    per = raw.groupBy(KEY).agg(
        F.min("revision").alias("lo"), F.max("revision").alias("hi"),
        F.min_by(F.struct("site_code", LABEL), "revision").alias("first"),
        F.max_by(F.col(LABEL), "revision").alias("last_label"))
    per = per.select(KEY, (F.col("hi") > F.col("lo")).alias("corrected"),
                     F.col("first.site_code").alias("site_code"),
                     (~F.col(f"first.{LABEL}").eqNullSafe(F.col("last_label"))).alias("changed"))
    matched = attach_site(per, read_table(spark, tables_dir, "sites"))
    return matched.groupBy(F.col("site").alias("site_code")).agg(
        F.count("*").cast("long").alias("respondents"),
        F.count_if("corrected").cast("long").alias("corrected"),
        F.count_if(F.col("corrected") & F.col("changed")).cast("long").alias("label_changed"))


def corrected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which answers corrections change: per label and feature column, how many corrected
    respondents' highest revision differs from their lowest (NULL versus a value differs, NaN
    equals NaN), and that share. One aggregate per respondent (first and last revision), then an
    explode of (column, changed) pairs fused with the per-column count."""
    cb = codebook(spark, tables_dir)
    cols = [e.column_name for e in cb.checked_columns]
    raw = responses(spark, tables_dir).select(KEY, "revision", *cols)
    per = raw.groupBy(KEY).agg(
        F.min("revision").alias("lo"), F.max("revision").alias("hi"),
        F.min_by(F.struct(*cols), "revision").alias("first"), F.max_by(F.struct(*cols), "revision").alias("last"))
    corrected = per.where(F.col("hi") > F.col("lo"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               (~F.col(f"first.`{c}`").eqNullSafe(F.col(f"last.`{c}`"))).alias("changed"))
                      for c in cols])
    counts = (corrected.select(F.explode(pairs).alias("p")).groupBy("p.column_name")
              .agg(F.count("*").cast("long").alias("corrected_respondents"),
                   F.count_if("p.changed").cast("long").alias("changed")))
    return counts.select("column_name", "corrected_respondents", "changed",
                         (F.col("changed") / F.col("corrected_respondents")).alias("change_rate"))


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

def _violations_sql() -> str:
    parts = []
    for col in q.FEATURES_AND_LABEL:
        parts.append(f"""SELECT '{col}' AS column_name, v.{col}::DOUBLE AS x, c.* EXCLUDE (column_name)
  FROM survey_responses v, feature_codebook c WHERE c.column_name = '{col}'""")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH vals AS ({body}),
cat AS (SELECT column_name, CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan'
          WHEN list_contains(missing_codes, x) THEN 'coded'
          WHEN x < min_value OR x > max_value THEN 'out_of_range'
          WHEN kind IN ('binary', 'ordinal', 'count') AND x <> floor(x) THEN 'fractional' ELSE 'ok' END AS c FROM vals)
SELECT column_name, count(*) FILTER (WHERE c = 'null')::BIGINT AS nulls, count(*) FILTER (WHERE c = 'nan')::BIGINT AS nans,
  count(*) FILTER (WHERE c = 'coded')::BIGINT AS coded, count(*) FILTER (WHERE c = 'out_of_range')::BIGINT AS out_of_range,
  count(*) FILTER (WHERE c = 'fractional')::BIGINT AS fractional, count(*) FILTER (WHERE c = 'ok')::BIGINT AS ok
FROM cat GROUP BY column_name"""


CODEBOOK_VIOLATIONS_SQL = _violations_sql()


def _quarantine_sql() -> str:
    checks = []
    for col in q.FEATURES_AND_LABEL:
        checks.append(f"""SELECT respondent_id, revision, '{col}' AS col, CASE WHEN {col} IS NULL THEN 'null'
  WHEN isnan({col}) THEN 'nan' WHEN list_contains(c.missing_codes, {col}) THEN 'coded'
  WHEN {col} < c.min_value OR {col} > c.max_value THEN 'out_of_range'
  WHEN c.kind IN ('binary', 'ordinal', 'count') AND {col} <> floor({col}) THEN 'fractional' END AS k,
  coalesce(c.position, -1) AS ord
  FROM current_rows, feature_codebook c WHERE c.column_name = '{col}'""")
    body = "\nUNION ALL ".join(checks)
    return f"""WITH {q.CURRENT}, v AS ({body})
SELECT respondent_id, revision, arg_min(col || ':' || k, ord) AS reason FROM v WHERE k IS NOT NULL GROUP BY 1, 2"""


QUARANTINE_INVALID_RESPONSES_SQL = _quarantine_sql()

RESPONSES_PER_SITE_SQL = f"""WITH {q.SITES}
SELECT k.site AS site_code, k.region, count(*)::BIGINT AS row_count, count(DISTINCT respondent_id)::BIGINT AS respondents
FROM survey_responses s LEFT JOIN site_keys k ON {q.site_key('s.site_code')} = k.k GROUP BY 1, 2"""

LATE_ARRIVALS_BY_SITE_MONTH_SQL = f"""WITH {q.SITES},
d AS (SELECT k.site AS site_code, date_trunc('month', s.interviewed_at AT TIME ZONE 'UTC')::DATE AS month,
             epoch_us(s.received_at) - epoch_us(s.interviewed_at) AS delay
      FROM survey_responses s LEFT JOIN site_keys k ON {q.site_key('s.site_code')} = k.k)
SELECT site_code, month, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE delay > 30 * {DAY_MICROS}::BIGINT)::BIGINT AS late_count,
       floor(max(delay) / {DAY_MICROS})::INTEGER AS max_delay_days FROM d GROUP BY 1, 2"""

CORRECTION_SUMMARY_SQL = f"""WITH {q.SITES}, r AS (SELECT DISTINCT respondent_id, revision, site_code, {LABEL} AS y FROM survey_responses),
p AS (SELECT respondent_id, max(revision) > min(revision) AS corrected, arg_min_null(site_code, revision) AS site_code,
             arg_min_null(y, revision) AS y_lo, arg_max_null(y, revision) AS y_hi FROM r GROUP BY 1)
SELECT k.site AS site_code, count(*)::BIGINT AS respondents, count(*) FILTER (WHERE corrected)::BIGINT AS corrected,
       count(*) FILTER (WHERE corrected AND y_lo IS DISTINCT FROM y_hi)::BIGINT AS label_changed
FROM p LEFT JOIN site_keys k ON {q.site_key('p.site_code')} = k.k GROUP BY 1"""


def _corrected_fields_sql() -> str:
    parts = [f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS corrected_respondents,
  count(*) FILTER (WHERE f.{c} IS DISTINCT FROM l.{c})::BIGINT AS changed,
  (count(*) FILTER (WHERE f.{c} IS DISTINCT FROM l.{c}))::DOUBLE / count(*) AS change_rate
FROM firsts f JOIN lasts l USING (respondent_id)""" for c in q.FEATURES_AND_LABEL]
    body = "\nUNION ALL ".join(parts)
    return f"""WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY revision) AS up,
    row_number() OVER (PARTITION BY respondent_id ORDER BY revision DESC) AS down,
    min(revision) OVER (PARTITION BY respondent_id) AS lo, max(revision) OVER (PARTITION BY respondent_id) AS hi
  FROM survey_responses),
firsts AS (SELECT * FROM ranked WHERE up = 1 AND hi > lo),
lasts AS (SELECT * FROM ranked WHERE down = 1 AND hi > lo)
{body}"""


CORRECTED_FIELDS_SQL = _corrected_fields_sql()
