"""Preparation of the modelling dataset without losing respondents who left answers out.

Missing answers are filled with typical ones, ordinal answers become one 0/1 element for each value
they may take, and all elements are standardised. Typical answers, means and deviations are learned
from the train split alone and stored with the splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoframe.functions.columns import KEY, LABEL, label_is_binary, split_bucket, split_name
from glucoframe.operators.features import fit_scaler
from glucoframe.operators.fills import medians, modes, value_counts
from glucoframe.operators.quality import violation
from glucoframe.plans import sqlparts as q
from glucoframe.plans.common import codebook, current_rows
from glucoframe.plans.preparation import SEED, WEIGHTS, prepared_rows, split_settings
from glucoframe.sources import store
from glucoframe.sources.codebook import CodebookEntry
from glucoframe.sources.tables import job_root

# Kinds of features whose typical answer is the most frequent one; the others take the median.
CATEGORIES = ("binary", "ordinal")


def typical_answers(train: DataFrame, entries: Sequence[CodebookEntry]) -> dict[str, float]:
    """What fills a missing answer of each feature; without any answers it is the least allowed value."""
    def learned(kind_is_category: bool) -> list[str]:
        return [e.column_name for e in entries if (e.kind in CATEGORIES) == kind_is_category]
    found = {e.column_name: e.min_value for e in entries}
    for columns, typical in ((learned(True), modes), (learned(False), medians)):
        if columns:
            found |= {feature: value for feature, value in typical(value_counts(train, columns)).collect()}
    return found


def elements(entries: Sequence[CodebookEntry], fills: dict[str, float]) -> dict[str, Column]:
    """The elements of the feature vector by name: for an ordinal feature whether the answer is each
    whole number in its range, for any other the answer itself."""
    found = {}
    for e in entries:
        answer = F.coalesce(F.col(e.column_name), F.lit(float(fills[e.column_name])))
        if e.kind == "ordinal":
            found |= {f"{e.column_name}_{v}": (answer == v).cast("double") for v in range(int(e.min_value), int(e.max_value) + 1)}
        else:
            found[e.column_name] = answer
    return found


def prepare_complete_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Build and store a modelling dataset of every labelled respondent, however many answers are missing.

    An answer counts as missing if it is absent or breaks its codebook rule. Returns respondent_id,
    split, label and features; see :func:`elements` for their order and meaning. The stored splits
    replace earlier ones.
    """
    entries = codebook(spark, tables_dir).features
    names = [e.column_name for e in entries]
    root = f"{job_root(spark, tables_dir, out_dir)}/prepared_complete"
    settings = split_settings(spark, tables_dir, names, weights, seed, "train")
    store.mark_building(spark, root, settings)

    labelled = current_rows(spark, tables_dir, [LABEL, *names]).where(label_is_binary(LABEL))
    answers = [F.when(violation(e).isNull(), F.col(e.column_name)).alias(e.column_name) for e in entries]
    (labelled.select(KEY, F.col(LABEL).alias("label"), split_name(split_bucket(KEY, seed), weights).alias("split"), *answers)
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/answers"))
    stored = spark.read.parquet(f"{root}/answers")

    fills = typical_answers(stored.where("split = 'train'"), entries)
    encoded = stored.select(KEY, "split", "label", *[x.alias(name) for name, x in elements(entries, fills).items()])
    scaler = fit_scaler(encoded.where("split = 'train'"), encoded.columns[3:])
    (encoded.select(KEY, "label", scaler.scaled_array().alias("features"), "split")
     .write.mode("overwrite").partitionBy("split").parquet(f"{root}/data"))
    store.mark_complete(spark, root, {**settings, "fills": fills, "scaler": scaler.to_json()})
    return prepared_rows(spark, root)


# --- Equivalent SQL (DuckDB) ------------------------------------------------------------------

PREPARE_COMPLETE_DATASET_SQL = f"""WITH {q.CURRENT},
labelled AS (SELECT *, {q.SPLIT} AS split FROM current_rows WHERE {LABEL} IN (0, 1)),
given AS ({q.feature_rows('labelled', f', respondent_id, split, {LABEL} AS label')}),
answers AS (SELECT g.* EXCLUDE (position), c.position, kind, min_value, max_value,
    CASE WHEN NOT isnan(value) AND NOT list_contains(missing_codes, value) AND value BETWEEN min_value AND max_value
        AND (kind = 'continuous' OR value = floor(value)) THEN value END AS answer
    FROM given g JOIN feature_codebook c ON c.column_name = g.feature),
tallies AS (SELECT feature, answer, count(*) AS n FROM answers WHERE split = 'train' AND answer IS NOT NULL GROUP BY ALL),
frequent AS (SELECT feature, answer FROM tallies
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, answer) = 1),
middle AS (SELECT feature, median(answer) AS answer FROM answers WHERE split = 'train' GROUP BY feature),
filled AS (SELECT a.*, coalesce(a.answer, CASE WHEN kind IN ('binary', 'ordinal') THEN f.answer ELSE m.answer END, min_value) AS x
    FROM answers a LEFT JOIN frequent f USING (feature) LEFT JOIN middle m USING (feature)),
elements AS (SELECT respondent_id, split, label, position, element,
    CASE WHEN kind = 'ordinal' THEN (x = element)::DOUBLE ELSE x END AS x
    FROM (SELECT *, unnest(CASE WHEN kind = 'ordinal' THEN range(min_value::BIGINT, max_value::BIGINT + 1) ELSE [0] END) AS element FROM filled)),
moments AS (SELECT position, element, avg(x) AS m, stddev_samp(x) AS s FROM elements WHERE split = 'train' GROUP BY ALL)
SELECT respondent_id, split, label,
    list(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (x - m) / s END ORDER BY position, element) AS features
FROM elements LEFT JOIN moments USING (position, element) GROUP BY ALL"""
