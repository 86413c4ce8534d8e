"""Every report with a SQL statement of its result matches it, on sf0.01 and on the odd tables
(nulls, NaN, repeated rows and repeated keys)."""

import pytest

from glucoframe.plans import completion as comp
from glucoframe.plans import evaluation as ev
from glucoframe.plans import ingestion as ing
from glucoframe.plans import preparation as prep
from glucoframe.plans import profiling as prof
from glucoframe.plans import quality as qa
from oracle import assert_matches

CASES = [
    (prof.table_shape, prof.TABLE_SHAPE_SQL),
    (prof.preview_rows, prof.PREVIEW_ROWS_SQL),
    (prof.class_distribution, prof.CLASS_DISTRIBUTION_SQL),
    (prof.labelled_projection, prof.LABELLED_PROJECTION_SQL),
    (prof.drop_invalid_rows, prof.DROP_INVALID_ROWS_SQL),
    (prof.feature_moments, prof.FEATURE_MOMENTS_SQL),
    (prof.feature_moments_by_year, prof.FEATURE_MOMENTS_BY_YEAR_SQL),
    (prof.feature_label_correlation, prof.FEATURE_LABEL_CORRELATION_SQL),
    (prof.positive_rate_by_feature_value, prof.POSITIVE_RATE_BY_FEATURE_VALUE_SQL),
    (prof.class_distribution_by_year, prof.CLASS_DISTRIBUTION_BY_YEAR_SQL),
    (prof.class_distribution_by_region, prof.CLASS_DISTRIBUTION_BY_REGION_SQL),
    (prof.split_assignment, prof.SPLIT_ASSIGNMENT_SQL),
    (prof.split_sizes, prof.SPLIT_SIZES_SQL),
    (prof.split_class_balance, prof.SPLIT_CLASS_BALANCE_SQL),
    (prof.split_overlap, prof.SPLIT_OVERLAP_SQL),
    (prof.split_feature_balance, prof.SPLIT_FEATURE_BALANCE_SQL),
    (prof.feature_correlation_matrix, prof.FEATURE_CORRELATION_MATRIX_SQL),
    (prof.assemble_features, prof.ASSEMBLE_FEATURES_SQL),
    (prof.standardize_features, prof.STANDARDIZE_FEATURES_SQL),
    (qa.codebook_violations, qa.CODEBOOK_VIOLATIONS_SQL),
    (qa.quarantine_invalid_responses, qa.QUARANTINE_INVALID_RESPONSES_SQL),
    (qa.responses_per_site, qa.RESPONSES_PER_SITE_SQL),
    (qa.late_arrivals_by_site_month, qa.LATE_ARRIVALS_BY_SITE_MONTH_SQL),
    (qa.correction_summary, qa.CORRECTION_SUMMARY_SQL),
    (qa.corrected_fields, qa.CORRECTED_FIELDS_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.accuracy_by_run, ev.ACCURACY_SQL),
    (ev.weighted_precision_by_run, ev.WEIGHTED_PRECISION_SQL),
    (ev.weighted_recall_by_run, ev.WEIGHTED_RECALL_SQL),
    (ev.weighted_f1_by_run, ev.WEIGHTED_F1_SQL),
    (ev.sensitivity_by_run, ev.SENSITIVITY_SQL),
    (ev.specificity_by_run, ev.SPECIFICITY_SQL),
    (ev.auc_roc_by_run, ev.AUC_ROC_SQL),
    (ev.roc_curve_by_run, ev.ROC_CURVE_SQL),
    (ev.threshold_sweep_by_run, ev.THRESHOLD_SWEEP_SQL),
    (ev.calibration_by_run, ev.CALIBRATION_BINS_SQL),
    (ev.outcome_rows, ev.OUTCOME_ROWS_SQL),
    (ev.metrics_report, ev.METRICS_REPORT_SQL),
    (ev.metrics_by_region, ev.METRICS_BY_REGION_SQL),
    (ev.metrics_by_year, ev.METRICS_BY_YEAR_SQL),
    (ev.metrics_by_site, ev.METRICS_BY_SITE_SQL),
    (ev.model_leaderboard, ev.MODEL_LEADERBOARD_SQL),
    (ev.majority_class_baseline, ev.MAJORITY_CLASS_BASELINE_SQL),
    (ev.model_disagreement, ev.MODEL_DISAGREEMENT_SQL),
    (ev.node_count_consistency, ev.NODE_COUNT_CONSISTENCY_SQL),
    (ev.orphan_scores, ev.ORPHAN_SCORES_SQL),
    (ev.auc_differences, ev.AUC_DIFFERENCES_SQL),
    (comp.prepare_complete_dataset, comp.PREPARE_COMPLETE_DATASET_SQL),
    (prep.prepare_dataset, prep.PREPARE_DATASET_SQL),
    (prep.prepare_or_reuse_dataset, prep.PREPARE_OR_REUSE_DATASET_SQL),
    (prep.feature_pipeline, prep.FEATURE_PIPELINE_SQL),
    (ing.infer_csv_schema, ing.INFER_CSV_SCHEMA_SQL),
    (ing.csv_quarantine_lines, ing.CSV_QUARANTINE_LINES_SQL),
    (ing.csv_file_summary, ing.CSV_FILE_SUMMARY_SQL),
    (ing.ingest_survey_csv, ing.INGEST_SURVEY_CSV_SQL),
    (ing.upsert_current_responses, ing.UPSERT_CURRENT_RESPONSES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, dataset, job, sql):
    tables = f"{data_root}/{dataset}"
    assert_matches(job(spark, tables), tables, sql)
