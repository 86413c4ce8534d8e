"""Column expressions shared by the operators and jobs."""

from glucoframe.functions.columns import (
    FEATURES,
    KEY,
    LABEL,
    SURVEY_COLUMNS,
    feature_array,
    features_present,
    is_missing,
    label_is_binary,
    safe_ratio,
    site_key,
    split_bucket,
    split_name,
)
