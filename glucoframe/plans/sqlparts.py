"""SQL fragments shared by the reference queries of the survey jobs (DuckDB dialect)."""

from glucoframe.functions.columns import FEATURES, LABEL

# Each respondent's highest revision.
CURRENT = """current_rows AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY respondent_id ORDER BY revision DESC) AS rn FROM survey_responses) WHERE rn = 1)"""

PRESENT = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)

# Current rows whose 21 features are present and whose label is 0 or 1.
VALID = f"""{CURRENT},
valid AS (SELECT * FROM current_rows WHERE {PRESENT} AND {LABEL} IN (0, 1))"""

BUCKET = "((('0x' || substr(md5('42:' || respondent_id::VARCHAR), 1, 8))::BIGINT % 10000)::INTEGER)"
SPLIT = f"CASE WHEN {BUCKET} < 7000 THEN 'train' WHEN {BUCKET} < 8500 THEN 'validation' ELSE 'test' END"


def site_key(expr: str) -> str:
    """SQL for the normalised site code of an expression."""
    return f"upper(replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '-', ''))"


SITES = f"""site_keys AS (SELECT {site_key('site_code')} AS k, min(site_code) AS site, min(region) AS region
    FROM sites WHERE site_code IS NOT NULL GROUP BY 1)"""

# Codebook check order: the label first, then the features by position.
FEATURES_AND_LABEL = (LABEL, *FEATURES)

FEATURE_ARRAY = "[" + ", ".join(f"{f}::DOUBLE" for f in FEATURES) + "]"


def feature_rows(source: str, extra: str = "") -> str:
    """Unpivot the 21 features of ``source`` into (feature, position, value) rows."""
    parts = [f"SELECT '{f}' AS feature, {i} AS position, {f}::DOUBLE AS value{extra} FROM {source}"
             for i, f in enumerate(FEATURES)]
    return "\nUNION ALL ".join(parts)
