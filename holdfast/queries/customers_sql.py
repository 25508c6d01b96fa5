"""DuckDB SQL reference implementations of the customer queries."""

from holdfast.queries.common_sql import (
    MEAN_CHARGE,
    PARSED_LINES,
    cells,
    union_datasets,
    parse_decimal,
    derived_features,
    quoted,
    safe_divide,
    union,
)
from holdfast.schema import CATEGORICAL, EXPORT_TYPES, FEATURES, FIELDS, INPUTS, NUMERIC

_EXPORT_COLUMNS = ", ".join(EXPORT_TYPES)
_PRESENT_CONDITIONS = {name: f"{name}::varchar != ''" for name in EXPORT_TYPES} | {
    "monthly_charges": "isfinite(monthly_charges)",
    "total_charges": f"{parse_decimal('total_charges')} IS NOT NULL",
}
_VALID_CONDITIONS = {f.name: f"{f.name} IN ({quoted(f.values)})" for f in FIELDS} | {
    "senior_citizen": "senior_citizen IN (0, 1)",
    "tenure": "tenure BETWEEN 0 AND 100",
    "monthly_charges": "monthly_charges >= 0",
    "total_charges": f"{parse_decimal('total_charges')} >= 0",
    "churn": "churn IN ('Yes', 'No')",
}


def _matching_names_expr(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {cond} THEN '{name}' END" for name, cond in conditions.items()
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL]"


_AUDITED_ROWS = f"""(
    SELECT *,
        {_matching_names_expr({name: f"({cond}) IS NOT TRUE" for name, cond in _PRESENT_CONDITIONS.items()})}
            AS missing_columns,
        {_matching_names_expr({name: f"{_PRESENT_CONDITIONS[name]} AND NOT ({cond})" for name, cond in _VALID_CONDITIONS.items()})}
            AS invalid_columns
    FROM subscribers)"""

CLEANING_TOTALS = f"""
    SELECT count(*) AS raw_rows, coalesce(sum(gaps), 0)::bigint AS missing_cells,
        count(*) FILTER (gaps = 0) AS kept_rows,
        count(*) FILTER (gaps = 0 AND churn = 'Yes') AS churners,
        avg((churn = 'Yes')::int) FILTER (gaps = 0) AS churn_rate,
        avg(monthly_charges) FILTER (gaps = 0) AS mean_charge
    FROM (SELECT *, len(missing_columns) AS gaps FROM {_AUDITED_ROWS})"""

CHECK_PREPARED_DATA = f"""
    SELECT check_name, observed, coalesce(CASE check_name
        WHEN 'test_share' THEN abs(observed - 0.2) < 0.02
        WHEN 'train_rows' THEN observed > 100
        WHEN 'churn_rate' THEN observed BETWEEN 0.1 AND 0.5
        WHEN 'min_services' THEN observed >= 0
        WHEN 'max_services' THEN observed <= 9
        ELSE observed = 0 END, false) AS passed
    FROM (
        SELECT
            (SELECT count(*) - count(category)
                FROM {cells("train_set")})::double AS train_missing_cells,
            (SELECT count(*) - count(category)
                FROM {cells("test_set")})::double AS test_missing_cells,
            (SELECT avg((dataset = 'test_set')::int)
                FROM {union_datasets("train_set", "test_set")}) AS test_share,
            count(*)::double AS train_rows,
            (count(*) FILTER (churn NOT IN (0, 1)))::double AS bad_labels,
            (count(*) FILTER (is_long_term NOT IN (0, 1)))::double AS bad_long_term,
            avg((churn = 1)::int) AS churn_rate,
            min(num_services)::double AS min_services,
            max(num_services)::double AS max_services
        FROM train_set
    ) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))"""

INGEST_EXPORT_LINES = f"SELECT * EXCLUDE (delivered_at) FROM {PARSED_LINES}"

MERGE_SUBSCRIBER_EXPORTS = f"""
    WITH base AS (
        SELECT * FROM subscribers WHERE customer_id != ''
        QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id)),
    changes AS (
        SELECT * FROM {PARSED_LINES} WHERE customer_id != ''
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY delivered_at DESC, delivery_id DESC,
                line_no DESC) = 1)
    SELECT {_EXPORT_COLUMNS}, 'base' AS origin, NULL::bigint AS delivery_id
    FROM base ANTI JOIN changes USING (customer_id)
    UNION ALL
    SELECT {_EXPORT_COLUMNS}, CASE WHEN customer_id IN (SELECT customer_id FROM base) THEN 'updated'
        ELSE 'inserted' END, delivery_id
    FROM changes"""

EXPORT_MISSING_COUNTS = f"WITH audited AS MATERIALIZED {_AUDITED_ROWS} FROM " + union(
    f"""SELECT '{name}' AS column_name,
        count(*) FILTER (list_contains(missing_columns, '{name}')) AS missing_count,
        avg(list_contains(missing_columns, '{name}')::int) AS missing_share,
        count(*) FILTER (missing_columns = ['{name}']) AS only_cause_count
    FROM audited""" for name in EXPORT_TYPES
)

AUDIT_SUBSCRIBER_ROWS = f"""
    SELECT row_id, customer_id, len(missing_columns) > 0 AS dropped, missing_columns,
        invalid_columns
    FROM {_AUDITED_ROWS} WHERE len(missing_columns) + len(invalid_columns) > 0"""

FEATURE_METADATA = f"""
    SELECT [{quoted(NUMERIC)}] AS numeric_features, [{quoted(CATEGORICAL)}] AS categorical_features,
        [{quoted(FEATURES)}] AS all_features, 'churn' AS target, count(*) AS train_samples,
        (SELECT count(*) FROM test_set) AS test_samples, avg(churn) AS churn_rate_train,
        {MEAN_CHARGE} AS mean_monthly
    FROM train_set"""

SPLIT_OVERLAP = f"""
    SELECT t.row_id, t.churn, t.row_id IN (SELECT row_id FROM train_set) AS same_row_id,
        count(r.row_id) AS train_matches, count(*) FILTER (r.churn = 1) AS train_churners
    FROM test_set t LEFT JOIN train_set r USING ({", ".join(INPUTS)})
    GROUP BY t.row_id, t.churn, same_row_id HAVING same_row_id OR train_matches > 0"""

POPULATION_PROFILE = union(
    f"""SELECT '{table}' AS dataset, count(*) AS row_count, avg(tenure) AS mean_tenure,
        avg(monthly_charges) FILTER (isfinite(monthly_charges)) AS mean_monthly_charges,
        avg((nullif(internet_service, '') = 'Fiber optic')::int) AS fiber_share,
        avg((nullif(contract, '') = 'Month-to-month')::int) AS month_to_month_share,
        avg((senior_citizen = 1)::int) AS senior_share,
        avg((is_long_term = 1)::int) AS long_term_share
    FROM {table}""" for table in ("train_set", "test_set", "live_set")
)

CHURN_RATE_BY_CATEGORY = f"""
    WITH cohort AS {union_datasets("train_set", "test_set", columns="*")},
    members AS (
        SELECT dataset, feature, category, churn
        FROM {cells("cohort", CATEGORICAL, "dataset, churn")}
        UNION ALL SELECT dataset, 'all', 'all', churn FROM cohort)
    SELECT dataset, feature, category, count(*) AS customers, sum(churn)::bigint AS churners,
        avg(churn) AS churn_rate,
        {safe_divide("avg(churn)", "(SELECT avg(churn) FROM cohort WHERE dataset = m.dataset)")} AS lift
    FROM members m GROUP BY dataset, feature, category"""

STREAM_PREPARE_EXPORTS = f"""
    SELECT delivery_id, line_no, customer_id, {", ".join(INPUTS)}, {derived_features("64.76")},
        (churn = 'Yes')::int AS churn
    FROM (SELECT * REPLACE ({parse_decimal("total_charges")} AS total_charges) FROM {PARSED_LINES})
    WHERE COLUMNS(*) IS NOT NULL"""
