"""DuckDB SQL equivalents of the drift queries that do not use random sampling."""

from collections.abc import Sequence

from holdfast.queries.common_sql import (
    PARSED_REQUESTS,
    CONTINUOUS,
    VALID_RECORDS,
    cells,
    union_datasets,
    names,
    quoted,
    safe_divide,
)
from holdfast.schema import CATEGORICAL, FEATURES, INPUTS, NUMERIC

_IS_CONTINUOUS = f"feature IN ({quoted(CONTINUOUS)})"


def _paired_value_counts(reference: str, current: str) -> str:
    """Build SQL for reference/current value counts (r, c) and totals (n, m) by `part` and feature."""
    return f"""(
        SELECT *, sum(r) OVER whole::bigint AS n, sum(c) OVER whole::bigint AS m,
            sum(r) OVER upto AS r_upto, sum(c) OVER upto AS c_upto, lead(x) OVER upto - x AS width,
            {safe_divide("sum(r * x) OVER whole", "sum(r) OVER whole")} AS mean
        FROM (
            SELECT part, feature, category, x, count(*) FILTER (side = 0) AS r,
                count(*) FILTER (side = 1) AS c
            FROM (SELECT 0 AS side, * FROM {reference} UNION ALL SELECT 1, * FROM {current})
            WHERE category IS NOT NULL GROUP BY ALL)
        WINDOW whole AS (PARTITION BY part, feature),
            upto AS (PARTITION BY part, feature ORDER BY x))"""


def _value_counts_vs_train(
    current_sql: str,
    features: Sequence[str] = FEATURES,
    join_condition: str = "true",
    parts: str = "",
) -> str:
    """Apply `_paired_value_counts` to each `part` of `current_sql` and its matching training rows."""
    return f"""(
        WITH now AS MATERIALIZED ({current_sql}),
        earlier AS MATERIALIZED (
            SELECT * FROM train_set JOIN ({parts or "SELECT DISTINCT part FROM now"}) ON {join_condition})
        FROM {_paired_value_counts(cells("earlier", features, "part"), cells("now", features, "part"))})"""


def _drift_scores(counts_sql: str, is_continuous: str = _IS_CONTINUOUS) -> str:
    kl_term = "CASE WHEN {0} > 0 THEN {0} * ln(2 * {0} / (r / n + c / m)) ELSE 0 END"
    return f"""(
        SELECT part, feature, n, m, CASE WHEN n = 0 OR m = 0 THEN NULL
            WHEN {is_continuous} THEN coalesce(sum(abs(r_upto / n - c_upto / m) * width), 0)
                / greatest(sqrt(sum(r * (x - mean) ^ 2) / n), 0.001)
            ELSE sqrt(abs(sum({kl_term.format("r / n")} + {kl_term.format("c / m")})) / 2) END AS score
        FROM {counts_sql} GROUP BY part, feature, n, m)"""


def _drift_report(
    current_sql: str,
    features: Sequence[str] = FEATURES,
    join_condition: str = "true",
    parts: str = "",
) -> str:
    """Build SQL for a drift report with one row per `part` and feature, even if it has no values."""
    return f"""(
        SELECT p.part, f.feature, coalesce(n, 0) AS reference_count,
            coalesce(m, 0) AS current_count,
            score, score >= 0.1 AS drifted
        FROM ({parts or f"SELECT DISTINCT part FROM ({current_sql})"}) p CROSS JOIN {names(features)} f
        LEFT JOIN {_drift_scores(_value_counts_vs_train(current_sql, features, join_condition, parts))} s
            ON s.part IS NOT DISTINCT FROM p.part AND s.feature = f.feature)"""


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square p-value: 1 minus the regularized lower incomplete gamma series."""
    exponent = f"({dof} / 2 + k)"
    term = f"exp({exponent} * ln({statistic} / 2) - {statistic} / 2 - lgamma({exponent} + 1))"
    return f"""CASE WHEN {statistic} = 0 THEN 1 WHEN {statistic} > 4 * {dof} + 200 THEN 0
        ELSE 1 - list_sum([{term} FOR k IN range(400 + 4 * {dof})]) END"""


_LIVE_ROWS = "SELECT 0 AS part, * FROM live_set"
_CURRENT_ROWS = (
    f"SELECT dataset AS part, * FROM {union_datasets('test_set', 'live_set')}"
)
_CURRENT_DATASET_NAMES = names(["test_set", "live_set"], "part")
_SIGNIFICANCE_COLUMNS = "round(tail, 6) AS p_value, tail < 0.05 AS drifted"

DRIFT_CHECK_HOLDOUT = f"""
    SELECT CASE WHEN drift_share >= 0.5 THEN 'drift_detected' ELSE 'no_drift' END AS status,
        drift_share >= 0.5 AS dataset_drift, *
    FROM (
        SELECT (count(*) FILTER (drifted))::int AS drifted_features,
            count(score)::int AS total_features,
            round(coalesce(avg(drifted::int), 0), 4) AS drift_share, max(score) AS max_score
        FROM {_drift_report("SELECT 0 AS part, * FROM test_set")})"""

DRIFT_CHECK_PRODUCTION = f"""
    SELECT feature, CASE WHEN {_IS_CONTINUOUS} THEN 'wasserstein'
        ELSE 'jensen_shannon' END AS method,
        reference_count, current_count, score, drifted,
        round(coalesce(avg(drifted::int) OVER (), 0), 4) AS drift_share,
        CASE WHEN drift_share >= 0.5 THEN 'drift_detected' ELSE 'no_drift' END AS status
    FROM {_drift_report(_LIVE_ROWS, parts="SELECT 0 AS part")}"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, category, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM live_set) AS row_share,
        min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
    FROM {cells("live_set", CATEGORICAL, "seen_at")}
    ANTI JOIN {cells("train_set", CATEGORICAL)} USING (feature, category)
    WHERE category IS NOT NULL GROUP BY feature, category"""

CATEGORY_SHARES = f"""
    SELECT feature, category, r AS reference_count, c AS current_count,
        {safe_divide("r", "n")} AS reference_share, {safe_divide("c", "m")} AS current_share
    FROM {_value_counts_vs_train(_LIVE_ROWS, CATEGORICAL)}"""

NUMERIC_HISTOGRAMS = f"""
    WITH limits AS (
        SELECT feature, min(x) AS lo, max(x) AS hi
        FROM {cells("train_set", NUMERIC)} GROUP BY feature),
    both_sides AS {union_datasets("train_set", "live_set")},
    binned AS (
        SELECT dataset, feature, CASE WHEN x < lo THEN 0 WHEN x > hi THEN 11 WHEN x = hi THEN 10
            ELSE least(1 + floor((10 * (x - lo)) / (hi - lo)), 10) END AS bin
        FROM {cells("both_sides", NUMERIC, "dataset")} JOIN limits USING (feature)
        WHERE x IS NOT NULL)
    SELECT feature, bin::int AS bin_no,
        CASE WHEN bin > 0 THEN lo + (bin - 1) * (hi - lo) / 10 END AS lower_edge,
        count(*) FILTER (dataset = 'train_set') AS reference_count,
        count(*) FILTER (dataset = 'live_set') AS current_count
    FROM limits CROSS JOIN range(12) r(bin) LEFT JOIN binned USING (feature, bin) GROUP BY ALL"""

DRIFT_METHOD_CHOICE = f"""
    WITH both_sides AS {union_datasets("train_set", "live_set")},
    sizes AS (
        SELECT feature, count(category) FILTER (dataset = 'train_set') AS reference_count,
            count(DISTINCT category) AS distinct_values,
            feature IN ({quoted(NUMERIC)}) AND distinct_values > 5 AS continuous
        FROM {names(FEATURES)} LEFT JOIN {cells("both_sides", FEATURES, "dataset")} USING (feature)
        GROUP BY feature)
    SELECT feature, reference_count, distinct_values, CASE
        WHEN reference_count > 1000 AND continuous THEN 'wasserstein'
        WHEN reference_count > 1000 THEN 'jensen_shannon'
        WHEN continuous THEN 'ks' WHEN distinct_values > 2 THEN 'chi_square'
            ELSE 'z_test' END AS method,
        CASE WHEN reference_count > 1000 THEN 0.1 ELSE 0.05 END::double AS threshold
    FROM sizes"""

DRIFT_KS_TEST = f"""
    SELECT part AS current_set, feature, coalesce(n, 0) AS reference_count,
        coalesce(m, 0) AS current_count, statistic, {_SIGNIFICANCE_COLUMNS}
    FROM {_CURRENT_DATASET_NAMES} CROSS JOIN {names(CONTINUOUS)} LEFT JOIN (
        SELECT *, CASE WHEN statistic = 0 THEN 1 ELSE 2 * list_sum([
            (-1) ^ (k - 1) * exp(-2 * k * k * statistic ^ 2 * n * m / (n + m))
            FOR k IN range(1, 2000)]) END AS tail
        FROM (
            SELECT part, feature, n, m,
                max(abs({safe_divide("r_upto", "n")} - {safe_divide("c_upto", "m")})) AS statistic
            FROM {_value_counts_vs_train(_CURRENT_ROWS, CONTINUOUS, parts=_CURRENT_DATASET_NAMES)} GROUP BY ALL)
    ) USING (part, feature)"""

DRIFT_CHI_SQUARE = f"""
    SELECT part AS current_set, feature, statistic, degrees_of_freedom, {_SIGNIFICANCE_COLUMNS}
    FROM {_CURRENT_DATASET_NAMES} CROSS JOIN {names(CATEGORICAL)} LEFT JOIN (
        SELECT *, {_chi_square_tail("statistic", "degrees_of_freedom")} AS tail FROM (
            SELECT part, feature, (count(*) - 1)::int AS degrees_of_freedom,
                sum((r - n * pooled) ^ 2 / (n * pooled) + (c - m * pooled) ^ 2 / (m * pooled))
                    AS statistic
            FROM (SELECT *, (r + c) / (n + m) AS pooled FROM {_value_counts_vs_train(_CURRENT_ROWS, CATEGORICAL)})
            WHERE n > 0 AND m > 0 GROUP BY ALL)) USING (part, feature)"""

DRIFT_Z_TEST = f"""
    SELECT part AS current_set, feature, category, r / n AS reference_share, c / m AS current_share,
        statistic, {_SIGNIFICANCE_COLUMNS}
    FROM (
        SELECT *, {_chi_square_tail("statistic ^ 2", "1")} AS tail FROM (
            SELECT *, (r + c) / (n + m) AS q,
                (c / m - r / n) / sqrt(q * (1 - q) * (1 / n + 1 / m)) AS statistic
            FROM {_value_counts_vs_train(_CURRENT_ROWS, [*CATEGORICAL, "is_long_term"])} WHERE n > 0 AND m > 0
            WINDOW whole AS (PARTITION BY part, feature)
            QUALIFY count(*) OVER whole = 2 AND category = max(category) OVER whole))"""

DRIFT_PSI = f"""
    WITH counts AS MATERIALIZED {_value_counts_vs_train(_LIVE_ROWS)},
    deciles AS (
        SELECT DISTINCT feature, min(x) AS cut FROM counts, range(1, 10) t(k)
        WHERE {_IS_CONTINUOUS} AND r_upto >= ceil(k * n / 10) GROUP BY feature, k),
    bins AS (
        SELECT feature, greatest(sum(r) / n, 0.0001) AS r, greatest(sum(c) / m, 0.0001) AS c FROM (
            SELECT *, CASE WHEN {_IS_CONTINUOUS} THEN (
                SELECT min(cut)::varchar FROM deciles d WHERE d.feature = v.feature AND cut >= x)
                ELSE category END AS bin
            FROM counts v WHERE n > 0 AND m > 0)
        GROUP BY feature, bin, n, m)
    SELECT feature, bin_count, psi, psi >= 0.1 AS drifted FROM {names(FEATURES)} LEFT JOIN (
        SELECT feature, sum((c - r) * ln(c / r)) AS psi, CASE WHEN {_IS_CONTINUOUS}
            THEN 1 + (SELECT count(*) FROM deciles d WHERE d.feature = b.feature)
            ELSE count(*) END::int AS bin_count
        FROM bins b GROUP BY feature) USING (feature)"""

_ROWS_BY_WEEK = """
    SELECT date_trunc('week', seen_at)::date AS part, * FROM live_set WHERE seen_at IS NOT NULL"""
DRIFT_BY_WEEK = f"""
    SELECT part AS week_start, feature, current_count, score, drifted FROM {_drift_report(_ROWS_BY_WEEK)}"""

_ROWS_BY_CONTRACT = """
    SELECT contract AS part, * FROM live_set WHERE contract IN (SELECT contract FROM train_set)"""
_OTHER_FEATURES = [name for name in FEATURES if name != "contract"]
DRIFT_BY_CONTRACT = f"""
    SELECT part AS contract, * EXCLUDE (part)
    FROM {_drift_report(_ROWS_BY_CONTRACT, _OTHER_FEATURES, "contract = part")}"""

DRIFT_BY_CALLER = f"""
    WITH sent_by AS MATERIALIZED (
        SELECT caller AS part, r.* FROM {VALID_RECORDS} r JOIN {PARSED_REQUESTS} USING (request_id))
    SELECT part AS caller, max(current_count) AS record_count,
        (count(*) FILTER (drifted))::int AS drifted_features, max(score) AS max_score,
        drifted_features >= 19 / 2 AS dataset_drift
    FROM {_drift_report("FROM sent_by", INPUTS)} WHERE reference_count > 0 GROUP BY part"""

_PREDICTION_VALUE_COLUMNS = """
    week_start AS part, version_id AS feature, probability AS category, probability AS x"""
PREDICTION_DRIFT = f"""
    WITH served AS (
        SELECT DISTINCT *, date_trunc('week', served_at)::date AS week_start
        FROM prediction_log WHERE version_id IS NOT NULL),
    weeks AS (
        SELECT version_id, week_start, count(*) AS predictions,
            avg(probability) AS mean_probability,
            avg((probability >= 0.6)::int) AS high_risk_share
        FROM served GROUP BY ALL),
    first_week AS (
        SELECT version_id, probability FROM served
        QUALIFY week_start = min(week_start) OVER (PARTITION BY version_id)),
    earlier AS (SELECT {_PREDICTION_VALUE_COLUMNS} FROM first_week JOIN weeks USING (version_id)),
    now AS (SELECT {_PREDICTION_VALUE_COLUMNS} FROM served)
    SELECT weeks.*, score, score >= 0.1 AS drifted
    FROM weeks JOIN {_drift_scores(_paired_value_counts("earlier", "now"), "true")}
        ON part = week_start AND feature = version_id"""

STREAM_DRIFT_MONITOR = f"""
    WITH windows AS MATERIALIZED (
        SELECT date_trunc('week', seen_at)::date - 7 * lag::int AS part, records.*
        FROM (SELECT DISTINCT * FROM live_set WHERE seen_at IS NOT NULL) records, range(4) t(lag))
    SELECT part AS window_start, record_count, (count(*) FILTER (drifted))::int AS drifted_features,
        count(score)::int AS total_features, max(score) AS max_score,
        CASE WHEN avg(drifted::int) >= 0.5 THEN 'drift_detected' ELSE 'no_drift' END AS status
    FROM {_drift_report("FROM windows")}
    JOIN (SELECT part, count(*) AS record_count FROM windows GROUP BY part) USING (part)
    GROUP BY part, record_count"""
