"""DuckDB SQL fragments shared by the `_sql` modules.

These reference implementations follow the textbook definitions as directly as SQL allows. They are
not optimized for performance and share no logic with the Spark code under test.
"""

from __future__ import annotations

from collections.abc import Iterable

from holdfast.schema import EXPORT_TYPES, FEATURES, FIELDS, NUMERIC, SERVICES

CONTINUOUS = NUMERIC[:-1]
PASSES_GATE = "coalesce(auc >= 0.78 AND f1 >= 0.58 AND churn_recall >= 0.55, false)"
TEST_METRICS = """auc AS test_auc, f1 AS test_f1,
    churn_precision AS test_precision, churn_recall AS test_recall"""
MEAN_CHARGE = "(SELECT coalesce(avg(monthly_charges), 64.76) FROM train_set)"
SERVED_VERSION = """(SELECT * FROM model_versions WHERE model_name = 'churn-prediction-model'
    ORDER BY stage = 'Production' DESC, version_no DESC LIMIT 1)"""
CANDIDATE_VERSION = """(SELECT * FROM model_versions WHERE model_name = 'churn-prediction-model'
    AND stage = 'Staging' ORDER BY version_no DESC LIMIT 1)"""


def quoted(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def union(queries: Iterable[str]) -> str:
    """Combine SELECT statements into a UNION ALL subquery."""
    return "(" + " UNION ALL ".join(queries) + ")"


def union_datasets(*tables: str, columns: str = ", ".join(FEATURES)) -> str:
    """Union tables, adding a `dataset` column with each row's source table name."""
    return union(
        f"SELECT '{table}' AS dataset, {columns} FROM {table}" for table in tables
    )


def names(values: Iterable[str], column: str = "feature") -> str:
    """Build a single-column subquery with one row per value."""
    return f"(SELECT unnest([{quoted(values)}]) AS {column})"


def safe_divide(numerator: str, denominator: str, default: str = "NULL") -> str:
    """Build a division expression that returns `default` for a zero denominator or null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


def risk_level(probability: str) -> str:
    """Build a CASE expression that maps a probability to its risk level."""
    return f"""CASE WHEN {probability} < 0.35 THEN 'LOW' WHEN {probability} < 0.6 THEN 'MEDIUM'
        WHEN {probability} >= 0.6 THEN 'HIGH' END"""


def parse_decimal(string_expr: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    numeric_expr = f"try_cast(trim({string_expr}) AS double)"
    return f"""CASE WHEN regexp_full_match({string_expr}, '{pattern}') AND isfinite({numeric_expr})
        THEN {numeric_expr} END"""


def derived_features(mean_monthly: str) -> str:
    """Build the SELECT expressions for the four derived features."""
    no_service_values = "'No', 'No phone service', 'No internet service'"
    return f"""{safe_divide("total_charges", "tenure::double + 1")} AS avg_monthly_spend,
        {safe_divide("monthly_charges", mean_monthly)} AS monthly_charge_ratio,
        {" + ".join(f"({name} NOT IN ({no_service_values}))::int" for name in SERVICES)} AS num_services,
        (tenure > 24)::int AS is_long_term"""


def cells(
    table: str, features: Iterable[str] = FEATURES, extra_columns: str = ""
) -> str:
    """Unpivot features into a string `category` and a numeric `x`, both null for missing values."""

    def build_select(name: str) -> str:
        # Adding zero normalizes -0.0 to 0.0.
        numeric_expr = (
            f"if(isfinite({name}::double), {name} + 0, NULL)"
            if name in NUMERIC
            else "NULL"
        )
        string_expr = (
            f"({numeric_expr})::varchar"
            if name in NUMERIC
            else f"nullif({name}::varchar, '')"
        )
        return f"""SELECT '{name}' AS feature, {string_expr} AS category, ({numeric_expr})::double AS x, {extra_columns}
            FROM {table}"""

    return union(map(build_select, features))


def metrics(scores: str, group_keys: str) -> str:
    """Build a subquery of classification metrics per group, computing AUC from the rank sum."""
    return f"""(
        WITH ranked AS (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
                + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS mean_rank
            FROM {scores}),
        counted AS (
            SELECT {group_keys}, count(*) AS samples, avg(churn) AS churn_rate,
                sum(mean_rank * churn) AS rank_sum,
                count(*) FILTER (churn = 1 AND probability > 0.5) AS tp,
                count(*) FILTER (churn = 0 AND probability > 0.5) AS fp,
                count(*) FILTER (churn = 1 AND probability <= 0.5) AS fn,
                count(*) FILTER (churn = 0 AND probability <= 0.5) AS tn
            FROM ranked GROUP BY {group_keys})
        SELECT * EXCLUDE (rank_sum),
            {safe_divide("rank_sum - (tp + fn) * (tp + fn + 1) / 2", "(tp + fn) * (fp + tn)")} AS auc,
            {safe_divide("2 * tp", "2 * tp + fp + fn", "0")} AS f1,
            {safe_divide("tp", "tp + fp", "0")} AS churn_precision,
            {safe_divide("tp", "tp + fn", "0")} AS churn_recall
        FROM counted)"""


def margin_contributions(table: str, key: str, versions: str) -> str:
    """Select each row's margin contributions from the intercept, terms (`tree_no` 0) and trees."""
    is_numeric = f"c.feature IN ({quoted(NUMERIC)})"
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED {cells(table, FEATURES, f"{key} AS row_key")},
        nodes AS MATERIALIZED (
            SELECT version_id, tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, recursive := true)
            FROM model_trees WHERE version_id IN (SELECT version_id FROM {versions})),
        walk AS (
            SELECT {key} AS row_key, tree_id, place FROM {table}, nodes WHERE place = 0
            UNION ALL
            SELECT w.row_key, w.tree_id, CASE WHEN n.threshold > CASE WHEN {is_numeric} THEN c.x
                ELSE (c.category IS NOT DISTINCT FROM n.category)::int END THEN n.low
                    ELSE n.high END
            FROM walk w JOIN nodes n USING (tree_id, place)
            JOIN inputs c ON c.row_key = w.row_key AND c.feature = n.feature WHERE n.leaf IS NULL)
        SELECT row_key, version_id, tree_no, leaf AS part
        FROM walk JOIN nodes USING (tree_id, place) WHERE leaf IS NOT NULL
        UNION ALL
        SELECT row_key, version_id, 0, weight * (CASE WHEN {is_numeric} THEN c.x
            ELSE (c.category IS NOT DISTINCT FROM t.category)::int END - center) / spread
        FROM inputs c JOIN model_terms t USING (feature)
        WHERE version_id IN (SELECT version_id FROM {versions})
        UNION ALL
        SELECT {key}, version_id, 0, intercept FROM {table}, {versions})"""


def scored(table: str, key: str, versions: str) -> str:
    """Select each row of a named table with each model version and its predicted `probability`."""
    return f"""(
        SELECT r.*, v.*, probability FROM (
            SELECT row_key, version_id,
                1 / (1 + exp(-list_sum(list_sort(list(part))))) AS probability
            FROM {margin_contributions(table, key, versions)} GROUP BY row_key, version_id)
        JOIN {table} r ON {key} = row_key JOIN {versions} v USING (version_id))"""


def _cast_export_column(name: str, dtype: str) -> str:
    if dtype == "string":
        return name
    int_expr = f"CASE WHEN {parse_decimal(name)} % 1 = 0 THEN try_cast({parse_decimal(name)} AS int) END"
    return f"{int_expr if dtype == 'int' else parse_decimal(name)} AS {name}"


_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(EXPORT_TYPES))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN f.{name} LIKE '"%' THEN replace(f.{name}[2:-2], '""', '"')
        ELSE f.{name} END, '') AS {name}""" for name in EXPORT_TYPES
)
PARSED_LINES = f"""(
    SELECT delivery_id, line_no, delivered_at, status,
        {", ".join(_cast_export_column(name, dtype) for name, dtype in EXPORT_TYPES.items())}
    FROM (
        SELECT delivery_id, line_no, delivered_at, {_UNQUOTED_FIELDS},
            CASE WHEN regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') THEN 'ok'
                ELSE 'malformed' END AS status
        FROM (
            SELECT DISTINCT *, regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', [{quoted(EXPORT_TYPES)}])
                AS f
            FROM export_lines WHERE line_no > 1 AND line_text != '')))"""

# DuckDB's parser accepts trailing commas, NaN and Infinity, which are invalid in strict JSON.
_BODY_WITHOUT_STRINGS = r"""regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
_IS_STRICT_JSON = rf"json_valid(body) AND NOT regexp_matches({_BODY_WITHOUT_STRINGS}, '(?i),\s*[]}}]|nan|inf')"
PARSED_REQUESTS = f"""(
    WITH calls AS (
        SELECT DISTINCT * EXCLUDE (body), CASE WHEN {_IS_STRICT_JSON} THEN body END::json AS document
        FROM score_requests WHERE endpoint IN ('/predict', '/predict/batch')),
    lists AS (
        SELECT request_id, arg_max_null(member.value, member.id) AS customers
        FROM calls, json_each(document) member WHERE member.key = 'customers' GROUP BY request_id)
    SELECT request_id, caller, endpoint, received_at, CASE
        WHEN json_type(document) != 'OBJECT' OR document IS NULL THEN NULL
        WHEN endpoint = '/predict' THEN [document]
        WHEN json_type(customers) = 'ARRAY' THEN json_extract(customers, '$[*]') END AS records
    FROM calls LEFT JOIN lists USING (request_id))"""


def _sql(value: str | int | None) -> str:
    return "NULL" if value is None else f"'{value}'"


_VALIDATION_RULES = ", ".join(
    f"('{f.source_name}', '{f.dtype}', [{quoted(f.values)}]::varchar[], "
    f"{_sql(f.high)}, {_sql(f.default)})"
    for f in FIELDS
)
VALIDATED_FIELDS = f"""(
    WITH records AS MATERIALIZED (
        SELECT request_id, generate_subscripts(records, 1)::int AS record_no,
            unnest(records) AS record
        FROM {PARSED_REQUESTS}),
    sent AS (
        SELECT request_id, record_no, member.key AS field,
            arg_max(coalesce(member.value ->> '$', 'null'), member.id) AS text
        FROM records, json_each(record) member GROUP BY ALL),
    rules(field, kind, allowed, high, fallback) AS (VALUES {_VALIDATION_RULES})
    SELECT request_id, record_no, field, coalesce(text, fallback) AS value, CASE
        WHEN text IS NULL THEN CASE WHEN fallback IS NULL THEN 'missing' END
        WHEN kind = 'string' THEN CASE WHEN NOT list_contains(allowed, text) THEN 'domain' END
        WHEN {parse_decimal("text")} IS NULL OR kind = 'int' AND {parse_decimal("text")} % 1 != 0 THEN 'type'
        WHEN {parse_decimal("text")} < 0 OR {parse_decimal("text")} > high::double THEN 'range' END AS problem
    FROM records CROSS JOIN rules LEFT JOIN sent USING (request_id, record_no, field))"""


def _extract_input(name: str, source_name: str, dtype: str) -> str:
    string_expr = f"max(value) FILTER (field = '{source_name}')"
    numeric_expr = f"try_cast(try_cast(trim({string_expr}) AS double) AS {dtype})"
    return f"{string_expr if dtype == 'string' else numeric_expr} AS {name}"


VALID_RECORDS = f"""(
    SELECT *, {derived_features(MEAN_CHARGE)} FROM (
        SELECT request_id, record_no,
            {", ".join(_extract_input(f.name, f.source_name, f.dtype) for f in FIELDS)}
        FROM {VALIDATED_FIELDS} GROUP BY request_id, record_no HAVING count(problem) = 0))"""
VALIDATED_REQUESTS = f"""(
    SELECT request_id, caller, endpoint, received_at, len(records)::int AS record_count,
        CASE WHEN records IS NOT NULL THEN coalesce(invalid, 0) END::int AS invalid_records,
        CASE WHEN records IS NULL THEN 'malformed'
            WHEN len(records) NOT BETWEEN 1 AND 500 THEN 'bad_size'
            WHEN invalid > 0 THEN 'bad_record' ELSE 'accepted' END AS verdict
    FROM {PARSED_REQUESTS} LEFT JOIN (
        SELECT request_id, count(DISTINCT record_no) AS invalid FROM {VALIDATED_FIELDS}
        WHERE problem IS NOT NULL GROUP BY request_id) USING (request_id))"""
