"""DuckDB reference SQL for the serving queries."""

from holdfast.queries.common_sql import (
    CANDIDATE_VERSION,
    VALIDATED_FIELDS,
    VALIDATED_REQUESTS,
    MEAN_CHARGE,
    PASSES_GATE,
    SERVED_VERSION,
    VALID_RECORDS,
    parse_decimal,
    derived_features,
    metrics,
    names,
    quoted,
    risk_level,
    scored,
)
from holdfast.queries.customers_sql import MERGE_SUBSCRIBER_EXPORTS
from holdfast.schema import FIELDS, NUMERIC, Field

_RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")
_HAS_FINITE_NUMERICS = " AND ".join(f"isfinite({name}::double)" for name in NUMERIC)
_RESPONSE_COLUMNS = f"""round(probability, 4) AS churn_probability, probability > 0.5 AS churn_prediction,
    {risk_level("probability")} AS risk_level, version_no AS model_version"""
_RISK_TOTALS = "count(*) AS total, " + ", ".join(
    f"count(*) FILTER ({risk_level('probability')} = '{level}') AS {level.lower()}_risk_count"
    for level in _RISK_LEVELS
)
_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
_LATEST_PREDICTIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS predictions
    FROM {_PREDICTIONS} WHERE customer_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY served_at DESC, prediction_id DESC) = 1)"""
_OUTCOMES = """(
    SELECT customer_id, (arg_max(churn, row_id) = 'Yes')::int AS churn
    FROM subscribers WHERE customer_id != '' AND churn != '' GROUP BY customer_id)"""


def _scored_requests_sql(endpoint: str) -> str:
    return f"""(
        WITH accepted AS MATERIALIZED (
            SELECT * FROM {VALID_RECORDS} JOIN {VALIDATED_REQUESTS} USING (request_id)
            WHERE verdict = 'accepted' AND endpoint = '{endpoint}')
        SELECT *, md5(concat_ws(':', request_id, record_no, model_name, version_no)) AS d,
            concat_ws('-', d[1:8], d[9:12], '3' || d[14:16], '8' || d[18:20], d[21:])
                AS prediction_id
        FROM {scored("accepted", "request_id || ':' || record_no", SERVED_VERSION)})"""


REQUEST_VERDICTS = f"""
    SELECT request_id, endpoint, verdict, record_count, invalid_records FROM {VALIDATED_REQUESTS}"""

REQUEST_VIOLATIONS = f"""
    SELECT request_id, record_no, field, problem FROM {VALIDATED_FIELDS} WHERE problem IS NOT NULL"""

REQUEST_FEATURES = f"SELECT * FROM {VALID_RECORDS}"

SCORE_BATCH_REQUESTS = f"""
    SELECT request_id, record_no, prediction_id, {_RESPONSE_COLUMNS}, stage AS model_stage
    FROM {_scored_requests_sql("/predict/batch")}"""

_SERVING_VERSIONS = """(
    SELECT *, stage = 'Staging' AS is_staged FROM model_versions QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY is_staged DESC, version_no DESC) = 1)"""
SERVE_CHOSEN_STAGE = f"""
    WITH accepted AS MATERIALIZED (
        SELECT * FROM {VALID_RECORDS} JOIN {VALIDATED_REQUESTS} USING (request_id)
        WHERE verdict = 'accepted'),
    totals AS (
        SELECT model_name, {_RISK_TOTALS}
        FROM {scored("accepted", "request_id || ':' || record_no", _SERVING_VERSIONS)} GROUP BY ALL)
    SELECT model_name, version_no, if(is_staged, version_no::varchar, 'local') AS model_version,
        if(is_staged, stage, 'Production') AS model_stage,
        if(is_staged, 'registry', 'local') AS model_source,
        coalesce(COLUMNS('^(total|.*_risk_count)$'), 0) AS "\\1"
    FROM {_SERVING_VERSIONS} LEFT JOIN totals USING (model_name)"""


def _with_default(field: Field) -> str:
    value_expr = f"CASE WHEN isfinite({field.name}::double) THEN {field.name} END"
    if field.name == "total_charges":
        value_expr = parse_decimal(field.name)
    elif field.values:
        value_expr = f"nullif({field.name}, '')"
    return (
        value_expr
        if field.default is None
        else f"coalesce({value_expr}, {field.default!r})"
    )


def _is_valid(field: Field) -> str:
    if field.values:
        return f"{field.name} IN ({quoted(field.values)})"
    return f"{field.name} BETWEEN 0 AND {field.high or 1.7976931348623157e308}"


SCORE_CUSTOMER_BASE = f"""
    WITH staying AS MATERIALIZED (
        SELECT customer_id, {", ".join(f"{_with_default(f)} AS {f.name}" for f in FIELDS)}
        FROM ({MERGE_SUBSCRIBER_EXPORTS}) WHERE churn IS DISTINCT FROM 'Yes'),
    valid AS MATERIALIZED (
        SELECT *, {derived_features(MEAN_CHARGE)} FROM staying WHERE {" AND ".join(map(_is_valid, FIELDS))})
    SELECT customer_id, if(version_no IS NULL, 'rejected', 'scored') AS status, {_RESPONSE_COLUMNS}
    FROM staying LEFT JOIN {scored("valid", "customer_id", SERVED_VERSION)} USING (customer_id)"""

BATCH_RISK_TOTALS = f"""
    SELECT request_id, caller, {_RISK_TOTALS} FROM {_scored_requests_sql("/predict/batch")} GROUP BY ALL"""

SCORE_LIVE_SET = f"""
    WITH records AS MATERIALIZED (SELECT DISTINCT * FROM live_set)
    SELECT record_id, customer_id, {_RESPONSE_COLUMNS} FROM (
        SELECT * REPLACE (CASE WHEN {_HAS_FINITE_NUMERICS} THEN probability END AS probability)
        FROM {scored("records", "record_id", SERVED_VERSION)})"""

COMPARE_CANDIDATE_RISK = f"""
    WITH records AS MATERIALIZED (SELECT DISTINCT * FROM live_set WHERE {_HAS_FINITE_NUMERICS}),
    pairs AS (
        SELECT a.probability AS p, b.probability AS q,
            {risk_level("a.probability")} AS served_risk, {risk_level("b.probability")} AS candidate_risk
        FROM {scored("records", "record_id", SERVED_VERSION)} a
        JOIN {scored("records", "record_id", CANDIDATE_VERSION)} b USING (record_id))
    SELECT served_risk, candidate_risk, count(p) AS records,
        count(*) FILTER ((p > 0.5) != (q > 0.5)) AS changed_predictions, avg(abs(p - q)) AS mean_gap
    FROM {names(_RISK_LEVELS, "served_risk")} CROSS JOIN {names(_RISK_LEVELS, "candidate_risk")}
    LEFT JOIN pairs USING (served_risk, candidate_risk) WHERE EXISTS {CANDIDATE_VERSION} GROUP BY ALL"""

TOP_RISK_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY probability DESC, served_at DESC, customer_id)::int
        AS risk_rank,
        customer_id, prediction_id, probability, served_at
    FROM {_LATEST_PREDICTIONS} WHERE probability >= 0.6 QUALIFY risk_rank <= 100"""

CHURN_BY_RISK_LEVEL = f"""
    SELECT version_id, {risk_level("probability")} AS risk_level, count(*) AS predictions,
        count(DISTINCT nullif(customer_id, '')) AS customers, avg(probability) AS mean_probability,
        count(churn) AS with_outcome, count(*) FILTER (churn = 1) AS churned,
            avg(churn) AS churn_rate
    FROM {_PREDICTIONS} LEFT JOIN {_OUTCOMES} USING (customer_id) GROUP BY ALL"""

EVALUATE_SERVED_MODELS = f"""
    WITH scores AS (
        SELECT * FROM prediction_log JOIN {_OUTCOMES} USING (customer_id)
        WHERE version_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY version_id, customer_id ORDER BY served_at DESC, prediction_id DESC) = 1)
    SELECT version_id, samples AS customers, churn_rate, auc, f1, churn_precision, churn_recall,
        {PASSES_GATE} AS passed
    FROM {metrics("scores", "version_id")}"""

STREAM_SCORE_REQUESTS = f"""
    SELECT request_id, c.received_at,
        CASE WHEN c.verdict = 'accepted' THEN 'scored' ELSE 'rejected' END AS status,
        prediction_id, {_RESPONSE_COLUMNS}
    FROM {VALIDATED_REQUESTS} c LEFT JOIN {_scored_requests_sql("/predict")} USING (request_id)
    WHERE c.endpoint = '/predict'"""

STREAM_REJECTION_RATES = f"""
    SELECT date_trunc('week', received_at)::date AS week_start, caller, count(*) AS requests,
        count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict = 'malformed') AS malformed,
        count(*) FILTER (verdict = 'bad_size') AS bad_size,
        count(*) FILTER (verdict = 'bad_record') AS bad_record,
        1 - accepted / requests AS rejection_rate
    FROM {VALIDATED_REQUESTS} GROUP BY week_start, caller"""

STREAM_RISK_COUNTS = f"""
    SELECT served_at::date AS served_on, version_id, {_RISK_TOTALS},
        count(*) FILTER (probability > 0.5) AS predicted_churners,
            avg(probability) AS mean_probability
    FROM {_PREDICTIONS} GROUP BY ALL"""

STREAM_LATEST_RISK = f"""
    SELECT customer_id, prediction_id, served_at, version_id, probability,
        {risk_level("probability")} AS risk_level, predictions
    FROM {_LATEST_PREDICTIONS}"""
