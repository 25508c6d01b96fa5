"""DuckDB SQL equivalents of the evaluation and model registry queries."""

from holdfast.queries.common_sql import (
    CANDIDATE_VERSION,
    PASSES_GATE,
    SERVED_VERSION,
    TEST_METRICS,
    cells,
    union_datasets,
    margin_contributions,
    metrics,
    safe_divide,
    scored,
)
from holdfast.schema import CATEGORICAL

# Filter NaN explicitly: Parquet statistics omit it, so DuckDB would optimize away the range check.
_VALID_SCORES = """(SELECT * FROM run_scores
    WHERE churn IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
_TEST_SCORES = f"(SELECT * FROM {_VALID_SCORES} WHERE split_name = 'test')"
_METRICS_BY_RUN = metrics(_VALID_SCORES, "round_id, model_type, split_name")


def _best_runs(split: str) -> str:
    return f"""(
        SELECT * FROM {_METRICS_BY_RUN} WHERE split_name = '{split}' AND auc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY auc DESC, list_position(
            ['logistic_regression', 'random_forest', 'boosted_trees'], model_type),
                model_type) = 1)"""


RUN_METRICS = f"SELECT * EXCLUDE (tp, fp, fn, tn) FROM {_METRICS_BY_RUN}"

CONFUSION_MATRIX = f"""
    SELECT round_id, model_type, actual, predicted,
        count(*) FILTER (churn = actual AND (probability > 0.5)::int = predicted) AS row_count,
        {safe_divide("row_count", "count(*) FILTER (churn = actual)")} AS share_of_actual
    FROM {_TEST_SCORES}, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
    GROUP BY round_id, model_type, actual, predicted"""

CLASSIFICATION_REPORT = f"""
    WITH counted AS (
        SELECT round_id, model_type, report_line, count(*) FILTER (churn = label) AS support,
            count(*) FILTER ((probability > 0.5)::int = label) AS called,
            count(*) FILTER (churn = label AND (probability > 0.5)::int = label) AS hits
        FROM {_TEST_SCORES}, (VALUES (0, 'No Churn'), (1, 'Churn')) c(label, report_line)
        GROUP BY ALL),
    classes AS (
        SELECT round_id, model_type, report_line, {safe_divide("hits", "called", "0")} AS class_precision,
            {safe_divide("hits", "support", "0")} AS class_recall,
            {safe_divide("2 * hits", "called + support", "0")} AS f1, support
        FROM counted)
    SELECT * FROM classes
    UNION ALL SELECT round_id, model_type, 'accuracy', NULL, NULL, sum(hits) / sum(support),
        sum(support)::bigint FROM counted GROUP BY round_id, model_type
    UNION ALL SELECT round_id, model_type, 'macro avg', avg(class_precision), avg(class_recall),
        avg(f1), sum(support)::bigint FROM classes GROUP BY round_id, model_type
    UNION ALL SELECT round_id, model_type, 'weighted avg',
        sum(class_precision * support) / sum(support), sum(class_recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)::bigint
    FROM classes GROUP BY round_id, model_type"""

THRESHOLD_CURVE = f"""
    SELECT round_id, model_type, cutoff_percent, tp, fp,
        {safe_divide("tp", "tp + fp", "0")} AS churn_precision,
        {safe_divide("tp", "churners", "0")} AS churn_recall,
        {safe_divide("fp", "stayers", "0")} AS false_positive_rate,
        {safe_divide("2 * tp", "tp + fp + churners", "0")} AS f1
    FROM (
        SELECT round_id, model_type, cutoff::int AS cutoff_percent,
            count(*) FILTER (churn = 1 AND probability > cutoff / 100) AS tp,
            count(*) FILTER (churn = 0 AND probability > cutoff / 100) AS fp,
            sum(churn) AS churners, sum(1 - churn) AS stayers
        FROM {_TEST_SCORES}, range(101) r(cutoff) GROUP BY ALL)"""

QUALITY_GATE = f"""
    SELECT *, bool_and(passed) OVER (PARTITION BY round_id, model_type) AS run_passed FROM (
        SELECT round_id, model_type, check_name,
            CASE check_name WHEN 'test_f1' THEN f1 WHEN 'test_recall' THEN churn_recall
                ELSE auc END AS observed,
            least_value::double AS threshold, coalesce(observed >= threshold, false) AS passed
        FROM (SELECT DISTINCT round_id, model_type FROM {_VALID_SCORES})
        CROSS JOIN (VALUES ('train_auc', 'train', 0.78), ('test_auc', 'test', 0.78),
            ('test_f1', 'test', 0.58), ('test_recall', 'test', 0.55))
            c(check_name, split_name, least_value)
        LEFT JOIN {_METRICS_BY_RUN} USING (round_id, model_type, split_name))"""

SELECT_BEST_MODEL = f"""
    SELECT a.round_id, a.model_type AS best_model, a.auc AS train_auc, own.auc AS test_auc,
        b.model_type AS best_on_test, b.auc AS best_test_auc
    FROM {_best_runs("train")} a LEFT JOIN {_best_runs("test")} b ON a.round_id = b.round_id
    LEFT JOIN {_METRICS_BY_RUN} own
        ON own.round_id = a.round_id AND own.model_type = a.model_type
            AND own.split_name = 'test'"""

REGISTER_ROUND_WINNERS = f"""
    SELECT model_name, version_no, stage, model_type, round_id, false AS is_new FROM model_versions
    UNION ALL
    SELECT 'churn-prediction-model', (row_number() OVER (ORDER BY round_id) + (
            SELECT coalesce(max(version_no), 0) FROM model_versions
            WHERE model_name = 'churn-prediction-model'))::int,
        'Staging', model_type, round_id, true
    FROM {_best_runs("train")} ANTI JOIN model_versions USING (round_id) WHERE auc >= 0.78"""

PROMOTE_STAGED_VERSIONS = f"""
    WITH staged AS (
        SELECT * FROM model_versions WHERE stage = 'Staging'
        QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)),
    promoted AS (
        SELECT version_id, model_name,
            printf('AUC: %.4f | F1: %.4f | Recall: %.4f', auc, f1, churn_recall) AS merits
        FROM staged JOIN {_METRICS_BY_RUN} USING (round_id, model_type)
        WHERE split_name = 'test' AND {PASSES_GATE})
    SELECT version_id, model_name, version_no, stage AS old_stage,
        CASE WHEN merits IS NOT NULL THEN 'Production'
            WHEN stage = 'Production' AND model_name IN (SELECT model_name FROM promoted)
            THEN 'Archived' ELSE stage END AS new_stage,
        coalesce(merits, description) AS description
    FROM model_versions LEFT JOIN promoted USING (version_id, model_name)"""

RESOLVE_SERVED_MODELS = """
    SELECT model_name, version_id, version_no, stage, model_type,
        CASE WHEN production_no IS NULL THEN 'local' ELSE 'registry' END AS model_source,
        latest_version_no, candidate_version_no
    FROM model_versions JOIN (
        SELECT model_name, max(version_no) AS latest_version_no,
            max(version_no) FILTER (stage = 'Staging') AS candidate_version_no,
            max(version_no) FILTER (stage = 'Production') AS production_no
        FROM model_versions GROUP BY model_name) USING (model_name)
    WHERE version_no = coalesce(production_no, latest_version_no)"""

SERVED_MODEL_INFO = f"""
    SELECT 'churn-prediction-model' AS model_name, version_no, stage, model_type,
        CASE WHEN stage = 'Production' THEN 'registry' ELSE 'local' END AS model_source, sizes.*
    FROM (
        SELECT 23 AS feature_count, count(*) AS train_samples,
            (SELECT count(*) FROM test_set) AS test_samples,
                round(avg(churn), 4) AS churn_rate_train
        FROM train_set) sizes
    LEFT JOIN {SERVED_VERSION} ON true"""

EVALUATE_AND_PROMOTE = f"""
    WITH measured AS (
        SELECT version_no, churn_rate, auc,
            coalesce(COLUMNS('^(samples|f1|churn_precision|churn_recall|[tf][pn])$'), 0) AS "\\1"
        FROM {CANDIDATE_VERSION} LEFT JOIN {metrics(scored("test_set", "row_id", CANDIDATE_VERSION), "version_no")}
        USING (version_no))
    SELECT version_no, samples AS test_samples, churn_rate, {TEST_METRICS}, tp, fp, fn, tn,
        {PASSES_GATE} AS passed, CASE WHEN {PASSES_GATE} THEN 'Production' ELSE 'Staging' END AS new_stage,
        (SELECT coalesce(list(v.version_no ORDER BY v.version_no), []) FROM model_versions v
            WHERE model_name = 'churn-prediction-model' AND stage = 'Production' AND {PASSES_GATE})
            AS archived_versions
    FROM measured"""

CHECK_SERVED_MODEL = f"""
    WITH scores AS MATERIALIZED {scored("test_set", "row_id", SERVED_VERSION)},
    measures AS (
        SELECT auc, coalesce(f1, 0) AS f1, coalesce(churn_recall, 0) AS recall,
            coalesce(churn_precision, 0) AS "precision",
            (SELECT min(probability) FROM scores) AS min_probability,
            (SELECT max(probability) FROM scores) AS max_probability,
            (SELECT auc FROM {_METRICS_BY_RUN} JOIN {SERVED_VERSION} USING (round_id, model_type)
                WHERE split_name = 'test') AS saved_auc
        FROM {SERVED_VERSION} LEFT JOIN {metrics("scores", "version_id")} USING (version_id))
    SELECT check_name, observed, coalesce(CASE check_name
        WHEN 'auc' THEN observed >= 0.78 WHEN 'f1' THEN observed >= 0.58
        WHEN 'recall' THEN observed >= 0.55 WHEN 'precision' THEN observed > 0
        WHEN 'min_probability' THEN observed >= 0 WHEN 'max_probability' THEN observed <= 1
        ELSE abs(observed - (SELECT auc FROM measures)) < 0.01 END, false) AS passed
    FROM measures UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))"""

SEGMENT_METRICS = f"""
    WITH scores AS MATERIALIZED {scored("test_set", "row_id", SERVED_VERSION)}
    SELECT feature, category, samples AS test_samples, tp + fn AS churners, {TEST_METRICS}
    FROM {metrics(cells("scores", CATEGORICAL, "churn, probability"), "feature, category")}"""

BACKTEST_VERSIONS = f"""
    SELECT version_id, model_name, version_no, stage, samples AS test_samples, {TEST_METRICS},
        {PASSES_GATE} AS passed
    FROM {metrics(scored("test_set", "row_id", "model_versions"), "version_id")}
    JOIN model_versions USING (version_id)"""

BOOSTING_LOSS_CURVE = f"""
    WITH cohort AS {union_datasets("train_set", "test_set", columns="*")},
    margins AS (
        SELECT row_key, tree_no, sum(sum(part)) OVER (PARTITION BY row_key ORDER BY tree_no)
            AS margin
        FROM {margin_contributions("cohort", "dataset || row_id", CANDIDATE_VERSION)} GROUP BY row_key, tree_no)
    SELECT tree_no, avg(loss) FILTER (dataset = 'train_set') AS train_log_loss,
        avg(loss) FILTER (dataset = 'test_set') AS test_log_loss
    FROM (SELECT DISTINCT tree_no FROM model_trees JOIN {CANDIDATE_VERSION} USING (version_id))
    LEFT JOIN (
        SELECT tree_no, dataset, ln(1 + exp(margin * (1 - 2 * churn))) AS loss
        FROM margins JOIN cohort ON row_key = dataset || row_id) USING (tree_no)
    GROUP BY tree_no"""
