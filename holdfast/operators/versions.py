"""Model version lifecycle: best-run selection, staging, promotion and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.literals import literal, lookup
from holdfast.operators.grouping import aggregate, get_latest_records, union_all
from holdfast.operators.ordering import over
from holdfast.settings import MODEL_TYPES
from holdfast.sources.tables import collect_single_row

RUN_KEY = ["round_id", "model_type"]
# For each model name, the version that sorts last by these expressions is served.
SERVING_ORDER = ["stage = 'Production'", "version_no"]
# A version promoted to Production remains a candidate, so a rerun re-evaluates it instead of
# falling back to an older staged version.
IS_PROMOTION_CANDIDATE = (
    "stage = 'Staging' OR stage = 'Production' AND replaced IS NOT NULL"
)
DESCRIPTION = (
    "format_string('AUC: %.4f | F1: %.4f | Recall: %.4f', auc, f1, churn_recall)"
)
_PRECEDENCE = lookup(
    "model_type", dict(zip(MODEL_TYPES, range(3))), default=len(MODEL_TYPES)
)


def _best_run_value(column: str, auc_col: str) -> str:
    sort_key = f"struct(-{auc_col}, {_PRECEDENCE}, model_type)"
    return f"min_by({column}, {sort_key}) FILTER (WHERE {auc_col} IS NOT NULL)"


def select_best_runs(metrics: DataFrame) -> DataFrame:
    """Select each round's best run by train AUC and by test AUC. Ties go to the simpler model."""
    runs = aggregate(
        metrics,
        RUN_KEY,
        "max(auc) FILTER (WHERE split_name = 'train') AS on_train",
        "max(auc) FILTER (WHERE split_name = 'test') AS on_test",
    )
    return aggregate(
        runs,
        ["round_id"],
        f"{_best_run_value('model_type', 'on_train')} AS best_model",
        "max(on_train) AS train_auc",
        f"{_best_run_value('on_test', 'on_train')} AS test_auc",
        f"{_best_run_value('model_type', 'on_test')} AS best_on_test",
        "max(on_test) AS best_test_auc",
    ).filter("train_auc IS NOT NULL")


def served_versions(versions: DataFrame) -> DataFrame:
    """Return the latest Production version per model name, falling back to the latest overall."""
    served = get_latest_records(
        versions,
        ["model_name"],
        SERVING_ORDER,
        latest_version_no="max(version_no)",
        candidate_version_no="max(version_no) FILTER (WHERE stage = 'Staging')",
    )
    return served.selectExpr(
        "*", "if(stage = 'Production', 'registry', 'local') AS model_source"
    )


def candidate_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version eligible for promotion per model name."""
    return get_latest_records(
        versions.filter(IS_PROMOTION_CANDIDATE), ["model_name"], ["version_no"]
    )


def stage_versions(
    versions: DataFrame, entries: DataFrame, model_name: str
) -> DataFrame:
    """Append `entries`, one per round, as the next versions in Staging, flagged with `is_new`."""
    name_sql = literal(model_name)
    max_ids = collect_single_row(
        versions.selectExpr(
            "coalesce(max(version_id), 0) AS id",
            f"coalesce(max(version_no) FILTER (WHERE model_name = {name_sql}), 0) AS number",
        )
    )
    new_versions = entries.selectExpr(
        "*",
        f"{name_sql} AS model_name",
        "'Staging' AS stage",
        "convert_timezone('UTC', localtimestamp()) AS created_at",
        "true AS is_new",
    )
    combined = union_all([versions.selectExpr("*", "false AS is_new"), new_versions])
    row_number = f"row_number() {over(['model_name', 'is_new'], 'round_id')}"
    id_exprs = {
        "version_id": f"coalesce(version_id, {max_ids['id']}L + {row_number}) AS version_id",
        "version_no": f"coalesce(version_no, {max_ids['number']} + {row_number}) AS version_no",
    }
    return combined.selectExpr(
        *(id_exprs.get(column, column) for column in combined.columns)
    )


def promote_versions(versions: DataFrame, approved: DataFrame) -> DataFrame:
    """Return the registry with approved versions promoted, adding each version's `old_stage`.

    `approved` holds at most one version per model name, with its test metrics. That version moves
    to Production with the metrics as its description. Previous Production versions are archived
    and listed in its `replaced` column.
    """
    production = versions.filter("stage = 'Production'")
    previous = aggregate(
        production, ["model_name"], "sort_array(collect_list(version_no)) AS former"
    )
    promotions = approved.selectExpr(
        "model_name", "version_no AS promoted_no", f"{DESCRIPTION} AS merits"
    ).join(previous, "model_name", "left")
    update_exprs = {
        "stage": "CASE WHEN version_no = promoted_no THEN 'Production' "
        "WHEN promoted_no IS NOT NULL AND stage = 'Production' THEN 'Archived' "
        "ELSE stage END AS stage",
        "description": "if(version_no = promoted_no, merits, description) AS description",
        "replaced": "if(version_no = promoted_no AND stage != 'Production', "
        "coalesce(former, array()), replaced) AS replaced",
    }
    return versions.join(promotions, "model_name", "left").selectExpr(
        *(update_exprs.get(column, column) for column in versions.columns),
        "stage AS old_stage",
    )
