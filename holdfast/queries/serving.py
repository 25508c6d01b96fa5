"""Queries on scoring requests, production scores and served predictions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.risk import HIGH_RISK_THRESHOLD
from holdfast.functions.values import all_finite
from holdfast.models.model import Model
from holdfast.models.reasons import top_reasons
from holdfast.models.scoring import with_probability
from holdfast.models.serving import request_totals
from holdfast.operators import gates, outcomes
from holdfast.operators.metrics import classifier_metrics
from holdfast.plans import score
from holdfast.schema import FEATURES, NUMERIC
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, ServingSettings
from holdfast.sources.registry import MAX_VERSIONS, Registry
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import (
    collect_bounded,
    load,
    load_repartitioned,
    create_local_df,
    table_path,
)
from holdfast.streaming import risk, traffic

CALL_LIST_SIZE = 100
REASONS_PER_RECORD = 3
_ANSWER = [
    "prediction_id",
    "churn_probability",
    "churn_prediction",
    "risk_level",
    "model_version",
]


def _requests_path(folder: str) -> str:
    return table_path(folder, "score_requests")


def _load_log_and_outcomes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    outcomes_df = outcomes.customer_outcomes(load(spark, folder, "subscribers"))
    return load(spark, folder, "prediction_log"), outcomes_df


def request_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each scoring request as `accepted`, `malformed`, `bad_size` or `bad_record`."""
    validated_df = score.validate_requests(
        spark, _requests_path(folder), new_scratch_path(spark)
    ).table
    return validated_df.select(
        "request_id", "endpoint", "verdict", "record_count", "invalid_records"
    )


def request_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List all validation errors in each record so that callers can fix their data."""
    return score.list_violations(
        spark, _requests_path(folder), new_scratch_path(spark)
    ).table


def request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the 23 training features from every valid request record."""
    features_df = score.extract_features(
        spark, _requests_path(folder), folder, new_scratch_path(spark)
    ).table
    return features_df.drop("record_id", "seen_at")


def score_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score each record of the accepted batch requests with the served model."""
    registry = Registry(spark, folder)
    output_path = new_scratch_path(spark)
    predictions_df = score.score_requests(
        spark, _requests_path(folder), folder, registry, output_path
    ).table
    return predictions_df.select("request_id", "record_no", *_ANSWER, "model_stage")


def batch_risk_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count high-, medium- and low-risk customers per accepted batch request."""
    served_model, mean_charge = score.load_serving_context(
        folder, Registry(spark, folder), DEFAULTS
    )
    return request_totals(
        score.score_batches(
            spark, _requests_path(folder), served_model, mean_charge, DEFAULTS
        )
    )


def score_live_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served model's probability and risk level for every production record."""
    live_path = table_path(folder, "live_set")
    return score.score_table(
        spark, live_path, Registry(spark, folder), new_scratch_path(spark)
    ).table


def serve_chosen_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk totals per model name if its Staging or fallback version served all requests."""
    registry = Registry(spark, folder)
    output_path = new_scratch_path(spark)
    names_df = registry.versions().select("model_name").distinct()
    names = [
        row["model_name"]
        for row in collect_bounded(names_df, MAX_VERSIONS, "model names")
    ]
    if not names:
        return create_local_df(spark, [], score.SERVED_SCHEMA)
    staging_settings = replace(DEFAULTS, serving=ServingSettings(stage="Staging"))
    return score.serve_stage(
        spark,
        _requests_path(folder),
        folder,
        registry,
        output_path,
        staging_settings,
        names,
    ).table


def score_customer_base(spark: SparkSession, folder: str) -> DataFrame:
    """Score the current risk of every active customer, flagging those that cannot be scored."""
    export_path = table_path(folder, "subscribers")
    lines_path = table_path(folder, "export_lines")
    registry = Registry(spark, folder)
    output_path = new_scratch_path(spark)
    return score.score_customers(
        spark, export_path, lines_path, folder, registry, output_path
    ).table


def high_risk_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that most increase each high-risk production record's score."""
    registry = Registry(spark, folder)
    version = registry.served(DEFAULTS.serving.model_name)
    model = registry.load(version) if version else Model("none", intercept=0.0)
    scored_df = with_probability(load_repartitioned(spark, folder, "live_set"), model)
    high_risk_df = scored_df.filter(col("probability") >= HIGH_RISK_THRESHOLD)
    records_df = high_risk_df.select("record_id", "customer_id", *FEATURES).distinct()
    reasons_df = top_reasons(
        records_df, load(spark, folder, "train_set"), model, REASONS_PER_RECORD
    )
    return reasons_df.select(
        "record_id", "reason_no", "customer_id", "feature", "effect"
    )


def compare_candidate_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Build the served-to-candidate risk transition matrix for production records."""
    registry = Registry(spark, folder)
    name = DEFAULTS.serving.model_name
    versions = run_concurrently(
        spark, lambda: registry.served(name), lambda: registry.candidate(name)
    )
    if not all(versions):
        empty_df = create_local_df(spark, [], "served double, candidate double")
        return outcomes.risk_transition_matrix(empty_df).limit(0)
    models = registry.load_all(versions)
    scores_df = load_repartitioned(spark, folder, "live_set").filter(
        all_finite(NUMERIC)
    )
    for column, version in zip(("served", "candidate"), versions):
        scores_df = with_probability(scores_df, models[version["version_id"]], column)
    return outcomes.risk_transition_matrix(
        scores_df.select("record_id", "served", "candidate").distinct()
    )


def top_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention call list: the top 100 customers by latest predicted risk."""
    return outcomes.riskiest_customers(
        load(spark, folder, "prediction_log"), CALL_LIST_SIZE
    )


def churn_by_risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed churn rate per model version and risk level."""
    return outcomes.churn_by_risk(*_load_log_and_outcomes(spark, folder))


def evaluate_served_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each served version against observed outcomes and apply the quality gate."""
    scores_df = outcomes.latest_labelled_scores(*_load_log_and_outcomes(spark, folder))
    return classifier_metrics(scores_df, ["version_id"]).selectExpr(
        *("version_id", "samples AS customers", "churn_rate"),
        *("auc", "f1", "churn_precision", "churn_recall"),
        f"{gates.passes_gate(DEFAULTS.gate)} AS passed",
    )


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream single-customer requests and return one scored or rejected row per request."""
    registry = Registry(spark, folder)
    output_path = new_scratch_path(spark)
    responses_df = traffic.score_arrivals(
        spark, _requests_path(folder), folder, registry, output_path
    ).table
    return responses_df.select("request_id", "received_at", "status", *_ANSWER)


def stream_rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all requests and count them by validation result per week and caller."""
    return traffic.count_rejections(
        spark, _requests_path(folder), new_scratch_path(spark)
    ).table


def stream_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed predictions at each risk level per day and model version."""
    log_path = table_path(folder, "prediction_log")
    return risk.count_risks(spark, log_path, new_scratch_path(spark)).table


def stream_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the prediction log and return each customer's latest probability and risk level."""
    log_path = table_path(folder, "prediction_log")
    return risk.track_customers(spark, log_path, new_scratch_path(spark)).table
