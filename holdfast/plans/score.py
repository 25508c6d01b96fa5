"""Validation and scoring jobs for stored requests and production tables."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.features import DEFAULT_MEAN_CHARGE
from holdfast.functions.literals import literal
from holdfast.functions.risk import (
    RISK_COUNT_COLUMNS,
    prediction_columns,
    risk_count_aggregates,
)
from holdfast.models import serving
from holdfast.models.scoring import with_probability
from holdfast.operators import cleaning
from holdfast.operators import requests as calls
from holdfast.operators.cohorts import mean_charge
from holdfast.operators.grouping import aggregate, union_all
from holdfast.plans.ingest import merge_deliveries
from holdfast.plans.outcome import JobResult
from holdfast.plans.prepare import METADATA_FILE
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.registry import Registry, ServedModel
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import (
    load,
    create_local_df,
    collect_single_row,
    read_table,
    save,
    overwrite_partitions,
    spread,
    table_path,
)

_REQUEST_COLUMNS = ["request_id", "caller", "endpoint", "received_at", "body"]
SERVED_SCHEMA = (
    "model_name string, version_no int, model_version string, model_stage string, "
    f"model_source string, {', '.join(f'{name} bigint' for name in RISK_COUNT_COLUMNS)}"
)


def _elapsed(start_time: float) -> dict:
    return {"processing_time_ms": round(1000 * (time.perf_counter() - start_time), 2)}


def resolve_mean_charge(spark: SparkSession, data: str) -> float:
    """Return the mean monthly charge from metadata, else from the train table, else the default."""
    if files.exists(spark, f"{data}/{METADATA_FILE}"):
        return files.read_json(spark, f"{data}/{METADATA_FILE}")["mean_monthly"]
    if files.exists(spark, table_path(data, "train_set")):
        return mean_charge(load(spark, data, "train_set"))
    return DEFAULT_MEAN_CHARGE


def load_serving_context(
    data: str, registry: Registry, settings: Settings
) -> tuple[ServedModel, float]:
    """Load the served model and the mean monthly charge used to derive request features."""
    return run_concurrently(
        registry.spark,
        lambda: registry.load_served(
            settings.serving.model_name, settings.serving.stage
        ),
        lambda: resolve_mean_charge(registry.spark, data),
    )


def read_requests(spark: SparkSession, path: str, *endpoints: str) -> DataFrame:
    """Read stored requests for the given endpoints (both by default), without deduplicating."""
    requests_df = read_table(spark, path, _REQUEST_COLUMNS)
    filtered_df = calls.filter_by_endpoint(requests_df, endpoints or calls.ENDPOINTS)
    return spread(filtered_df, path)


def score_batches(
    spark: SparkSession,
    requests: str,
    served: ServedModel,
    mean_monthly: float,
    settings: Settings,
) -> DataFrame:
    """Score the stored batch requests and deduplicate the responses."""
    batches_df = read_requests(spark, requests, calls.BATCH_ENDPOINT)
    max_records = settings.serving.max_batch_records
    return serving.answer_calls(
        batches_df, served.model, mean_monthly, max_records
    ).distinct()


def score_requests(
    spark: SparkSession,
    requests: str,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Score batch requests and write `predictions`, `request_totals` and `refused_requests`."""
    start_time = time.perf_counter()
    served, mean_monthly = load_serving_context(data, registry, settings)
    responses_df = materialize(
        score_batches(spark, requests, served, mean_monthly, settings)
    )
    predictions_df = serving.predictions(responses_df, served)
    saved_df, totals, *_ = run_concurrently(
        spark,
        lambda: save(predictions_df, out, "predictions"),
        lambda: collect_single_row(predictions_df.selectExpr(*risk_count_aggregates())),
        lambda: save(serving.request_totals(responses_df), out, "request_totals"),
        lambda: save(serving.refusals(responses_df), out, "refused_requests"),
    )
    return JobResult(saved_df, served.origin | totals | _elapsed(start_time))


def serve_stage(
    spark: SparkSession,
    requests: str,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] | None = None,
) -> JobResult:
    """Score all valid requests with the configured stage's model and write `served_predictions`.

    The result has the model source and risk counts for each of `model_names`, which defaults to the
    configured model. A fallback model is reported with stage Production and version `local`.
    """
    start_time = time.perf_counter()
    config = settings.serving
    unique_names = dict.fromkeys(model_names or [config.model_name])
    loaded_models = (registry.load_served(name, config.stage) for name in unique_names)
    models = [
        replace(m, stage="Production") if m.source == "local" else m
        for m in loaded_models
    ]
    mean_monthly = resolve_mean_charge(spark, data)
    max_records = config.max_batch_records
    features_df = serving.featurize_requests(
        read_requests(spark, requests), mean_monthly, max_records
    )
    # Only accepted requests have records. Filtering on `verdict` would evaluate every rule twice.
    accepted_df = features_df.filter("record_no IS NOT NULL")
    records_df = materialize(accepted_df.drop("body", "violations").distinct())
    prediction_dfs = (
        serving.predictions(with_probability(records_df, m.model), m) for m in models
    )
    saved_df = save(union_all(prediction_dfs), out, "served_predictions")
    count_rows = aggregate(saved_df, ["model_name"], *risk_count_aggregates()).collect()
    totals_by_model = {row.model_name: row.asDict() for row in count_rows}
    rows = [
        m.origin
        | {"version_no": m.version_no}
        | {"model_version": "local" if m.source == "local" else str(m.version_no)}
        | totals_by_model.get(m.model_name, dict.fromkeys(RISK_COUNT_COLUMNS, 0))
        for m in models
    ]
    return JobResult(
        create_local_df(spark, rows, SERVED_SCHEMA),
        {"models": rows} | _elapsed(start_time),
    )


def validate_requests(
    spark: SparkSession, requests: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Write each request with its `verdict` to `accepted_requests` or `rejected_requests`."""
    parsed_df = calls.parse_bodies(read_requests(spark, requests))
    validated_df = calls.with_verdict(parsed_df, settings.serving.max_batch_records)
    validated_df = materialize(validated_df.drop("records").distinct())
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: save(
            validated_df.filter("verdict = 'accepted'"), out, "accepted_requests"
        ),
        lambda: save(
            validated_df.filter("verdict != 'accepted'"), out, "rejected_requests"
        ),
    )
    return JobResult(accepted_df.union(rejected_df))


def list_violations(spark: SparkSession, requests: str, out: str) -> JobResult:
    """Write all validation rule violations for each record to `request_violations`."""
    violations_df = calls.violations(calls.parse_bodies(read_requests(spark, requests)))
    return JobResult(save(violations_df.distinct(), out, "request_violations"))


def extract_features(
    spark: SparkSession, requests: str, data: str, out: str
) -> JobResult:
    """Write the 23 features of every valid record to `request_features` for monitoring.

    Like other production tables, the output has `record_id` and `seen_at` (the request timestamp).
    """
    parsed_df = calls.parse_bodies(read_requests(spark, requests))
    records_df = calls.explode_valid_records(parsed_df, ["request_id", "received_at"])
    features_df = calls.featurize_records(
        records_df, resolve_mean_charge(spark, data)
    ).distinct()
    keyed_df = features_df.selectExpr(
        "xxhash64(request_id, record_no) AS record_id", "*"
    )
    saved_df = save(
        keyed_df.withColumnRenamed("received_at", "seen_at"), out, "request_features"
    )
    return JobResult(saved_df)


def score_table(
    spark: SparkSession,
    live: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Score a production table and overwrite the model version's partition of `live_scores`."""
    served = registry.load_served(settings.serving.model_name, settings.serving.stage)
    records_df = read_table(
        spark, live, ["record_id", "customer_id", *settings.features.features]
    )
    scores_df = with_probability(records_df, served.model)
    deduplicated_df = scores_df.select(
        "record_id", "customer_id", "probability"
    ).distinct()
    predictions_df = deduplicated_df.selectExpr(
        "record_id",
        "customer_id",
        *prediction_columns(),
        f"int({literal(served.version_no)}) AS model_version",
    )
    saved_df = overwrite_partitions(predictions_df, out, "live_scores", "model_version")
    return JobResult(saved_df, served.origin)


def score_customers(
    spark: SparkSession,
    export: str,
    lines: str,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Upsert deliveries into the customer data and write active customers' risk to `customer_risk`.

    Missing inputs are filled with defaults. Customers that still fail validation are marked
    `rejected` and written to `rejected_customers` with the reasons. Both tables are fully
    overwritten, so they never retain churned customers or scores from a previous model.
    """
    served, mean_monthly = load_serving_context(data, registry, settings)
    active_df = merge_deliveries(spark, export, lines, out).table.filter(
        "NOT churn <=> 'Yes'"
    )
    validated_df = materialize(
        cleaning.scoring_records(active_df, ["customer_id"], mean_monthly)
    )
    is_valid = "size(problems) = 0"
    predictions_df = with_probability(validated_df, served.model).selectExpr(
        "customer_id",
        f"if({is_valid}, 'scored', 'rejected') AS status",
        *prediction_columns(f"if({is_valid}, probability, NULL)"),
        f"if({is_valid}, int({literal(served.version_no)}), NULL) AS model_version",
    )
    rejected_df = validated_df.filter(f"NOT {is_valid}").select(
        "customer_id", "problems"
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: save(predictions_df, out, "customer_risk"),
        lambda: save(rejected_df, out, "rejected_customers"),
    )
    return JobResult(saved_df, served.origin)
