"""Request scoring shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.literals import literal
from holdfast.functions.risk import (
    prediction_columns,
    prediction_id,
    risk_level,
    risk_count_aggregates,
)
from holdfast.models.model import Model
from holdfast.models.scoring import with_probability
from holdfast.operators import requests
from holdfast.operators.grouping import aggregate
from holdfast.sources.registry import ServedModel

_REQUEST_COLUMNS = ["request_id", "caller", "received_at"]
IS_ACCEPTED = "verdict = 'accepted'"


def featurize_requests(
    requests_df: DataFrame, mean_charge: float, max_records: int
) -> DataFrame:
    """Parse and validate requests and derive their features in one pass, without a shuffle.

    An accepted request produces one row per record, with `record_no` and its features. A rejected
    request produces a single row that keeps its `body` and lists its `violations`.
    """
    validated_df = requests.with_verdict(
        requests.parse_bodies(requests_df), max_records
    ).selectExpr(
        *_REQUEST_COLUMNS,
        "verdict",
        f"if({IS_ACCEPTED}, NULL, body) AS body",
        f"if({IS_ACCEPTED}, NULL, {requests.violations_expr()}) AS violations",
        f"posexplode_outer(if({IS_ACCEPTED}, records, NULL)) AS (place, record)",
    )
    records_df = validated_df.selectExpr("* EXCEPT (place)", "place + 1 AS record_no")
    return requests.featurize_records(records_df, mean_charge)


def answer_calls(
    requests_df: DataFrame, model: Model, mean_charge: float, max_records: int
) -> DataFrame:
    """Score the output of `featurize_requests`, replacing the features with `probability`.

    Duplicate requests produce identical rows, which are much cheaper to deduplicate than the bodies.
    """
    scored_df = with_probability(
        featurize_requests(requests_df, mean_charge, max_records), model
    )
    return scored_df.select(
        *_REQUEST_COLUMNS, "verdict", "body", "violations", "record_no", "probability"
    )


def predictions(answers: DataFrame, served_model: ServedModel) -> DataFrame:
    """Format scored records for callers. Rescoring a record gives the same `prediction_id`."""
    name = literal(served_model.model_name)
    version = f"int({literal(served_model.version_no)})"
    return answers.filter(IS_ACCEPTED).selectExpr(
        *_REQUEST_COLUMNS,
        "record_no",
        f"{prediction_id('request_id', 'record_no', name, version)} AS prediction_id",
        *prediction_columns(),
        f"{name} AS model_name",
        f"{version} AS model_version",
        f"{literal(served_model.stage)} AS model_stage",
        f"{literal(served_model.source)} AS model_source",
        "current_timestamp() AS scored_at",
    )


def refusals(answers: DataFrame) -> DataFrame:
    """Return rejected requests with their original body, verdict and all rule violations."""
    return answers.filter(f"NOT {IS_ACCEPTED}").select(
        *_REQUEST_COLUMNS, "body", "verdict", "violations"
    )


def request_totals(answers: DataFrame) -> DataFrame:
    """Count the records at each risk level per accepted request."""
    return aggregate(
        answers.filter(IS_ACCEPTED),
        ["request_id", "caller"],
        *risk_count_aggregates(risk_level()),
    )
