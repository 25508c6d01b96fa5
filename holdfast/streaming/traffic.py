"""Streaming jobs that score incoming requests and monitor rejection rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.values import truncate_to_week
from holdfast.models import serving
from holdfast.operators import requests as calls
from holdfast.operators.grouping import aggregate, union_all
from holdfast.plans.outcome import JobResult
from holdfast.plans.score import load_serving_context
from holdfast.schema import REQUESTS_SCHEMA
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.registry import Registry
from holdfast.sources.tables import spread
from holdfast.streaming.runtime import (
    KeyedStream,
    append_stream,
    read_stream,
    upsert_stream,
)
from holdfast.streaming.tables import day_partition


def _read_scoring_requests(
    spark: SparkSession, path: str, settings: Settings, *endpoints: str
) -> DataFrame:
    stream_df = read_stream(spark, path, REQUESTS_SCHEMA, settings.streams)
    return spread(calls.filter_by_endpoint(stream_df, endpoints), path)


def score_arrivals(
    spark: SparkSession,
    requests: str,
    data: str,
    registry: Registry,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Score single-customer requests and append the results to `predictions` or `refused_requests`.

    The model is loaded at startup, so a promotion takes effect when the stream is restarted.
    """
    served_model, mean = load_serving_context(data, registry, settings)
    requests_df = _read_scoring_requests(
        spark, requests, settings, calls.SINGLE_ENDPOINT
    )
    responses_df = serving.answer_calls(
        requests_df, served_model.model, mean, max_records=1
    )
    outputs = {
        "predictions": lambda batch_df: serving.predictions(batch_df, served_model),
        "refused_requests": serving.refusals,
    }
    keyed_stream = KeyedStream(responses_df, ["request_id"], "received_at")
    scored_df, rejected_df = append_stream(keyed_stream, outputs, out, settings.streams)
    with_status = [
        scored_df.selectExpr("*", "'scored' AS status"),
        rejected_df.selectExpr("*", "'rejected' AS status"),
    ]
    return JobResult(union_all(with_status), served_model.origin)


def count_rejections(
    spark: SparkSession, requests: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Upsert request counts for each verdict into `rejection_rates`, keyed by week and caller."""

    def count_verdicts(batch_df: DataFrame) -> DataFrame:
        flag_exprs = (
            f"int(verdict = '{verdict}') AS {verdict}" for verdict in calls.VERDICTS
        )
        week_expr = f"{truncate_to_week('received_at')} AS week_start"
        return merge_counts(
            batch_df.selectExpr(week_expr, "caller", "1 AS requests", *flag_exprs)
        )

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return aggregate(
            counts_df,
            ["week_start", "caller"],
            *(f"sum({name}) AS {name}" for name in ("requests", *calls.VERDICTS)),
            "sum(requests - accepted) / sum(requests) AS rejection_rate",
        )

    parsed_df = calls.parse_bodies(
        _read_scoring_requests(spark, requests, settings, *calls.ENDPOINTS)
    )
    validated_df = calls.with_verdict(parsed_df, settings.serving.max_batch_records)
    verdicts_df = validated_df.select("request_id", "received_at", "caller", "verdict")
    keyed_stream = KeyedStream(verdicts_df, ["request_id"], "received_at")
    partition_expr = day_partition("week_start")
    path = f"{out}/rejection_rates"
    return JobResult(
        upsert_stream(
            keyed_stream,
            count_verdicts,
            merge_counts,
            partition_expr,
            path,
            settings.streams,
        )
    )
