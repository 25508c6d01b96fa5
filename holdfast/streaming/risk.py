"""Streaming jobs over the prediction log: daily risk totals and each customer's latest risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import (
    RISK_COUNT_COLUMNS,
    predicts_churn,
    risk_level,
    risk_count_aggregates,
)
from holdfast.operators.deliveries import HAS_CUSTOMER
from holdfast.operators.grouping import aggregate, get_latest_records
from holdfast.operators.outcomes import PREDICTION_ORDER
from holdfast.plans.outcome import JobResult
from holdfast.schema import PREDICTION_LOG_SCHEMA
from holdfast.settings import DEFAULTS, Settings
from holdfast.streaming.runtime import KeyedStream, read_stream, upsert_stream
from holdfast.streaming.tables import day_partition

CUSTOMER_PARTITIONS = 64
_PREDICTION_COLUMNS = ["prediction_id", "served_at", "version_id", "probability"]


def _read_prediction_stream(
    spark: SparkSession, log: str, settings: Settings
) -> DataFrame:
    return read_stream(spark, log, PREDICTION_LOG_SCHEMA, settings.streams)


def _to_keyed_stream(predictions_df: DataFrame) -> KeyedStream:
    return KeyedStream(predictions_df, ["prediction_id"], "served_at")


def count_risks(
    spark: SparkSession, log: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Maintain `risk_counts`, the prediction counts by risk level per day and model version."""

    def aggregate_batch(predictions_df: DataFrame) -> DataFrame:
        return aggregate(
            predictions_df,
            ["date(served_at) AS served_on", "version_id"],
            *risk_count_aggregates(risk_level()),
            f"count_if({predicts_churn()}) AS predicted_churners",
            "avg(probability) AS mean_probability",
        )

    def merge(totals_df: DataFrame) -> DataFrame:
        return aggregate(
            totals_df,
            ["served_on", "version_id"],
            *(
                f"sum({name}) AS {name}"
                for name in (*RISK_COUNT_COLUMNS, "predicted_churners")
            ),
            "sum(mean_probability * total) / sum(total) AS mean_probability",
        )

    stream = _to_keyed_stream(
        _read_prediction_stream(spark, log, settings).select(_PREDICTION_COLUMNS)
    )
    partition_expr = day_partition("served_on")
    path = f"{out}/risk_counts"
    return JobResult(
        upsert_stream(
            stream, aggregate_batch, merge, partition_expr, path, settings.streams
        )
    )


def track_customers(
    spark: SparkSession, log: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Maintain `latest_risk`, each customer's last served prediction, regardless of log order."""

    def merge(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, ["customer_id"], PREDICTION_ORDER, predictions="sum(predictions)"
        )

    def aggregate_batch(predictions_df: DataFrame) -> DataFrame:
        risk_level_expr = f"{risk_level()} AS risk_level"
        return merge(
            predictions_df.selectExpr(*columns, risk_level_expr, "1L AS predictions")
        )

    columns = ["customer_id", *_PREDICTION_COLUMNS]
    stream = _to_keyed_stream(
        _read_prediction_stream(spark, log, settings)
        .filter(HAS_CUSTOMER)
        .select(columns)
    )
    partition_expr = f"pmod(hash(customer_id), {CUSTOMER_PARTITIONS})"
    path = f"{out}/latest_risk"
    return JobResult(
        upsert_stream(
            stream, aggregate_batch, merge, partition_expr, path, settings.streams
        )
    )
