"""Streaming monitors for production records: daily missing values and sliding-window drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import is_in, literal, stack
from holdfast.functions.values import is_missing, truncate_to_week
from holdfast.operators.counts import VALUE_KEY, value_counts
from holdfast.operators.drift import summarize_dataset_drift
from holdfast.operators.group_drift import drift_by_group
from holdfast.operators.grouping import aggregate, get_latest_records
from holdfast.plans.outcome import JobResult
from holdfast.schema import FEATURE_TYPES, LIVE_SCHEMA
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import collect_bounded, read_table
from holdfast.streaming.runtime import (
    KeyedStream,
    read_stream,
    run_stream,
    upsert_stream,
)
from holdfast.streaming.tables import StreamTable, day_partition

WINDOW_WEEKS = 4
# About 10,000 years of weeks, which no micro-batch with valid dates can exceed.
MAX_WEEKS = 530_000
_LAGS = range(0, 7 * WINDOW_WEEKS, 7)


def count_missing(
    spark: SparkSession, live: str, out: str, settings: Settings = DEFAULTS
) -> JobResult:
    """Maintain `missing_values`, the count of missing values per day and feature."""
    features = settings.features.features

    def aggregate_batch(flags_df: DataFrame) -> DataFrame:
        missing_aggs = (f"count_if({name}) AS {name}" for name in features)
        daily_df = aggregate(
            flags_df, ["seen_on"], "count(*) AS records", *missing_aggs
        )
        stack_rows = [
            (literal(name), "records", name, f"{name} / records") for name in features
        ]
        return daily_df.selectExpr(
            "seen_on",
            stack(stack_rows, "feature, record_count, missing_count, missing_share"),
        )

    def merge(counts: DataFrame) -> DataFrame:
        return aggregate(
            counts,
            ["seen_on", "feature"],
            *(f"sum({name}) AS {name}" for name in ("record_count", "missing_count")),
            "sum(missing_count) / sum(record_count) AS missing_share",
        )

    flags_df = read_stream(spark, live, LIVE_SCHEMA, settings.streams).selectExpr(
        "record_id",
        "date(coalesce(seen_at, loaded_at)) AS seen_on",
        *(f"{is_missing(name, FEATURE_TYPES[name])} AS {name}" for name in features),
    )
    stream = KeyedStream(flags_df, ["record_id"], "seen_on")
    partition_expr = day_partition("seen_on")
    path = f"{out}/missing_values"
    return JobResult(
        upsert_stream(
            stream, aggregate_batch, merge, partition_expr, path, settings.streams
        )
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return aggregate(counts, ["week_start", *VALUE_KEY], "sum(n) AS n")


def _get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    return get_latest_records(verdicts, ["window_start"], ["commit_no"])


def _count_affected_windows(
    weekly_counts: StreamTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the value counts of every window that contains a week present in `batch_df`."""
    weeks_df = batch_df.selectExpr(f"{day_partition('week_start')} AS day").distinct()
    changed_weeks = collect_bounded(weeks_df, MAX_WEEKS, "weeks")
    starts = {week["day"] - lag for week in changed_weeks for lag in _LAGS}
    counts_df = weekly_counts.read_parts(
        {start + lag for start in starts for lag in _LAGS}, batch_id
    )
    start_exprs = ", ".join(f"week_start - {lag}" for lag in _LAGS)
    windows_df = counts_df.selectExpr(
        "*", f"explode(array({start_exprs})) AS window_start"
    )
    affected_df = windows_df.filter(is_in(day_partition("window_start"), starts))
    return aggregate(affected_df, ["window_start", *VALUE_KEY], "sum(n) AS n")


def watch_drift(
    spark: SparkSession,
    reference: str,
    live: str,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Maintain `window_drift`, the drift verdict for each four-week window starting on a Monday.

    Records are stored only as additive weekly value counts. Each micro-batch adds its counts and
    recomputes drift for the affected windows, so late-arriving records update past results.
    """
    reference_df = read_table(spark, reference)
    roles = settings.features.only(reference_df.columns)
    baseline_df = materialize(value_counts({"n": reference_df}, roles))
    weekly_counts = StreamTable(
        spark, f"{out}/weekly_counts", day_partition("week_start"), _merge_counts
    )
    verdicts = StreamTable(
        spark,
        f"{out}/window_drift",
        day_partition("window_start"),
        _get_latest_verdicts,
    )

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        weekly_counts.add(
            value_counts({"n": batch_df}, roles, ["week_start"]), batch_id
        )
        counts_df = _count_affected_windows(weekly_counts, batch_df, batch_id)
        drift_df = drift_by_group(
            baseline_df, counts_df, ["window_start"], roles, settings.drift
        )
        count_agg = "max(record_count) AS record_count"
        verdicts.add(
            summarize_dataset_drift(
                drift_df, settings.drift, ["window_start"], count_agg
            ),
            batch_id,
        )

    live_df = read_stream(spark, live, LIVE_SCHEMA, settings.streams).filter(
        "seen_at IS NOT NULL"
    )
    week_start_expr = f"{truncate_to_week('seen_at')} AS week_start"
    records_df = live_df.selectExpr(
        "record_id", "seen_at", week_start_expr, *roles.features
    )
    stream = KeyedStream(records_df, ["record_id"], "seen_at")
    run_stream(stream, update_drift, f"{out}/window_drift/state", settings.streams)
    return JobResult(verdicts.read())
