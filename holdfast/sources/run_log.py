"""The training run log, which records the model type, settings and metrics of each run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.commits import UpsertTable
from holdfast.sources.tables import create_local_df

_SCHEMA = (
    "run_id string, model_type string, settings map<string, string>, "
    "metrics map<string, double>, location string"
)


@dataclass(frozen=True)
class Run:
    """One model's training run. `run_id` hashes its data and settings, so reruns share an ID."""

    run_id: str
    model_type: str
    settings: dict[str, str]
    metrics: dict[str, float]
    location: str | None = None


def _get_run_log_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{base_dir}/run_log", ["run_id", "model_type"])


def log_runs(spark: SparkSession, base_dir: str, runs: Iterable[Run]) -> None:
    """Upsert runs into the log under `base_dir`. Logging a run again replaces its entry."""
    runs_df = create_local_df(spark, map(asdict, runs), _SCHEMA).coalesce(1)
    _get_run_log_table(spark, base_dir).upsert(
        runs_df.selectExpr("*", "current_timestamp() AS logged_at")
    )


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all runs logged under `base_dir`."""
    return _get_run_log_table(spark, base_dir).read()
