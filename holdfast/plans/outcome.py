"""The result type returned by jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, summary metrics and failure message if a gate or check failed."""

    table: DataFrame
    report: dict = field(default_factory=dict)
    failure: str | None = None


def result_from_checks(checks_df: DataFrame) -> JobResult:
    """Collect a small, saved table of checks into a `JobResult` that fails if any check failed."""
    rows = checks_df.collect()
    failed_checks = ", ".join(row.check_name for row in rows if not row.passed)
    observed_values = {row.check_name: row.observed for row in rows}
    return JobResult(
        checks_df,
        observed_values,
        f"these checks failed: {failed_checks}" if failed_checks else None,
    )
