"""Generate the full monitoring report as an HTML page and as JSON."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from html import escape

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import associations, binning, drift, quality
from holdfast.operators.counts import value_counts
from holdfast.plans.monitor import drift_failure_message, read_reference_and_current
from holdfast.plans.outcome import JobResult
from holdfast.schema import Roles
from holdfast.session import run_concurrently
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources import files
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import collect_bounded, create_local_df

# Sections have one row per feature, bin or feature pair, never one per customer or value.
MAX_SECTION_ROWS = 10_000

_SUBJECT_COLUMNS = ("dataset", "feature", "feature_a", "feature_b", "bin_no")
_FIGURES_SCHEMA = (
    "section string, subject string, measure string, value double, label string"
)
_STYLE = (
    "body { font-family: sans-serif; margin: 2em } table { border-collapse: collapse } "
    "th, td { padding: 0.2em 0.8em; text-align: right; border-bottom: 1px solid lightgray }"
)


def _section_builders(
    datasets: dict[str, DataFrame], roles: Roles, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report section that applies to the common features."""
    counts_df = materialize(value_counts(datasets, roles))
    feature_drift_df = materialize(
        drift.feature_drift(counts_df, roles, settings.drift)
    )
    builders = {
        "verdict": lambda: drift.summarize_dataset_drift(
            feature_drift_df, settings.drift
        ),
        "feature_drift": lambda: feature_drift_df,
        "tables": lambda: quality.table_summaries(datasets, counts_df, roles),
        "missing_values": lambda: quality.missing_summary(counts_df, drift.SIDES),
        "numeric_summary": lambda: quality.numeric_summary(
            counts_df, drift.SIDES, roles
        ),
        "categorical_summary": lambda: quality.categorical_summary(
            counts_df, drift.SIDES, roles
        ),
    }
    if roles.numeric:
        builders["histograms"] = lambda: binning.histograms(
            *datasets.values(), roles.numeric
        )
    if len(roles.numeric) > 1:
        builders["correlations"] = lambda: associations.correlations(
            datasets, roles.numeric
        )
    if len(roles.categorical) > 1:
        builders["associations"] = lambda: associations.cramers_v(
            datasets, roles.categorical
        )
    return builders


def _subject_key(line: dict) -> list:
    return [line[column] for column in _SUBJECT_COLUMNS if column in line]


def _collect_section_rows(section: Callable[[], DataFrame]) -> list[dict]:
    return sorted(
        collect_bounded(section(), MAX_SECTION_ROWS, "report lines"), key=_subject_key
    )


def _render_html(sections: dict[str, list[dict]], heading: str) -> str:
    def render_cell(value) -> str:
        text = (
            f"{value:.4f}"
            if isinstance(value, float)
            else "" if value is None else str(value)
        )
        return f"<td>{escape(text)}</td>"

    parts = [
        '<!DOCTYPE html><meta charset="utf-8"><title>Monitoring report</title>',
        f"<style>{_STYLE}</style>",
        f"<h1>Monitoring report</h1><p>{escape(heading)}</p>",
    ]
    for name, rows in sections.items():
        if rows:
            parts.append(f"<h2>{name.replace('_', ' ').capitalize()}</h2><table>")
            parts.append(
                f"<tr>{''.join(f'<th>{column}</th>' for column in rows[0])}</tr>"
            )
            parts += (
                f"<tr>{''.join(map(render_cell, row.values()))}</tr>" for row in rows
            )
            parts.append("</table>")
    return "\n".join(parts)


def _flatten_report(sections: dict[str, list[dict]]) -> list[dict]:
    """Unpivot the report to one row per metric: numbers and booleans in `value`, text in `label`."""
    return [
        {
            "section": name,
            "subject": "/".join(map(str, _subject_key(row))),
            "measure": metric,
            "value": float(value) if isinstance(value, (int, float)) else None,
            "label": value if isinstance(value, str) else None,
        }
        for name, rows in sections.items()
        for row in rows
        for metric, value in row.items()
        if metric not in _SUBJECT_COLUMNS
    ]


def write_report(
    spark: SparkSession,
    reference: str,
    current: str,
    out: str,
    settings: Settings = DEFAULTS,
) -> JobResult:
    """Write `monitoring_report.html` and `.json` on both tables; fail on drift."""
    builders = _section_builders(
        *read_reference_and_current(spark, reference, current, settings), settings
    )
    section_rows = run_concurrently(
        spark,
        *(partial(_collect_section_rows, builder) for builder in builders.values()),
    )
    sections = dict(zip(builders, section_rows))
    metadata = {
        "reference": reference,
        "current": current,
        "timestamp": files.timestamp(),
    }
    heading = "{current} against {reference}, as of {timestamp}".format(**metadata)
    files.write_json(spark, f"{out}/monitoring_report.json", metadata | sections)
    files.write_text(
        spark, f"{out}/monitoring_report.html", _render_html(sections, heading)
    )
    drift_summary = sections["verdict"][0]
    metrics_df = create_local_df(spark, _flatten_report(sections), _FIGURES_SCHEMA)
    return JobResult(metrics_df, drift_summary, drift_failure_message(drift_summary))
