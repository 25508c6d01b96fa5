"""Two-stage aggregation of quantile sketches.

Spark merges all sketches for a group in one task, and a large scan produces a million of them.
Pre-aggregating by `SKETCH_PART` merges a few hundred at a time into evenly spaced quantiles.
Weighted by each part's row count, these approximate the whole group with the same rank error.
"""

from __future__ import annotations

from holdfast.functions.literals import literal_list

SKETCH_POINTS = 500
SKETCH_PART = "spark_partition_id() DIV 256 AS part"


def sketch_points(value: str) -> str:
    """Aggregate `value` into evenly spaced quantiles with a rank error of at most 0.12%."""
    quantile_levels = literal_list(
        (i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)
    )
    return f"percentile_approx({value}, array({quantile_levels}), {10 * SKETCH_POINTS})"
