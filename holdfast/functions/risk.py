"""Convert churn probabilities into predictions and risk levels for the retention team."""

from __future__ import annotations

# The decision threshold is exclusive; the medium and high risk thresholds are inclusive.
DECISION_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.35
HIGH_RISK_THRESHOLD = 0.60
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")
RISK_COUNT_COLUMNS = ("total", "high_risk_count", "medium_risk_count", "low_risk_count")
PROBABILITY_DECIMALS = 4


def predicts_churn(probability: str = "probability") -> str:
    """Check whether the probability exceeds the decision threshold."""
    return f"({probability} > {DECISION_THRESHOLD}D)"


def risk_level(probability: str = "probability") -> str:
    """Bucket a probability into LOW, MEDIUM or HIGH; null if the probability is null."""
    return (
        f"CASE WHEN {probability} < {MEDIUM_RISK_THRESHOLD}D THEN 'LOW' "
        f"WHEN {probability} < {HIGH_RISK_THRESHOLD}D THEN 'MEDIUM' "
        f"WHEN {probability} >= {HIGH_RISK_THRESHOLD}D THEN 'HIGH' END"
    )


def prediction_columns(probability: str = "probability") -> list[str]:
    """Build the response columns. The prediction and risk level use the unrounded probability."""
    return [
        f"bround({probability}, {PROBABILITY_DECIMALS}) AS churn_probability",
        f"{predicts_churn(probability)} AS churn_prediction",
        f"{risk_level(probability)} AS risk_level",
    ]


def risk_count_aggregates(level: str = "risk_level") -> list[str]:
    """Build the `RISK_COUNT_COLUMNS` aggregates: total predictions and a count per risk level."""
    return ["count(*) AS total"] + [
        f"count_if({level} = '{name}') AS {name.lower()}_risk_count"
        for name in reversed(RISK_LEVELS)
    ]


def prediction_id(*key_parts: str) -> str:
    """Build a deterministic, name-based UUID, so rescoring a record yields the same id."""
    # Insert dashes right to left; two overlays also set the UUID's variant and version digits.
    # Binary values are sliced by byte offset, which avoids the character scan that strings need.
    digest = f"binary(md5(concat_ws(':', {', '.join(key_parts)})))"
    for position, replacement, length in (
        (21, "-", 0),
        (17, "-8", 1),
        (13, "-3", 1),
        (9, "-", 0),
    ):
        digest = f"overlay({digest}, binary('{replacement}'), {position}, {length})"
    return f"string({digest})"
