"""Analysis of served predictions: current high-risk customers and observed churn outcomes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.functions.literals import literal, stack
from holdfast.functions.risk import (
    HIGH_RISK_THRESHOLD,
    RISK_LEVELS,
    predicts_churn,
    risk_level,
)
from holdfast.operators.cleaning import CHURNED
from holdfast.operators.deliveries import HAS_CUSTOMER
from holdfast.operators.grouping import aggregate, get_latest_records

# Sort columns that determine a customer's latest prediction.
PREDICTION_ORDER = ["served_at", "prediction_id"]


def customer_outcomes(export: DataFrame) -> DataFrame:
    """Return each customer's `churn` as 0 or 1, from their last labelled export row."""
    labelled = export.filter(f"{HAS_CUSTOMER} AND churn != ''")
    return aggregate(labelled, ["customer_id"], f"max_by({CHURNED}, row_id) AS churn")


def riskiest_customers(log_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` high-risk customers by latest churn probability, with `risk_rank`."""
    columns = ["customer_id", "prediction_id", "probability", "served_at"]
    latest = get_latest_records(
        log_df.filter(HAS_CUSTOMER).select(columns), ["customer_id"], PREDICTION_ORDER
    )
    top_customers = (
        latest.filter(col("probability") >= HIGH_RISK_THRESHOLD)
        .orderBy(desc("probability"), desc("served_at"), "customer_id")
        .limit(top_n)
    )
    rank_expr = (
        "row_number() OVER (ORDER BY probability DESC, served_at DESC, customer_id)"
    )
    return top_customers.selectExpr(f"{rank_expr} AS risk_rank", *columns)


def churn_by_risk(log_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute prediction counts and observed churn per model version and risk level.

    Predictions are pre-aggregated per customer to limit join skew, so a frequently scored customer
    contributes only one row per version and risk level.
    """
    predictions = log_df.select(
        "prediction_id", "customer_id", "version_id", "probability"
    ).distinct()
    per_customer = aggregate(
        predictions,
        ["customer_id", "version_id", f"{risk_level()} AS risk_level"],
        "count(*) AS n",
        "sum(probability) AS probability_sum",
    )
    totals = aggregate(
        per_customer.join(outcomes, "customer_id", "left"),
        ["version_id", "risk_level"],
        "sum(n) AS predictions",
        f"count_if({HAS_CUSTOMER}) AS customers",
        "sum(probability_sum) / sum(n) AS mean_probability",
        "sum(if(churn IS NULL, 0, n)) AS with_outcome",
        "sum(if(churn = 1, n, 0)) AS churned",
    )
    return totals.selectExpr("*", "try_divide(churned, with_outcome) AS churn_rate")


def latest_labelled_scores(log_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the latest probability per version and customer, joined to known `churn` outcomes."""
    keys = ["version_id", "customer_id"]
    valid_df = log_df.filter(f"version_id IS NOT NULL AND {HAS_CUSTOMER}")
    latest = get_latest_records(
        valid_df.select(*keys, *PREDICTION_ORDER, "probability"), keys, PREDICTION_ORDER
    )
    return latest.join(outcomes, "customer_id").select(
        "version_id", "probability", "churn"
    )


def risk_transition_matrix(scores: DataFrame) -> DataFrame:
    """Summarise all nine risk level transitions from `served` to `candidate` probabilities."""
    compared = scores.selectExpr(
        f"{risk_level('served')} AS before",
        f"{risk_level('candidate')} AS after",
        f"{predicts_churn('served')} != {predicts_churn('candidate')} AS changed",
        "abs(served - candidate) AS gap",
    )
    transitions = {
        "_".join(pair): tuple(map(literal, pair))
        for pair in product(RISK_LEVELS, repeat=2)
    }
    measures = {
        "records": "count(*)",
        "changed": "count_if(changed)",
        "gap": "avg(gap)",
    }
    totals = compared.selectExpr(
        *(
            f"{measure} FILTER (WHERE before = {old} AND after = {new}) AS {name}_{suffix}"
            for suffix, (old, new) in transitions.items()
            for name, measure in measures.items()
        )
    )
    rows = [
        (*pair, *(f"{name}_{suffix}" for name in measures))
        for suffix, pair in transitions.items()
    ]
    output_cols = "served_risk, candidate_risk, records, changed_predictions, mean_gap"
    return totals.selectExpr(stack(rows, output_cols))
