"""Cohort profiling: summary statistics, churn by category, class sizes and train/test overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.features import DEFAULT_MEAN_CHARGE
from holdfast.functions.literals import literal, literal_list
from holdfast.functions.values import as_category, as_number
from holdfast.operators.counts import aggregate_by_category
from holdfast.operators.grouping import aggregate, union_datasets, union_all
from holdfast.operators.joins import salted_join
from holdfast.schema import INPUTS, LABEL, Roles
from holdfast.sources.tables import collect_bounded, collect_single_row

MEAN_CHARGE = f"coalesce(avg(monthly_charges), {literal(DEFAULT_MEAN_CHARGE)})"
# Maps each profile metric to the (feature, value) pair whose share it reports.
_PROFILE_CATEGORIES = {
    "fiber_share": ("internet_service", "Fiber optic"),
    "month_to_month_share": ("contract", "Month-to-month"),
    "senior_share": ("senior_citizen", "1"),
    "long_term_share": ("is_long_term", "1"),
}


def mean_charge(train: DataFrame) -> float:
    """Return the mean monthly charge used for normalization at serving time."""
    return collect_single_row(train.selectExpr(f"{MEAN_CHARGE} AS mean"))["mean"]


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the data."""
    counts = collect_bounded(
        df.groupBy(LABEL).count(), 2, f"different values of {LABEL}"
    )
    return {row[LABEL]: row["count"] for row in counts}


def build_cohort_metadata(train: DataFrame, test: DataFrame, roles: Roles) -> DataFrame:
    """Return one row with a prepared cohort's feature lists, sizes, churn rate and mean charge."""
    roles = roles.only(train.columns)
    features = [name for name in train.columns if name not in ("row_id", LABEL)]
    feature_lists = {
        "numeric": roles.numeric,
        "categorical": roles.categorical,
        "all": features,
    }
    combined = union_all(
        [
            train.selectExpr("true AS trains", LABEL, "monthly_charges"),
            test.selectExpr("false AS trains"),
        ]
    )
    return combined.selectExpr(
        *(
            f"CAST(array({literal_list(names)}) AS array<string>) AS {kind}_features"
            for kind, names in feature_lists.items()
        ),
        f"{literal(LABEL)} AS target",
        "count_if(trains) AS train_samples",
        "count_if(NOT trains) AS test_samples",
        f"avg({LABEL}) AS churn_rate_train",
        f"{MEAN_CHARGE} AS mean_monthly",
    )


def profile_tables(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count, mean tenure and charge, and four key category shares."""
    agg_exprs = [
        "count(*) AS row_count",
        *(
            f"avg({as_number(name)}) AS mean_{name}"
            for name in ("tenure", "monthly_charges")
        ),
        *(
            f"avg(int({as_category(feature)} = {literal(value)})) AS {name}"
            for name, (feature, value) in _PROFILE_CATEGORIES.items()
        ),
    ]
    return union_all(
        df.selectExpr(f"{literal(name)} AS dataset", *agg_exprs)
        for name, df in datasets.items()
    )


def churn_by_category(datasets: dict[str, DataFrame], roles: Roles) -> DataFrame:
    """Compute churn rate and lift per dataset and category.

    Lift is relative to the dataset's overall churn rate, reported in the ('all', 'all') row.
    """
    combined = union_datasets(datasets, [LABEL, *roles.categorical])
    agg_exprs = ["count(*) AS customers", f"count_if({LABEL} = 1) AS churners"]
    totals = aggregate(combined, ["dataset"], *agg_exprs)
    counts = union_all(
        [
            aggregate_by_category(combined, roles.categorical, ["dataset"], *agg_exprs),
            totals.selectExpr("*", "'all' AS feature", "'all' AS category"),
        ]
    )
    overall_rates = broadcast(
        totals.selectExpr("dataset", "churners / customers AS overall")
    )
    return counts.join(overall_rates, "dataset").selectExpr(
        *("dataset", "feature", "category", "customers", "churners"),
        "churners / customers AS churn_rate",
        "try_divide(churners / customers, overall) AS lift",
    )


def find_train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return test rows that match a training row on ID or on all input columns.

    Training rows are aggregated before the join, so duplicates on both sides cannot cause fan-out.
    """
    train_counts = aggregate(
        train, INPUTS, "count(*) AS matches", f"count_if({LABEL} = 1) AS churners"
    )
    joined = salted_join(
        test.select("row_id", LABEL, *INPUTS), train_counts, INPUTS, ["row_id"]
    )
    return (
        joined.join(train.selectExpr("row_id", "true AS in_train"), "row_id", "left")
        .filter("in_train OR matches > 0")
        .selectExpr(
            "row_id",
            LABEL,
            "in_train IS NOT NULL AS same_row_id",
            "coalesce(matches, 0) AS train_matches",
            "coalesce(churners, 0) AS train_churners",
        )
    )
