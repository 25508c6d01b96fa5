"""Queries that detect, test and explain data drift relative to the training set."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import binning, drift, group_drift, requests, significance
from holdfast.operators.counts import unpivot_datasets, value_counts
from holdfast.operators.grouping import aggregate
from holdfast.operators.sampling import sample_records
from holdfast.plans import monitor
from holdfast.plans.score import read_requests
from holdfast.schema import (
    DEFAULT_FEATURE_ROLES,
    CATEGORICAL,
    FEATURES,
    INPUTS,
    NUMERIC,
    Roles,
)
from holdfast.settings import DEFAULTS, DriftSettings
from holdfast.sources.scratch import materialize, new_scratch_path
from holdfast.sources.tables import load, load_all, table_path
from holdfast.streaming.production import watch_drift

QUICK_CHECK_ROWS = 500
_LIMITS = DEFAULTS.drift
_CONTINUOUS = DEFAULT_FEATURE_ROLES.only(DEFAULT_FEATURE_ROLES.continuous)
_CATEGORICAL = DEFAULT_FEATURE_ROLES.only(CATEGORICAL)


def _load_reference_and_current(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    return dict(
        zip(drift.SIDES, load_all(spark, folder, "train_set", "live_set").values())
    )


def _run_drift_check(
    spark: SparkSession, folder: str, current: str, **options
) -> DataFrame:
    reference_path = table_path(folder, "train_set")
    output_path = new_scratch_path(spark)
    return monitor.check_drift(
        spark, reference_path, current, output_path, **options
    ).table


def _value_counts_vs_train(spark: SparkSession, folder: str, roles: Roles) -> DataFrame:
    """Return test and production value counts, each paired with the training counts."""
    train_df, test_df, live_df = load_all(
        spark, folder, "train_set", "test_set", "live_set"
    ).values()
    counts_df = value_counts(
        {"reference": train_df, "test_set": test_df, "live_set": live_df}, roles
    )
    paired_df = unpivot_datasets(counts_df, ["test_set", "live_set"], "current")
    return paired_df.withColumnRenamed("dataset", "current_set")


def drift_check_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dataset drift for the test set, which is expected to show no drift."""
    return drift.summarize_dataset_drift(
        _run_drift_check(spark, folder, table_path(folder, "test_set")), _LIMITS
    )


def drift_check_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return each production feature's drift score against training and the overall status."""
    return _run_drift_check(spark, folder, table_path(folder, "live_set"))


def drift_check_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Check drift on 500 sampled production records, selecting each feature's method adaptively."""
    adaptive_settings = replace(DEFAULTS, drift=DriftSettings(adaptive=True))
    live_path = table_path(folder, "live_set")
    return _run_drift_check(
        spark,
        folder,
        live_path,
        settings=adaptive_settings,
        sample_rows=QUICK_CHECK_ROWS,
    )


def generate_skewed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a synthetic population with injected drift, the same size as the training set."""
    row_count = load(spark, folder, "train_set").count()
    return monitor.generate_population(spark, new_scratch_path(spark), row_count).table


def drift_check_generated(spark: SparkSession, folder: str) -> DataFrame:
    """Run the drift check on the synthetic population to verify that injected drift is detected."""
    output_path = new_scratch_path(spark)
    monitor.generate_population(
        spark, output_path, load(spark, folder, "train_set").count()
    )
    feature_drift_df = _run_drift_check(
        spark, folder, table_path(output_path, monitor.POPULATION)
    )
    return feature_drift_df.select("feature", "method", "score", "drifted", "status")


def sample_current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deterministic sample of 500 production records used by `drift_check_sampled`."""
    live_df = load(spark, folder, "live_set").select(
        "record_id", "customer_id", "seen_at", *FEATURES
    )
    sample_df = sample_records(
        live_df, "record_id", QUICK_CHECK_ROWS, DEFAULTS.data.seed
    )
    sorted_df = sample_df.orderBy("record_id").limit(QUICK_CHECK_ROWS)
    return sorted_df.selectExpr(
        "row_number() OVER (ORDER BY record_id) AS sample_no", "*"
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find production categories absent from the training set, which models silently ignore."""
    return binning.new_categories(
        *_load_reference_and_current(spark, folder).values(), CATEGORICAL
    )


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's frequency between training and production."""
    return binning.share_comparison(
        value_counts(_load_reference_and_current(spark, folder), _CATEGORICAL)
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build training and production histograms for each numeric feature using shared bin edges."""
    return binning.histograms(
        *_load_reference_and_current(spark, folder).values(), NUMERIC
    )


def drift_method_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select each feature's drift method and threshold by type, cardinality and sample size."""
    return drift.select_drift_methods(
        value_counts(_load_reference_and_current(spark, folder), DEFAULT_FEATURE_ROLES),
        DEFAULT_FEATURE_ROLES,
        _LIMITS,
    )


def drift_ks_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per continuous feature in the test and production sets."""
    counts_df = materialize(_value_counts_vs_train(spark, folder, _CONTINUOUS))
    return significance.ks_test(counts_df, _LIMITS.p_value_limit, ["current_set"])


def drift_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chi-square test per categorical feature in the test and production sets."""
    counts_df = materialize(_value_counts_vs_train(spark, folder, _CATEGORICAL))
    return significance.chi_square_test(
        counts_df, _LIMITS.p_value_limit, ["current_set"]
    )


def drift_z_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two-proportion z-test per binary feature in the test and production sets."""
    counts_df = _value_counts_vs_train(
        spark, folder, DEFAULT_FEATURE_ROLES.without(DEFAULT_FEATURE_ROLES.continuous)
    )
    return significance.z_test(counts_df, _LIMITS.p_value_limit, ["current_set"])


def drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stability index (PSI) for each production feature."""
    counts_df = materialize(
        value_counts(_load_reference_and_current(spark, folder), DEFAULT_FEATURE_ROLES)
    )
    return binning.population_stability_index(counts_df, DEFAULT_FEATURE_ROLES, _LIMITS)


def drift_distance_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate drift scores for continuous features on a grid of bounded size."""
    datasets = _load_reference_and_current(spark, folder).values()
    return binning.approximate_distances(
        *datasets, DEFAULT_FEATURE_ROLES.continuous, _LIMITS
    )


def drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly drift for each production feature to show when the drift started."""
    reference_path = table_path(folder, "train_set")
    current_path = table_path(folder, "live_set")
    return monitor.backfill_drift(
        spark, reference_path, current_path, new_scratch_path(spark)
    ).table


def drift_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drift per contract type to distinguish within-segment drift from a mix shift."""
    roles = DEFAULT_FEATURE_ROLES.without(["contract"])
    datasets = {
        name: df.filter("contract != ''")
        for name, df in _load_reference_and_current(spark, folder).items()
    }
    counts_df = materialize(value_counts(datasets, roles, ["contract"]))
    totals_df = aggregate(counts_df, ["contract"], *drift.SIDE_COUNTS)
    common_contracts_df = totals_df.filter("reference_count > 0 AND current_count > 0")
    feature_drift_df = drift.feature_drift(counts_df, roles, _LIMITS, ["contract"])
    return feature_drift_df.join(common_contracts_df, "contract", "left_semi").drop(
        "method"
    )


def drift_by_caller(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many of the 19 input features have drifted from training for each caller."""
    roles = DEFAULT_FEATURE_ROLES.only(INPUTS)
    parsed_df = requests.parse_bodies(
        read_requests(spark, table_path(folder, "score_requests"))
    )
    records_df = requests.extract_inputs(
        requests.explode_valid_records(parsed_df, ["request_id", "caller"])
    )
    feature_drift_df = group_drift.drift_by_group(
        value_counts({"n": load(spark, folder, "train_set")}, roles),
        value_counts({"n": records_df.distinct()}, roles, ["caller"]),
        ["caller"],
        roles,
        _LIMITS,
    )
    record_count_expr = "max(record_count) AS record_count"
    summary_df = drift.summarize_dataset_drift(
        feature_drift_df, _LIMITS, ["caller"], record_count_expr
    )
    return summary_df.filter("total_features > 0").select(
        "caller", "record_count", "drifted_features", "max_score", "dataset_drift"
    )


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly drift in each version's predicted probabilities against its first week."""
    return group_drift.score_drift(load(spark, folder, "prediction_log"), _LIMITS)


def stream_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream production data and return the drift status for each four-week sliding window."""
    reference_path = table_path(folder, "train_set")
    live_path = table_path(folder, "live_set")
    return watch_drift(
        spark, reference_path, live_path, new_scratch_path(spark)
    ).table.select(
        "window_start",
        "record_count",
        "drifted_features",
        "total_features",
        "max_score",
        "status",
    )
