"""Queries that encode and balance the training set and fit models on it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import predicts_churn, risk_level
from holdfast.functions.values import all_finite
from holdfast.models import balancing, neighbours, selection
from holdfast.models.examples import encode_table
from holdfast.models.model import load_model, save_model
from holdfast.models.scoring import with_probability
from holdfast.plans import encode, retrain, train
from holdfast.plans.evaluate import scored_test_set
from holdfast.schema import LABEL, NUMERIC
from holdfast.settings import DEFAULTS
from holdfast.sources.registry import Registry, create_scratch_registry
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import load, load_all, table_path


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Convert numeric train and test features to z-scores using training set statistics."""
    return encode.standardize(spark, folder, new_scratch_path(spark)).table


def one_hot_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature vector index of every category in the training set."""
    return encode.list_slots(spark, folder, new_scratch_path(spark)).table


def encode_live_set(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the training encoding to production records whose numeric features are all finite."""
    live_path = table_path(folder, "live_set")
    return encode.encode_records(
        spark, folder, live_path, new_scratch_path(spark)
    ).table


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training class's size, weight and number of rows needed to balance it."""
    return encode.weigh_classes(spark, folder, new_scratch_path(spark)).table


def _find_minority_neighbours(
    spark: SparkSession, folder: str, search: Callable
) -> DataFrame:
    encoded = encode_table(load(spark, folder, "train_set"), DEFAULTS)
    minority_df = encoded.rows.filter(
        f"{LABEL} = {balancing.minority_label(encoded.class_sizes)}"
    )
    return search(minority_df, DEFAULTS.data.neighbours)


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five exact nearest same-class neighbours of each minority-class customer."""
    return _find_minority_neighbours(spark, folder, neighbours.nearest_neighbours)


def minority_neighbours_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority row, using a fixed candidate count."""
    return _find_minority_neighbours(spark, folder, neighbours.approximate_neighbours)


def oversample_minority(spark: SparkSession, folder: str) -> DataFrame:
    """Balance the encoded training set with SMOTE, interpolating between nearest neighbours."""
    return encode.balance_classes(spark, folder, new_scratch_path(spark)).table


def _score_test_set(spark: SparkSession, folder: str, model_type: str) -> DataFrame:
    (run,) = train.train_models(spark, folder, new_scratch_path(spark), [model_type])
    scores_df = scored_test_set(spark, folder, load_model(spark, run.location))
    return scores_df.selectExpr(
        "row_id", LABEL, "probability", f"{predicts_churn()} AS prediction"
    )


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on the oversampled training set and score the test set."""
    return _score_test_set(spark, folder, "logistic_regression")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a 200-tree random forest on the oversampled training set and score the test set."""
    return _score_test_set(spark, folder, "random_forest")


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 300 gradient-boosted trees on the oversampled training set and score the test set."""
    return _score_test_set(spark, folder, "boosted_trees")


def fit_weighted_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-weighted logistic regression and return each encoded feature's coefficient."""
    return train.fit_weights(spark, folder, new_scratch_path(spark)).table


def score_with_reloaded_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score production records with a model before and after a save/load round trip."""
    model_path = new_scratch_path(spark)
    model_type = "logistic_regression"
    train_df = load(spark, folder, "train_set")
    model = selection.fit_models(train_df, [model_type], "class_weights", DEFAULTS)[
        model_type
    ]
    save_model(spark, model, model_path)
    live_df = load(spark, folder, "live_set").filter(all_finite(NUMERIC))
    scores_df = with_probability(live_df, model, "fitted_probability")
    scores_df = with_probability(scores_df, load_model(spark, model_path))
    records_df = scores_df.select(
        "record_id", "fitted_probability", "probability"
    ).distinct()
    return records_df.selectExpr("*", f"{risk_level()} AS risk_level")


def tune_logistic_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-fold cross-validated AUC for each of five regularization settings."""
    return train.tune_penalty(spark, folder, new_scratch_path(spark)).table


def compare_balancing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare logistic regression test metrics with no balancing, class weights and SMOTE."""
    tables = load_all(spark, folder, "train_set", "test_set")
    return selection.compare_balancing_methods(*tables.values(), DEFAULTS)


def train_and_register(spark: SparkSession, folder: str) -> DataFrame:
    """Train three classifiers, stage the best, and return training metrics and its version."""
    registry = create_scratch_registry(spark, folder)
    return train.train_and_register(
        spark, folder, registry, new_scratch_path(spark)
    ).table


def retrain_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from raw export to promotion in a new registry and return a summary row."""
    output_path = new_scratch_path(spark)
    registry = Registry(spark, f"{output_path}/registry")
    return retrain.retrain(
        spark, table_path(folder, "subscribers"), registry, output_path
    ).table


def retrain_on_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Check the export and its deliveries for drift and report the resulting served version."""
    paths = (
        table_path(folder, name)
        for name in ("subscribers", "export_lines", "train_set")
    )
    registry = create_scratch_registry(spark, folder)
    return retrain.retrain_on_drift(
        spark, *paths, registry, new_scratch_path(spark)
    ).table
