"""Model scoring. Scoring is a projection and never shuffles.

A linear model becomes a single SQL expression. Tree expressions would be far too large to compile,
so trees are size-checked and then serialised into the task closure as flat arrays.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, concat, expr, posexplode_outer, when

from holdfast.functions.literals import literal, literal_list, lookup
from holdfast.functions.values import all_finite
from holdfast.models.batches import to_list_array, log_loss
from holdfast.models.model import MAX_NODES, Model
from holdfast.models.vectorised import FlatModel, InputLayout
from holdfast.operators.grouping import aggregate, union_all
from holdfast.operators.metrics import classifier_metrics
from holdfast.schema import LABEL, NUMERIC

MODELS_PER_SCAN = 64


def _linear_probability(model: Model) -> Column:
    """Build the SQL score, with one lookup per categorical feature and its centers in the intercept."""
    intercept = model.intercept
    term_exprs = []
    category_weights = defaultdict(lambda: defaultdict(float))
    for term in model.terms:
        if term.is_numeric:
            term_exprs.append(f"{literal(term.weight)} * {term.encoded}")
        else:
            intercept -= term.weight * term.center / term.spread
            category_weights[term.feature][term.category] += term.weight / term.spread
    term_exprs += [
        lookup(f"string({feature})", weights, 0.0)
        for feature, weights in category_weights.items()
    ]
    return expr(
        f"1 / (1 + exp(-({' + '.join([literal(float(intercept)), *term_exprs])})))"
    )


def _batch_probabilities(models: Collection[Model]) -> Column:
    """Return an array column with each model's predicted probability."""
    layout = InputLayout()
    flat_models = [FlatModel(model, layout) for model in models]

    @arrow_udf("array<double>")
    def predict_probabilities(*inputs: pa.Array) -> pa.Array:
        matrix = layout.matrix(inputs)
        probabilities = np.array([model.probability(matrix) for model in flat_models])
        return to_list_array(probabilities.reshape(-1, len(matrix)).T)

    return predict_probabilities(*map(expr, layout.inputs()))


def with_probability(
    rows: DataFrame, model: Model, name: str = "probability"
) -> DataFrame:
    """Add the model's churn probability, which is null where a numeric feature is missing."""
    score = (
        _linear_probability(model)
        if model.is_linear
        else _batch_probabilities([model])[0]
    )
    is_complete = all_finite(
        tuple(column for column in NUMERIC if column in rows.columns)
    )
    return rows.withColumn(name, when(expr(is_complete), score))


def scores_by_model(rows: DataFrame, models: dict, key: str) -> DataFrame:
    """Score rows with several models in one scan, returning `key`, the label and `probability`."""
    linear_scores = {
        name: _linear_probability(model)
        for name, model in models.items()
        if model.is_linear
    }
    nonlinear_models = {
        name: model for name, model in models.items() if name not in linear_scores
    }
    scores = array(*linear_scores.values()).cast("array<double>")
    if nonlinear_models:
        scores = concat(scores, _batch_probabilities(nonlinear_models.values()))
    exploded_df = rows.select(
        LABEL, posexplode_outer(scores).alias("at", "probability")
    )
    model_names = f"array({literal_list([*linear_scores, *nonlinear_models])})"
    return exploded_df.selectExpr(
        f"get({model_names}, at) AS {key}", LABEL, "probability"
    )


def _batch_models(models: dict) -> Iterator[dict]:
    """Split models into batches small enough to send to the executors."""
    batch = {}
    for key, model in models.items():
        num_nodes = model.node_count + sum(other.node_count for other in batch.values())
        if batch and (len(batch) == MODELS_PER_SCAN or num_nodes > MAX_NODES):
            yield batch
            batch = {}
        batch[key] = model
    yield batch


def metrics_by_model(rows: DataFrame, models: dict, key: str) -> DataFrame:
    """Compute metrics for any number of models on labelled rows, one batch of models per scan."""
    return union_all(
        classifier_metrics(scores_by_model(rows, batch, key), [key])
        for batch in _batch_models(models)
    )


def loss_by_round(tables: dict[str, DataFrame], model: Model) -> DataFrame:
    """Compute each table's mean log loss, as `<name>_log_loss`, per `tree_no` of a boosted model.

    Each tree is traversed once per row, and each batch emits one partial sum per boosting round.
    """
    layout = InputLayout()
    flat_model = FlatModel(model, layout)
    is_round_end = np.append(np.diff(flat_model.trees.rounds) > 0, True)
    rounds = flat_model.trees.rounds[is_round_end]

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *inputs = batch.columns
            margins = flat_model.margins(layout.matrix(inputs))
            _, *losses = (
                log_loss(margin, labels.to_numpy()).sum() for margin in margins
            )
            columns = [
                rounds,
                np.array(losses)[is_round_end],
                np.full(len(rounds), len(batch)),
            ]
            yield pa.record_batch(columns, ["tree_no", "loss", "n"])

    partial_sums = (
        df.selectExpr(LABEL, *layout.inputs())
        .mapInArrow(sum_batch_losses, "tree_no int, loss double, n bigint")
        .toDF("tree_no", f"{name}_loss", f"{name}_rows")
        for name, df in tables.items()
    )
    return aggregate(
        union_all([*partial_sums, model.trees.select("tree_no")]),
        ["tree_no"],
        *(f"sum({name}_loss) / sum({name}_rows) AS {name}_log_loss" for name in tables),
    )
