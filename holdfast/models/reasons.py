"""Prediction explanations: each feature's effect on the margin relative to a training baseline."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from holdfast.functions.literals import literal, literal_list, stack
from holdfast.models.batches import to_list_array
from holdfast.models.model import Model
from holdfast.models.vectorised import FlatModel, InputLayout
from holdfast.operators.grouping import aggregate
from holdfast.schema import NUMERIC

MIN_EFFECT = 1e-9


def top_reasons(
    df: DataFrame, train_df: DataFrame, model: Model, max_reasons: int
) -> DataFrame:
    """Return up to `max_reasons` (reason_no, feature, effect) rows per record, largest effect first.

    A feature's effect is the row's margin minus its margin with only that feature replaced: a
    numeric feature by its training mean, a categorical one by all training categories weighted by
    frequency. Only positive effects are kept, and ties are broken by feature name.
    """
    layout = InputLayout()
    effects = _feature_effects(
        FlatModel(model, layout), layout, _background_values(train_df, layout)
    )
    feature_names = f"CAST(array({literal_list(layout.codes)}) AS array<string>)"
    named_effects = f"zip_with(effects, {feature_names}, (effect, name) -> struct(-effect AS rank, name AS name))"
    positive_effects = (
        f"filter({named_effects}, reason -> reason.rank < {literal(-MIN_EFFECT)})"
    )
    ranked_df = df.withColumn("effects", effects).selectExpr(
        *df.columns,
        f"posexplode_outer(slice(sort_array({positive_effects}), 1, {max_reasons}))",
    )
    return ranked_df.filter("pos IS NOT NULL").selectExpr(
        *df.columns,
        "pos + 1 AS reason_no",
        "col.name AS feature",
        "-col.rank AS effect",
    )


def _background_values(
    train_df: DataFrame, layout: InputLayout
) -> dict[int, list[tuple[float, int]]]:
    """Return (value, row count) pairs per input column, merging categories unknown to the model."""
    stack_rows = [
        (
            str(index),
            "0" if name in NUMERIC else f"input_{index}",
            f"double(input_{index})",
        )
        for index, name in enumerate(layout.codes)
    ]
    background = defaultdict(list)
    if stack_rows:
        values_df = train_df.selectExpr(*layout.inputs()).selectExpr(
            stack(stack_rows, "at, code, value")
        )
        stats_df = aggregate(
            values_df, ["at", "code"], "avg(value)", "count(*)"
        ).dropna()
        for index, _, value, count in sorted(stats_df.collect()):
            background[index].append((value, count))
    return dict(background)


def _feature_effects(
    model: FlatModel, layout: InputLayout, background: dict[int, list]
) -> Column:
    @arrow_udf("array<double>")
    def compute_effects(*inputs: pa.Array) -> pa.Array:
        matrix = layout.matrix(inputs)
        original_margin = model.margin(matrix)
        effects = np.zeros((len(matrix), len(layout.codes)))
        for column, value_counts in background.items():
            perturbed = matrix.copy(order="F")
            total = sum(count for _, count in value_counts)
            for value, count in value_counts:
                perturbed[:, column] = value
                effects[:, column] += (original_margin - model.margin(perturbed)) * (
                    count / total
                )
        return to_list_array(effects)

    return compute_effects(*map(expr, layout.inputs()))
