"""Feature encoding: standardised numeric features, then a one-hot slot per known category."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import literal, lookup, evaluate_once
from holdfast.functions.values import as_number
from holdfast.operators.counts import value_counts
from holdfast.operators.ordering import with_row_index
from holdfast.schema import NUMERIC, Roles
from holdfast.session import run_concurrently
from holdfast.sources.tables import collect_bounded, create_local_df, collect_single_row

# Limit the model size: it is sent to every executor and has one term per slot.
MAX_TERMS = 1_000_000
NO_SLOT = -1
TERMS_SCHEMA = (
    "feature string, category string, center double, spread double, weight double"
)


class Term(NamedTuple):
    """One model input, (x - center) / spread, with its weight in the linear part of a model.

    x is a numeric feature's value, or an indicator that a categorical feature equals `category`.
    """

    feature: str
    category: str = ""
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0

    @property
    def is_numeric(self) -> bool:
        """Whether x is a numeric value rather than a one-hot indicator."""
        return self.feature in NUMERIC

    @property
    def encoded(self) -> str:
        """SQL expression for this slot. Null numeric values are imputed with the mean."""
        if not self.is_numeric:
            return f"double(string({self.feature}) <=> {literal(self.category)})"
        return f"coalesce(({self.feature} - {literal(self.center)}) / {literal(self.spread)}, 0)"


def terms_table(spark: SparkSession, terms: Iterable[Term]) -> DataFrame:
    """Create a DataFrame of terms with a zero-based `term_id`."""
    records = ({"term_id": i, **term._asdict()} for i, term in enumerate(terms))
    return create_local_df(spark, records, f"term_id bigint, {TERMS_SCHEMA}").coalesce(
        1
    )


@dataclass(frozen=True)
class Encoding:
    """The ordered slots of the feature vector, represented as unweighted terms.

    An encoded row consists of `numbers` and `codes`, so its size is independent of cardinality.
    """

    roles: Roles
    slots: tuple[Term, ...]

    @property
    def scales(self) -> tuple[Term, ...]:
        """The numeric slots, which precede the categorical ones."""
        return self.slots[: len(self.roles.numeric)]

    @property
    def columns(self) -> list[str]:
        """SQL expressions for `numbers` (standardised values) and `codes` (one-hot indices)."""
        slot_index = {name: {} for name in self.roles.categorical}
        for i, slot in enumerate(self.slots[len(self.scales) :], len(self.scales)):
            slot_index[slot.feature][slot.category] = i
        codes = (
            lookup(f"string({name})", mapping, NO_SLOT)
            for name, mapping in slot_index.items()
        )
        numbers = _typed_array((slot.encoded for slot in self.scales), "double")
        return [
            f"{numbers} AS numbers",
            f"{evaluate_once(_typed_array(codes, 'int'))} AS codes",
        ]

    @property
    def unscaled(self) -> str:
        """SQL expression that converts `numbers` back to their original units."""
        unscaled_exprs = (
            f"numbers[{i}] * {literal(slot.spread)} + {literal(slot.center)}"
            for i, slot in enumerate(self.scales)
        )
        return _typed_array(unscaled_exprs, "double")

    def dense(self, target_codes: str = "codes", gap: str = "0") -> str:
        """Build SQL for a dense feature array, interpolated towards `target_codes` by `gap`."""
        offset = len(self.scales)
        feature_indices = (
            str(self.roles.categorical.index(slot.feature))
            for slot in self.slots[offset:]
        )
        source, target = (
            f"double({codes}[owner] = {offset} + at)"
            for codes in ("codes", target_codes)
        )
        interpolated = f"{source} + {gap} * ({target} - {source})"
        return f"numbers || transform({_typed_array(feature_indices, 'int')}, (owner, at) -> {interpolated})"


def _typed_array(exprs: Iterable[str], element_type: str) -> str:
    return f"CAST(array({', '.join(exprs)}) AS array<{element_type}>)"


def fit_scales(train_df: DataFrame, roles: Roles) -> list[Term]:
    """Compute each numeric feature's mean and population stddev. Constant ones are not scaled."""
    numeric_exprs = {name: as_number(name) for name in roles.numeric}
    agg_exprs = (
        f"array(coalesce(avg({x}), 0), if(min({x}) < max({x}), stddev_pop({x}), 1)) AS {name}"
        for name, x in numeric_exprs.items()
    )
    stats = collect_single_row(train_df.selectExpr(*agg_exprs)) if numeric_exprs else {}
    return [Term(name, "", mean, stddev) for name, (mean, stddev) in stats.items()]


def category_counts(train_df: DataFrame, roles: Roles) -> DataFrame:
    """Count the rows for each non-null category of each categorical feature, as `train_rows`."""
    counts_df = value_counts({"train_rows": train_df}, roles.without(roles.numeric))
    return counts_df.filter("category IS NOT NULL").drop("value")


def category_slots(train_df: DataFrame, roles: Roles) -> DataFrame:
    """Assign each category a `slot_no`, by feature then code point, with no cardinality limit."""
    feature_no = lookup(
        "feature", {name: i for i, name in enumerate(roles.categorical)}
    )
    indexed_df, _ = with_row_index(
        category_counts(train_df, roles), [feature_no, "category"]
    )
    slot_no = f"int({len(roles.numeric)} + place) AS slot_no"
    return indexed_df.selectExpr("feature", "category", slot_no, "train_rows")


def fit_encoding(train_df: DataFrame, roles: Roles) -> Encoding:
    """Fit numeric scaling and category slots in two concurrent scans over different columns."""

    def fit_categories() -> list[Term]:
        if not roles.categorical:
            return []
        category_rows = collect_bounded(
            category_counts(train_df, roles), MAX_TERMS, "model terms"
        )
        slots = sorted(Term(row["feature"], row["category"]) for row in category_rows)
        return sorted(slots, key=lambda slot: roles.categorical.index(slot.feature))

    scales, categories = run_concurrently(
        train_df.sparkSession, lambda: fit_scales(train_df, roles), fit_categories
    )
    return Encoding(roles, (*scales, *categories))
