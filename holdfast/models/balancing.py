"""Handle class imbalance with class weights or SMOTE oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.draws import uniform
from holdfast.models.neighbours import approximate_neighbours
from holdfast.operators.sampling import assign_random_splits
from holdfast.schema import LABEL
from holdfast.session import run_concurrently
from holdfast.settings import DataSettings


def class_weights(counts: dict[int, int]) -> dict[int, float]:
    """Return weights that give every class the same total and sum to the row count over all rows."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def minority_label(counts: dict[int, int]) -> int:
    """Return the least frequent label present, breaking ties in favour of churn."""
    return min(counts, key=lambda label: (counts[label], -label), default=1)


def synthetic_count(counts: dict[int, int]) -> int:
    """Return the number of rows SMOTE adds. Interpolation needs at least two minority rows."""
    minority_count = min(counts.values(), default=0)
    return max(counts.values()) - minority_count if minority_count > 1 else 0


def format_original_rows(encoded: DataFrame) -> DataFrame:
    """Project encoded rows to the output schema of `oversample`."""
    return encoded.selectExpr(
        *("row_id", LABEL, "numbers", "codes"),
        "0L AS copy_no",
        "bigint(NULL) AS neighbour_row_id",
        "codes AS neighbour_codes",
        "double(NULL) AS gap",
    )


def oversample(
    encoded: DataFrame, counts: dict[int, int], settings: DataSettings
) -> DataFrame:
    """Oversample the minority class to the majority's size with SMOTE (Chawla et al., 2002).

    `encoded` has row_id, the label, `numbers` and `codes`. A synthetic row lies a fraction `gap` of
    the way from its base `row_id` to `neighbour_row_id`: numeric features are interpolated, and
    categorical features are a blend of `codes` and `neighbour_codes`. `copy_no` is 0 for original
    rows and numbers the synthetic rows of each base row; their counts differ by at most one across
    base rows. Neighbours always come from approximate search, regardless of input size.
    """
    original = format_original_rows(encoded)
    if not synthetic_count(counts):
        return original
    label = minority_label(counts)
    seed = settings.seed
    minority = encoded.filter(f"{LABEL} = {label}")
    k = min(settings.neighbours, counts[label] - 1)
    copies_per_row, remainder = divmod(synthetic_count(counts), counts[label])
    split_expr, neighbours = run_concurrently(
        encoded.sparkSession,
        lambda: assign_random_splits(minority, {label: [remainder]}, seed, "base"),
        lambda: approximate_neighbours(minority, k),
    )
    copies_expr = f"{copies_per_row + 1}L - {split_expr}"
    samples = minority.filter(f"{copies_expr} > 0").selectExpr(
        "*", f"explode(sequence(1L, {copies_expr})) AS copy_no"
    )
    samples = samples.selectExpr(
        "*",
        f"1 + int({k} * {uniform('row_id, copy_no', seed, 'neighbour')}) AS neighbour_rank",
        f"{uniform('row_id, copy_no', seed, 'gap')} AS gap",
    )
    lookup = minority.selectExpr(
        *(f"{c} AS neighbour_{c}" for c in ("row_id", "numbers", "codes"))
    )
    pairs = samples.join(neighbours, ["row_id", "neighbour_rank"]).join(
        lookup, "neighbour_row_id"
    )
    interpolated = expr(
        "zip_with(numbers, neighbour_numbers, (a, b) -> a + gap * (b - a))"
    )
    return original.union(
        pairs.withColumn("numbers", interpolated).select(original.columns)
    )
