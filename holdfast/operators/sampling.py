"""Exact-size random splits and samples that are deterministic regardless of input partitioning."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.draws import draw
from holdfast.functions.literals import is_in
from holdfast.operators.grouping import aggregate
from holdfast.schema import LABEL

_DRAW_BITS = 64
_BITS_PER_PASS = 12


def apportion(sizes: dict[int, int], sample_size: int) -> dict[int, int]:
    """Allocate `sample_size` across classes proportionally, using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass
class _ThresholdSearch:
    """Search state for the hash threshold with a given number of a class's rows below it."""

    label: int
    rows_left: int
    limit: int = -(2 ** (_DRAW_BITS - 1))

    def advance(self, histogram: list[tuple[int, int]], shift: int) -> None:
        """Advance `limit` past buckets that fit in `rows_left`, up to the first that does not."""
        for bucket, size in histogram:
            if bucket << shift < self.limit:
                continue
            if size > self.rows_left:
                self.limit = bucket << shift
                return
            self.rows_left -= size
            self.limit = (bucket + 1) << shift


def assign_random_splits(
    df: DataFrame, boundaries: dict[int, list[int]], seed: int, salt: str
) -> str:
    """Return a SQL expression that assigns each class's rows to numbered splits of exact sizes.

    With `boundaries={1: [10, 25]}`, ten rows of class 1 go to split 0, fifteen to split 1 and the
    rest to split 2. `df` must have a unique `row_id` and the label column.

    Rows are never sorted or shuffled. The hash thresholds between splits are found using histograms
    over progressively longer bit prefixes: two narrow scans for a million rows, four for a
    trillion. Each scan returns at most 4,096 counts per class and boundary.
    """
    row_hash = draw("bigint(row_id)", seed, salt)
    searches = [
        _ThresholdSearch(label, end)
        for label, ends in boundaries.items()
        for end in ends
    ]
    shift = _DRAW_BITS
    while shift and (pending := [search for search in searches if search.rows_left]):
        buckets = {search.limit >> shift for search in pending}
        bucket_filter = (
            is_in(f"shiftright({row_hash}, {shift})", buckets)
            if shift < _DRAW_BITS
            else "true"
        )
        shift = max(shift - _BITS_PER_PASS, 0)
        leading_bits = f"shiftright({row_hash}, {shift})"
        counts = aggregate(df.filter(bucket_filter), [LABEL, leading_bits], "count(*)")
        histograms = defaultdict(list)
        for label, bucket, size in sorted(counts.collect()):
            histograms[label].append((bucket, size))
        for search in pending:
            search.advance(histograms[search.label], shift)
    indicators = [
        f"int({LABEL} = {s.label} AND {row_hash} >= {s.limit})" for s in searches
    ]
    return f"({' + '.join(indicators) or 0})"


def holdout_sizes(class_sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Return the holdout size per class, totalling `test_share` of all rows, rounded up."""
    test_size = math.ceil(sum(class_sizes.values()) * Fraction(str(test_share)))
    return apportion(class_sizes, test_size)


def stratified_split(df: DataFrame, test_sizes: dict[int, int], seed: int) -> str:
    """Return a SQL expression: 'test' for exactly `test_sizes[label]` rows, else 'train'."""
    split_index = assign_random_splits(
        df, {label: [size] for label, size in test_sizes.items()}, seed, "split"
    )
    return f"if({split_index} = 0, 'test', 'train')"


def stratified_folds(
    df: DataFrame, class_sizes: dict[int, int], num_folds: int, seed: int
) -> str:
    """Return a zero-based fold index expression. Per class, fold sizes differ by at most one."""
    boundaries = {
        label: [size * fold // num_folds for fold in range(1, num_folds)]
        for label, size in class_sizes.items()
    }
    return assign_random_splits(df, boundaries, seed, "fold")


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` rows, taking those with the lowest seeded hash of `key`."""
    return df.orderBy(expr(draw(key, seed, "sample"))).limit(size)


def sample_records(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct records, assuming rows that share `key` are duplicates.

    Sampling shuffles only the keys. At most `size` of them are broadcast to fetch their rows.
    """
    sampled_keys = sample_rows(df.select(key).distinct(), key, size, seed)
    return df.join(broadcast(sampled_keys), key, "left_semi").distinct()
