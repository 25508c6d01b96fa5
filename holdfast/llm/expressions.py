"""Shared column expressions for text and arrays."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array as `data_type`."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def surplus(values: Column) -> Column:
    """Count the duplicate elements in an array, excluding first occurrences."""
    return size(values) - size(array_distinct(values))


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array.

    Uses a stride-doubling prefix scan, which is O(n log n); appending to an accumulator is O(n^2).
    """

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(initial: Column) -> Column:
        return aggregate(indices(ceil(log2(size(initial)))), initial, add_stride)

    return let(numbers, scan)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
