"""Helpers for formatting Python values as SQL literals and composing SQL expressions."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable
from itertools import chain

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _()./:|%-]*")
_MAX_BRANCHES = 64
_KEYS_PER_BUCKET = 8


def literal(value: str | int | float | None) -> str:
    """Format a value as a Spark SQL literal that round-trips exactly.

    Categories come from the data, so strings with characters outside a safe set are hex-encoded.
    This stops the parser from interpreting quotes, backslashes and `${...}`.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = _PLAIN_TEXT.fullmatch(value)
        return f"'{value}'" if is_safe else f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def literal_list(values: Iterable) -> str:
    """Format values as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def is_in(column: str, values: Iterable) -> str:
    """Build an `IN` predicate, or `false` if `values` is empty."""
    literals = literal_list(values)
    return f"{column} IN ({literals})" if literals else "false"


def lookup(column: str, mapping: dict, default=None) -> str:
    """Look up a column in `mapping`, falling back to `default` for unmapped values and null."""
    if len(mapping) > _MAX_BRANCHES and all(isinstance(key, str) for key in mapping):
        return _hashed_lookup(column, mapping, default)
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return (
        f"CASE {column} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def _hashed_lookup(column: str, mapping: dict[str, object], default) -> str:
    """Build a hash-bucketed lookup, since Spark scans `CASE` branches and map entries linearly."""
    buckets = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = ", ".join(
        f"map({literal_list(chain(*bucket.items()))})" for bucket in buckets
    )
    mapped_value = f"array({maps})[int(crc32({column}) % {len(buckets)})][{column}]"
    return f"coalesce({mapped_value}, {literal(default)})"


def stack(rows: Iterable[Iterable[str]], aliases: str) -> str:
    """Build a `stack` generator that expands each input row into `rows` of SQL expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({aliases})"


def evaluate_once(expression: str) -> str:
    """Wrap a costly expression in a one-row generator so filter pushdown cannot duplicate it."""
    return f"explode_outer(array({expression}))"
