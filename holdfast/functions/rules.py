"""Field-level validation rules for customer records. There are no cross-field checks."""

from __future__ import annotations

from holdfast.functions.literals import is_in, literal
from holdfast.functions.values import is_decimal, is_whole
from holdfast.schema import Field


def is_allowed(field: Field, value: str) -> str:
    """Check a typed value against the field's allowed values or range."""
    if field.values:
        return is_in(value, field.values)
    upper_bound_check = "" if field.high is None else f" AND {value} <= {field.high}"
    return f"({value} >= {field.low}{upper_bound_check})"


def validation_error(field: Field, text: str) -> str:
    """Return the error code for a raw field value: missing, type, range or domain; null if valid.

    A null input represents an absent key.
    """
    checks = [f"WHEN {text} IS NULL THEN 'missing'"] if field.default is None else []
    if field.values:
        checks.append(f"WHEN NOT {is_allowed(field, text)} THEN 'domain'")
    else:
        if field.dtype == "int" and field.high is not None:
            # Fast path: in-range integers in canonical form skip the regex and the casts.
            canonical_values = map(str, range(field.low, field.high + 1))
            checks.append(f"WHEN {is_in(text, canonical_values)} THEN NULL")
        is_parseable = is_whole(text) if field.dtype == "int" else is_decimal(text)
        in_range = is_allowed(field, f"try_cast({text} AS double)")
        checks.append(
            f"WHEN NOT {is_parseable} THEN 'type' WHEN NOT {in_range} THEN 'range'"
        )
    return f"CASE {' '.join(checks)} END"


def parse_or_default(field: Field, text: str) -> str:
    """Cast a validated string to the field's type, using the field's default for an absent key."""
    value = (
        text
        if field.values
        else f"try_cast(try_cast({text} AS double) AS {field.dtype})"
    )
    return (
        value
        if field.default is None
        else f"coalesce({value}, {literal(field.default)})"
    )
