"""Missing-value checks and numeric string parsing. Strings are never trimmed or case-folded."""

from __future__ import annotations

# A plain cast would also accept '12.5d', 'NaN' and hexadecimal floats.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: str) -> str:
    """True for a finite number, false for NaN and infinities, null for null."""
    return f"abs(double({number})) < double('inf')"


def is_missing(column: str, dtype: str) -> str:
    """True for null, empty strings, NaN and infinities; never null."""
    if dtype == "string":
        return f"({column} IS NULL OR {column} = '')"
    if dtype in ("double", "float"):
        return f"({column} IS NULL OR NOT {is_finite(column)})"
    return f"({column} IS NULL)"


def all_finite(columns: tuple[str, ...]) -> str:
    """True when all of the columns are finite."""
    return " AND ".join(map(is_finite, columns)) or "true"


def as_number(column: str) -> str:
    """Cast a numeric feature to double, mapping missing values to null."""
    return f"CASE WHEN {is_finite(column)} THEN double({column}) END"


def as_category(column: str) -> str:
    """Cast a categorical feature to string, mapping missing values to null."""
    return f"CASE WHEN octet_length(string({column})) > 0 THEN string({column}) END"


def is_decimal(text: str) -> str:
    """True for a finite number in decimal notation, allowing leading and trailing spaces."""
    return (
        f"({text} RLIKE r'{_DECIMAL}' AND {is_finite(f'try_cast({text} AS double)')})"
    )


def is_whole(text: str) -> str:
    """True for a decimal string with an integer value, including '25.0' and '1e2'."""
    return f"({is_decimal(text)} AND try_cast({text} AS double) % 1 = 0)"


def parse_as(text: str, dtype: str) -> str:
    """Parse a string as `dtype`; null if it is invalid for that type or overflows."""
    if dtype == "string":
        return text
    is_parseable = is_whole(text) if dtype == "int" else is_decimal(text)
    return f"CASE WHEN {is_parseable} THEN try_cast(try_cast({text} AS double) AS {dtype}) END"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero or either one is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def truncate_to_week(timestamp: str) -> str:
    """Truncate a timestamp to the Monday that starts its week."""
    return f"trunc(date({timestamp}), 'week')"
