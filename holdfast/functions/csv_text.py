"""Strict RFC 4180 parsing of a single CSV line.

`from_csv` silently repairs stray and unclosed quotes, but such input must be quarantined
instead.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_line(line: str) -> str:
    """Split a line into an array of unquoted fields; null if the quoting is malformed."""
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quoted_fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),')"
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN transform({quoted_fields}, f -> {unquoted}) END"
    )
