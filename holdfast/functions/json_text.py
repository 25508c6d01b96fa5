"""Strict JSON parsing on top of `from_json`.

Validation needs three things that `from_json` does not report: whether there is trailing content
after the first value, whether a key is null or absent, and whether a value is a real object or one
encoded in a string. `normalize_json` and `parse_framed` provide these entirely in the JVM.
They assume that no requested key or value contains a quote, a backslash or `null`.
"""

from __future__ import annotations

from holdfast.functions.literals import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'unreadable')"
)
# The sentinel key is a quote character, which cannot occur as a key in a normalised document.
_SENTINEL_FIELD = '`"`'
_FRAME_START = r'{"\"":['
_FRAME_END = r',{"\"":1}]}'


def normalize_json(text: str) -> str:
    """Normalise a document for parsing without changing whether it is valid JSON.

    `null` becomes `true`, so an explicit null parses as an (invalid) string and only an absent key
    as SQL null. Escaped quotes and a leading bracket become slashes, so string content cannot be
    mistaken for a non-empty object or an array.
    """
    unescaped = rf"""regexp_replace({text}, r'\\(?:["\\]|u0022|u005[bB])', r'\\/')"""
    sanitised = f"if(contains({text}, chr(92)), {unescaped}, {text})"
    return f"""replace(replace({sanitised}, '"[', '"/'), 'null', 'true')"""


def parse(text: str, schema: str) -> str:
    """Call `from_json` with non-standard syntax disabled. Duplicate keys keep the last value."""
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def parse_framed(text: str, keys: list[str], dtype: str = "string") -> str:
    """Parse normalised JSON with a trailing sentinel; unpack it with `extract_single_object`."""
    fields = ", ".join(
        [*(f"{key}: {dtype}" for key in keys), f"{_SENTINEL_FIELD}: string"]
    )
    framed = f"concat({literal(_FRAME_START)}, {text}, {literal(_FRAME_END)})"
    return parse(
        framed, f"{_SENTINEL_FIELD} array<struct<{fields}>>, unreadable string"
    )


def extract_single_object(parsed: str) -> str:
    """Extract the requested fields if the document is exactly one object; otherwise null."""
    items = f"{parsed}.{_SENTINEL_FIELD}"
    is_valid = (
        f"{parsed}.unreadable IS NULL AND get({items}, 1).{_SENTINEL_FIELD} IS NOT NULL"
    )
    return f"CASE WHEN {is_valid} THEN get({items}, 0) END"
