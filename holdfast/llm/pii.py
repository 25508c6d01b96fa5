"""Detect PII with SQL expressions, using regex matching, validation and context scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from holdfast.llm.expressions import array_sum, let, running_sums, text_or_empty

CONTEXT_CHARS = 40
CUE_BONUS = 0.35
NEGATIVE_CUE_PENALTY = 0.3
# Context words that suggest a nearby number is not PII.
NEGATIVE_CUES = "build|invoice|isbn|order|part|serial|sku|tracking|version"
# Country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
}


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of PII.

    Matches of `pattern` that pass `valid` start at `score`, which nearby `cues` words raise.
    `needs` is a character class present in every match, so texts without it are skipped. If `base`
    is set, matches are reported regardless of score.
    """

    kind: str
    pattern: str
    score: float
    cues: str
    valid: Callable[[Column], Column] = isnotnull
    needs: str = "[0-9]"
    base: bool = False


def _digit_count(match: Column) -> Column:
    return F.length(regexp_replace(match, "[^0-9]", ""))


def _digits(match: Column) -> Column:
    return regexp_extract_all(match, lit("[0-9]"), 0).cast("array<int>")


def is_luhn_valid(match: Column) -> Column:
    """Return whether the digits pass the Luhn check."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return array_sum(transform(reverse(_digits(match)), weight_digit)) % 10 == 0


def mod97_holds(match: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum.

    With the first four characters moved to the end and A-Z read as 10-35, the remainder must be 1.
    """
    rotated = concat(substr(match, lit(5)), left(match, lit(4)))
    chars = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _is_card_number(match: Column) -> Column:
    return _digit_count(match).between(12, 19) & is_luhn_valid(match)


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_routing_number(match: Column) -> Column:
    weights = lit([3, 7, 1])
    return (
        array_sum(transform(_digits(match), lambda d, i: d * weights[i % 3])) % 10 == 0
    )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_CUES = "call|cell|contact|fax|mobile|phone|tel|telephone"
_IBAN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very
# long character runs.
RECOGNISERS = (
    Recogniser(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "contact|e-?mail|mailto|write",
        needs="@",
        base=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "address|client|host|ip|server",
        _is_ipv4_address,
        base=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.65,
        "amex|card|credit|debit|mastercard|payment|visa",
        _is_card_number,
        base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CUES,
        lambda match: _digit_count(match).between(9, 15),
        base=True,
    ),
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
        0.85,
        "account|bank|iban",
        mod97_holds,
    ),
    Recogniser(
        "routing", r"\b[0-9]{9}\b", 0.3, "aba|routing|transit", _is_routing_number
    ),
    Recogniser(
        "ssn",
        r"\b(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        0.5,
        "social security|ssn",
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        _PHONE_CUES,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a `personal_data` column of the (kind, start, end, score) spans in each full text.

    Offsets are in code points with an exclusive end, and spans are sorted by start and then by
    recogniser. Matches of the same kind are leftmost and non-overlapping; a match that fails
    validation is dropped entirely. Cue words raise the score and negative cues lower it when they
    occur within 40 characters, up to the adjacent match of the same kind.

    Null and empty texts have no spans. No shuffle is needed: duplicate rows get identical spans,
    and empty input gives empty output. Other columns pass through unchanged, including nulls, but
    an existing `personal_data` column is replaced.
    """
    text = text_or_empty()

    def find_reportable_spans(index: int, recogniser: Recogniser) -> Column:
        spans = _find_valid_spans(text, recogniser, index)
        return (
            spans
            if recogniser.base
            else F.filter(spans, lambda span: span["score"] >= min_score)
        )

    def scan_with_prefilter(char_class: str) -> Column:
        span_arrays = [
            find_reportable_spans(i, r)
            for i, r in enumerate(recognisers)
            if r.needs == char_class
        ]
        return when(text.rlike(char_class), concat(*span_arrays)).otherwise(array())

    def select_output_fields(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    all_spans = concat(
        *map(
            scan_with_prefilter,
            sorted({recogniser.needs for recogniser in recognisers}),
        )
    )
    return docs.withColumn(
        "personal_data", transform(sort_array(all_spans), select_output_fields)
    )


def _find_valid_spans(
    text: Column, recogniser: Recogniser, recogniser_index: int
) -> Column:
    """Return one recogniser's valid spans, using the gaps between matches for offsets and context."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            width = lit(CONTEXT_CHARS)
            context = concat_ws(" ", right(gaps[i], width), left(gaps[i + 1], width))
            span = struct(
                (end - F.length(matches[i])).alias("start"),
                lit(recogniser_index).alias("number"),
                lit(recogniser.kind).alias("kind"),
                end.alias("end"),
                _score(context, recogniser).alias("score"),
            )
            return when(recogniser.valid(matches[i]), span)

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return array_compact(transform(running_sums(offset_deltas), build_span))

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), matches_to_spans)


def _score(context: Column, recogniser: Recogniser) -> Column:
    def has_cue(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjustment = CUE_BONUS * has_cue(recogniser.cues) - NEGATIVE_CUE_PENALTY * has_cue(
        NEGATIVE_CUES
    )
    return F.round(
        greatest(least(adjustment + recogniser.score, lit(1.0)), lit(0.0)), 2
    )
