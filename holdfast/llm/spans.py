"""Column expressions for (kind, start, end) span arrays, sorted by start, with code point offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from holdfast.llm.expressions import let, running_sums

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span in `text` with `mask`, merging overlapping spans into a single mask."""

    def to_boundary_events(span: Column) -> Column:
        start_event = struct(span["start"].alias("at"), lit(1).alias("step"))
        return array(
            start_event, struct(span["end"].alias("at"), lit(-1).alias("step"))
        )

    def extract_unmasked(events: Column, depths: Column, utf32_text: Column) -> Column:
        starts = F.filter(
            events, lambda event, i: (event["step"] == 1) & (depths[i] == 1)
        )["at"]
        ends = F.filter(events, lambda _, i: depths[i] == 0)["at"]

        def substr(start: Column, end: Column) -> Column:
            encoded = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        return zip_with(
            array_prepend(ends, 0), array_append(starts, length(text)), substr
        )

    def split_text(events: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas a UTF-8 substring scans from the start.
        bindings = struct(
            running_sums(events["step"]).alias("depths"),
            encode(text, "UTF-32").alias("text"),
        )
        return let(
            bindings,
            lambda bound: extract_unmasked(events, bound["depths"], bound["text"]),
        )

    masked = array_join(
        let(sort_array(flatten(transform(spans, to_boundary_events))), split_text), mask
    )
    return when(size(spans) > 0, masked).otherwise(text)
