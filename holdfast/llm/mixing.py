"""Mix sources by weight: allocate the token budget, fit sampling rates and round to copy counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from holdfast.llm.documents import document_key, temp_column_name
from holdfast.llm.entropy_balancing import fit_sampling_rates
from holdfast.llm.expressions import WORD_PATTERN, constant_array, text_or_empty
from holdfast.llm.hot_keys import broadcast_or_salted_join
from holdfast.operators.joins import join_groups
from holdfast.operators.ordering import with_row_index
from holdfast.sources.scratch import materialize

MAX_STRATA = 256
_ATTEMPTS = 4
_SLICES = 4096


def measure_documents(docs: DataFrame, stratum: str | Column = "lang") -> DataFrame:
    """Build the narrow input table for `plan_mix`: (document, source, stratum, size in words).

    Strata keep their token shares when sources are reweighted. The 256 largest are balanced
    individually and the rest are pooled. Pass a constant to disable stratification. Null texts have
    size 0, and null is a valid source or stratum.
    """
    stratum = col(stratum) if isinstance(stratum, str) else stratum
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    key = document_key().alias("document")
    return materialize(
        docs.select(key, "source", stratum.alias("stratum"), word_count.alias("size"))
    )


def assign_cyclic_weights(
    rows: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight) rows, repeating `cycle` in source code point order, nulls last."""
    sources, _ = with_row_index(
        rows.select("source").distinct(), ["source IS NULL", "source"]
    )
    weight = lit(list(cycle))[(col("place") % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute `copies`, from 0 to `max_copies`, for each row returned by `measure_documents`.

    The budget, `budget_share` of all tokens, is allocated according to the (source, weight) rows.
    Sources with no weight get nothing, and multiple weights for a source are summed. Returns the
    input rows with `copies` and their source's `source_size` and `target`. A source misses its
    target by at most half the size of one document; duplicate rows count as one combined document
    and get the same copy count. Documents with no words get no copies. The result is independent of
    row order and partitioning: ties on rate are broken by document hash. Documents are never split,
    regardless of length. Extra columns are ignored, and empty input gives an empty plan.
    """
    rows = doc_sizes.withColumn("stratum", _stratum_number(doc_sizes))
    cells = collect_list(when(col("tokens") > 0, struct("stratum", "tokens")))
    sources = (
        rows.groupBy("source", "stratum")
        .agg(F.sum("size").alias("tokens"))
        .groupBy("source")
        .agg(F.sum("tokens").alias("source_size"), sort_array(cells).alias("cells"))
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = materialize(
        join_groups(sources, source_weights, ["source"]).fillna(0.0, ["weight"])
    )
    source_targets = _with_targets(weighted_sources, budget_share, max_copies)
    rates = materialize(fit_sampling_rates(source_targets, max_copies))
    doc_rates = broadcast_or_salted_join(rows, rates, "source", spread_by="document")
    rate = when(col("size") > 0, F.round(col("rates")[col("stratum")], 9)).otherwise(
        0.0
    )
    plan = _with_copies(doc_rates.withColumn("rate", rate))
    return plan.select("document", "source", "size", "source_size", "target", "copies")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, adding a one-based `copy` index."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    selected = plan.filter("copies > 0").select(
        struct("document", "source").alias(key_col), "copies"
    )
    counts = materialize(
        selected.groupBy(key_col).agg(F.max("copies").alias(copies_col))
    ).hint("shuffle_hash")
    joined = docs.join(
        counts, struct(document_key().alias("document"), "source") == col(key_col)
    )
    return joined.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _stratum_number(doc_sizes: DataFrame) -> Column:
    """Index the largest strata from 0 by token count. All other strata share the next index."""
    name = to_json(struct("stratum"))
    totals = (
        doc_sizes.filter("size > 0")
        .groupBy(name.alias("name"))
        .agg(F.sum("size").alias("size"))
    )
    largest = totals.orderBy(desc("size"), "name").limit(MAX_STRATA).collect()
    position = array_position(
        constant_array([row["name"] for row in largest], "string"), name
    )
    return pmod(position - 1, lit(len(largest) + 1)).cast("int")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add a token `target` by water-filling: uncapped sources share the excess of capped ones."""
    capacity = max_copies * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            capacity <= tokens_per_weight * col("weight")
        )
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            capacity * is_capped.cast("long")
        )
        updated = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if updated is None or updated <= tokens_per_weight:
            return sources.withColumn(
                "target", least(tokens_per_weight * col("weight"), capacity)
            )
        tokens_per_weight = updated


def _sampling_priority(attempt: Column) -> Column:
    """Return a Pareto sampling priority from 0 to 1 (Rosén, 1997).

    Rates with a larger fractional part get lower values.
    """
    uniform = (shiftrightunsigned(xxhash64("document", attempt), 12) + 0.5) / 2.0**52
    fraction = col("rate") % 1
    numerator = uniform * (1 - fraction)
    return numerator / (numerator + fraction * (1 - uniform))


def _priority_bucket(priority: Column) -> Column:
    return floor(priority * _SLICES)


def _with_copies(doc_rates: DataFrame) -> DataFrame:
    """Round rates down to `copies`, then round up by priority until each source meets its target.

    If a long document does not fit, the shortfall is filled with later ones that do. Sampling is
    attempted with several seeds, and each source uses the attempt closest to its target.
    """
    cutoffs = materialize(
        _find_priority_cutoffs(doc_rates.select("source", "document", "size", "rate"))
    )
    joined = broadcast_or_salted_join(
        doc_rates, cutoffs, "source", spread_by="document"
    )
    priority = _sampling_priority(col("attempt"))
    is_selected = (priority <= col("last_priority")) | array_contains(
        "top_ups", _priority_bucket(priority)
    )
    has_extra_copy = (col("rate") % 1 > 0) & is_selected
    return joined.withColumn(
        "copies", floor("rate").cast("int") + has_extra_copy.cast("int")
    )


def _find_priority_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Find the `attempt`, `last_priority` and `top_ups` that select each source's extra copies.

    Token counts are first aggregated by priority bucket. Only the bucket where a source exhausts
    its budget is sorted, so no window partition holds more than a few thousandths of a source.
    """
    candidates = doc_rates.withColumn(
        "attempt", explode(lit(list(range(_ATTEMPTS))))
    ).select(
        struct("source", "attempt").alias("queue"),
        _sampling_priority(col("attempt")).alias("priority"),
        when(col("rate") % 1 > 0, col("size")).otherwise(0).alias("size"),
        (col("rate") % 1 * col("size")).cast("decimal(24, 3)").alias("owed"),
    )
    candidates = candidates.withColumn("slice", _priority_bucket(col("priority")))
    boundary_buckets = materialize(_find_boundary_buckets(candidates))
    joined = broadcast_or_salted_join(
        candidates, boundary_buckets.drop("spares"), "queue", spread_by="priority"
    )
    cutoffs = _find_nearest_cutoffs(joined.filter("slice = last_slice"))
    outcomes = cutoffs.join(boundary_buckets.select("queue", "spares"), "queue").select(
        "queue.*",
        "last_priority",
        _fill_shortfall(col("short"), col("spares")).alias("end"),
    )
    sort_key = struct(
        F.abs("end.short").alias("miss"), "attempt", "last_priority", "end.top_ups"
    )
    best = outcomes.groupBy("source").agg(F.min(sort_key).alias("best"))
    return best.select("source", "best.*").drop("miss")


def _find_boundary_buckets(candidates: DataFrame) -> DataFrame:
    """For each queue, find the bucket that exhausts the budget (`last_slice`), the tokens remaining
    before it (`left`), and the later buckets that each fit within that remainder (`spares`).
    """
    queue_window = Window.partitionBy("queue")
    buckets = candidates.groupBy("queue", "slice").agg(
        *(F.sum(c).alias(c) for c in ("size", "owed"))
    )
    preceding_tokens = F.sum("size").over(queue_window.orderBy("slice")) - col("size")
    starts_in_budget = col("unspent") >= 0
    spare_bucket = when(
        ~starts_in_budget & col("size").between(1, col("left")), struct("slice", "size")
    )
    return (
        buckets.withColumn(
            "unspent", F.sum("owed").over(queue_window) - preceding_tokens
        )
        .withColumn(
            "left",
            F.min(when(starts_in_budget, col("unspent")))
            .over(queue_window)
            .cast("double"),
        )
        .groupBy("queue", "left")
        .agg(
            F.max(when(starts_in_budget, col("slice"))).alias("last_slice"),
            sort_array(collect_list(spare_bucket)).alias("spares"),
        )
    )


def _find_nearest_cutoffs(boundary_rows: DataFrame) -> DataFrame:
    """Find the `last_priority` just under and over each queue's budget, with its shortfall."""
    running_totals = (
        boundary_rows.groupBy("queue", "left", "slice", "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "taken", F.sum("size").over(Window.partitionBy("queue").orderBy("priority"))
        )
    )
    after_row = "left - taken, priority"
    before_bucket = f"left, slice / {_SLICES}D - 1e-15"
    cutoffs = running_totals.selectExpr(
        "queue", f"stack(2, {after_row}, {before_bucket}) AS (short, last_priority)"
    )
    nearest = F.min(struct(F.abs("short"), "last_priority", "short")).alias("stop")
    nearest_cutoffs = cutoffs.groupBy("queue", col("short") < 0).agg(nearest)
    return nearest_cutoffs.select("queue", "stop.last_priority", "stop.short")


def _fill_shortfall(shortfall: Column, spare_buckets: Column) -> Column:
    """Greedily add buckets that fit, returning the remainder (`short`) and buckets (`top_ups`)."""

    def build_state(remaining: Column, top_ups: Column) -> Column:
        return struct(remaining.alias("short"), top_ups.alias("top_ups"))

    def add_if_fits(acc: Column, bucket: Column) -> Column:
        remaining = acc["short"] - bucket["size"]
        updated = build_state(remaining, array_append(acc["top_ups"], bucket["slice"]))
        return when(remaining >= 0, updated).otherwise(acc)

    return aggregate(
        spare_buckets, build_state(shortfall, array().cast("array<long>")), add_if_fits
    )
