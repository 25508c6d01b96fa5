"""Generalised suffix array with longest common prefix (LCP) lengths and LCP intervals.

Uses only the DataFrame API. No window spans more than one sequence or one block of the array, and
suffixes that share a frequent prefix are salted across tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from holdfast.llm.hot_keys import join_salted_summary, add_salt, aggregate_salted
from holdfast.operators.ordering import with_row_index
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

_END_SENTINEL = -1
_BLOCKS_PER_PARTITION = 8


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build a suffix array from (sequence, symbols) rows; `sequence` is a unique, sortable key.

    Returns (index, sequence, offset, lcp), where `index` is the suffix's position in lexicographic
    order and `lcp` is the length of its common prefix with the previous suffix.
    """
    ordered, _ = with_row_index(
        _rank_by_prefix_doubling(sequences), ["ranks", "sequence", "offset"]
    )
    return materialize(_with_lcp(ordered.withColumnRenamed("place", "index")))


def lcp_intervals(suffixes: DataFrame, depths: Collection[int]) -> DataFrame:
    """For each depth, split a suffix array into intervals that share a prefix of that length.

    Returns (depth, interval, sequence, offset), where `interval` is the start index of the suffix's
    interval. Blocks are scanned independently, and each block's last start is carried forward.
    """
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(suffixes.sparkSession)
    marked = suffixes.withColumn("depth", explode(lit(sorted(depths)))).withColumns(
        {
            "block": expr(f"index div {suffixes.count() // num_blocks + 1}"),
            "opens": when(col("lcp") < col("depth"), col("index")),
        }
    )
    depth_window = Window.partitionBy("depth").orderBy("block")
    preceding_blocks = depth_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_starts = (
        marked.groupBy("depth", "block")
        .agg(F.max("opens").alias("opens"))
        .select(
            "depth", "block", F.max("opens").over(preceding_blocks).alias("inherited")
        )
    )
    local_start = F.max("opens").over(
        Window.partitionBy("depth", "block").orderBy("index")
    )
    return marked.join(broadcast(carried_starts), ["depth", "block"]).select(
        "depth",
        coalesce(local_start, "inherited").alias("interval"),
        "sequence",
        "offset",
    )


def _rank_by_prefix_doubling(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's sort key: the `ranks` of its prefixes of length 1, 2, 4, and so on.

    A sequence leaves the active set once it has no tied suffix with symbols left to compare, so a
    few long repeats do not force the whole corpus through every iteration.
    """
    seq_window = Window.partitionBy("sequence").orderBy("offset")
    full_window = seq_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active = materialize(sequences).select(
        "sequence",
        size("symbols").alias("length"),
        array().cast("array<long>").alias("ranks"),
        posexplode("symbols").alias("offset", "key"),
    )
    resolved, depth = [], 1
    while not resolved or not active.isEmpty():
        is_unresolved = col("tied") & (col("length") - col("offset") > depth)
        next_rank = lead("rank", depth, _END_SENTINEL).over(seq_window)
        ranked = _rank_by_key(active).select(
            "sequence",
            "length",
            "offset",
            array_append("ranks", col("rank")).alias("ranks"),
            lag(coalesce(get("ranks", 0), "rank")).over(seq_window).alias("preceding"),
            struct("rank", next_rank.alias("following")).alias("key"),
            bool_or(is_unresolved).over(full_window).alias("active"),
        )
        ranked = materialize(ranked)
        resolved.append(ranked.filter("NOT active").drop("key", "active"))
        active, depth = ranked.filter("active"), 2 * depth
    return reduce(DataFrame.union, resolved).coalesce(
        get_shuffle_partitions(sequences.sparkSession)
    )


def _rank_by_key(suffixes: DataFrame) -> DataFrame:
    """Add a `rank` that increases with `key`, and a `tied` flag for duplicate keys.

    Only distinct keys are sorted, so ranks are deterministic across task retries.
    """
    salted = add_salt(suffixes, "sequence", "offset")
    keys = aggregate_salted(salted, "key", (count("*") > 1).alias("tied"))
    ranks = keys.orderBy("key").withColumn("rank", monotonically_increasing_id())
    return join_salted_summary(salted, ranks, "key")


def _with_lcp(ordered: DataFrame) -> DataFrame:
    """Add the LCP of each suffix with its predecessor in sorted order.

    If both are preceded by the same symbol, the LCP is one less than at the previous offset. Only
    the remaining, left-maximal pairs are compared symbol by symbol, and their LCPs sum to O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    pairs = materialize(_with_lcp_bounds(ordered))
    compared = pairs.join(_first_mismatches(pairs), ["sequence", "offset"], "left")
    match_end = when(
        col("left_maximal"), col("offset") + coalesce("mismatch", "at_most")
    )
    seq_window = Window.partitionBy("sequence").orderBy("offset")
    lcp = last(match_end, ignorenulls=True).over(seq_window) - col("offset")
    return compared.select("index", "sequence", "offset", lcp.alias("lcp"))


def _with_lcp_bounds(ordered: DataFrame) -> DataFrame:
    """Bound each suffix's LCP with its predecessor: k equal ranks imply 2^(k-1) <= LCP < 2^k."""
    previous = ordered.select(
        (col("index") + 1).alias("index"), struct("*").alias("other")
    )
    rank_matches = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    upper_bound = F.pow(
        2, zeroifnull(array_size(F.filter(rank_matches, lambda equal: equal)))
    )
    min_length = expr("least(length - offset, other.length - other.offset)")
    return ordered.join(previous, "index", "left").select(
        "index",
        "sequence",
        "offset",
        col("ranks")[0].alias("symbol"),
        col("other.sequence").alias("other_sequence"),
        col("other.offset").alias("other_offset"),
        expr("(preceding = other.preceding) IS NOT TRUE").alias("left_maximal"),
        least(floor(upper_bound / 2), min_length).cast("int").alias("at_least"),
        least(upper_bound - 1, min_length).cast("int").alias("at_most"),
    )


def _first_mismatches(pairs: DataFrame) -> DataFrame:
    """Find the first mismatch position, if any, within each left-maximal pair's LCP bounds."""
    probes = pairs.filter("left_maximal AND at_least < at_most").withColumn(
        "step", explode(sequence("at_least", col("at_most") - 1))
    )
    for side in ("", "other_"):
        symbols = pairs.select("sequence", "offset", "symbol")
        probes = probes.withColumn("at", col(f"{side}offset") + col("step")).join(
            symbols.toDF(f"{side}sequence", "at", f"{side}found"),
            [f"{side}sequence", "at"],
        )
    mismatches = probes.filter("found != other_found")
    return mismatches.groupBy("sequence", "offset").agg(F.min("step").alias("mismatch"))
