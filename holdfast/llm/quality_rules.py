"""Rule-based quality filtering of documents and their hosts, using only SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from holdfast.llm.documents import with_struct_fields
from holdfast.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    indices,
    let,
    surplus,
    text_or_empty,
    words,
)
from holdfast.llm.hot_keys import broadcast_or_salted_join
from holdfast.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Bounds on the intra-host correlation, which keep the prior's concentration positive and finite.
_CORRELATION_RANGE = (1e-6, 0.5)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules and the per-host failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_capital_share: float = 0.4
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host: str | Column,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Apply the quality rules to each full text and block hosts with a high failure rate.

    Returns one row per input row with doc_id, host, the metrics from `compute_text_metrics`,
    `failed_rules` (rule names), `host_failure_rate`, `host_blocked` and `kept`. A document is kept
    if it passes every rule and its host is not blocked.

    Null and empty texts have no words and fail as too short. Duplicate rows are counted separately.
    Documents with a null host skip the host check. A value equal to a threshold passes. Extra
    columns are ignored, and empty input gives empty output.
    """
    host = col(host) if isinstance(host, str) else host
    projected = docs.select("doc_id", host.alias("host"), text_or_empty().alias("text"))
    metrics = materialize(
        with_struct_fields(projected, compute_text_metrics(col("text"))).drop("text")
    )
    rule_results = metrics.withColumn("failed_rules", _failed_rules(thresholds))
    failed = size("failed_rules") > 0
    hosts = evaluate_hosts(
        rule_results.withColumn("failed", failed), thresholds.max_host_failure_rate
    )
    host_results = materialize(
        hosts.select("host", "host_failure_rate", "host_blocked")
    )
    joined = broadcast_or_salted_join(
        rule_results, host_results, "host", spread_by="doc_id"
    )
    return joined.withColumn("kept", ~failed & ~col("host_blocked"))


def extract_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return regexp_replace(F.lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    The fields are n_words, word_chars, n_symbols, n_capitals, n_lines (non-blank lines),
    n_dup_lines (duplicates of an earlier line) and n_repeat_words (words in any repeated 8-gram).
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": surplus(lines),
            "n_repeat_words": _repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate (host, failed) rows by host and shrink each failure rate towards the overall mean.

    `host_failure_rate` is the posterior mean under the prior from `fit_beta_prior`, so two failed
    documents do not block a host but two hundred do. A null host has no rate and is never blocked.
    """
    counts = outcomes.groupBy("host").agg(
        F.count("*").alias("documents"), count_if("failed").alias("failures")
    )
    counts = materialize(counts)
    has_host = col("host").isNotNull()
    alpha, beta = fit_beta_prior(counts.filter(has_host))
    rate = when(has_host, (col("failures") + alpha) / (col("documents") + alpha + beta))
    return counts.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": has_host & (rate > max_failure_rate),
        }
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Fit (alpha, beta) to per-host (documents, failures) counts by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. Sampling variance is
    subtracted from the observed variance. Falls back to a uniform prior if there are fewer than
    two hosts or every host has only one document.
    """
    mean, variance, sampling_noise = counts.selectExpr(
        "avg(failures / documents)",
        "var_samp(failures / documents)",
        "avg(1 / documents)",
    ).first()
    if variance is None or sampling_noise == 1:
        return 1.0, 1.0
    dispersion = variance / (mean * (1 - mean)) if 0 < mean < 1 else 0.0
    lower, upper = _CORRELATION_RANGE
    correlation = min(
        max((dispersion - sampling_noise) / (1 - sampling_noise), lower), upper
    )
    concentration = 1 / correlation - 1
    return mean * concentration, (1 - mean) * concentration


def _window_hashes(tokens: Column) -> Column:
    """Hash the n-gram starting at each word. Words are hashed once, then each step doubles n."""

    def double_window(hashes: Column, width: Column) -> Column:
        return transform(hashes, lambda h, i: xxhash64(h, get(hashes, i + width)))

    widths = lit([2**power for power in range(REPEAT_WINDOW.bit_length() - 1)])
    return aggregate(
        widths, transform(tokens, lambda word: xxhash64(word)), double_window
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash prefilter rules out most texts. For the rest, n-grams are sorted and compared exactly.
    """
    starts = indices(size(tokens) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        window = F.slice(tokens, start + 1, REPEAT_WINDOW)
        return struct(concat_ws(" ", window).alias("words"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)["words"]
            after = get(sorted_ngrams, i + 1)["words"]
            return (ngram["words"] == before) | (ngram["words"] == after)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return array_sum(
            transform(
                offsets, lambda offset, i: least(offset - get(offsets, i - 1), width)
            )
        )

    has_duplicate_hashes = let(_window_hashes(tokens), surplus) > 0
    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return when(has_duplicate_hashes, exact_count).otherwise(0)


def _failed_rules(thresholds: QualityThresholds) -> Column:
    n_words = col("n_words")
    n_lines = col("n_lines")
    conditions = {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > thresholds.max_symbols_per_word * n_words,
        "capitals": col("n_capitals")
        > thresholds.max_capital_share * col("word_chars"),
        "duplicate_lines": col("n_dup_lines")
        > thresholds.max_duplicate_line_share * n_lines,
        "word_length": ~try_divide("word_chars", n_words).between(
            *thresholds.mean_word_length
        ),
    }
    return array_compact(
        array(*(when(failed, name) for name, failed in conditions.items()))
    )
