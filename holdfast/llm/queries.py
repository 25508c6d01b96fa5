"""Queries that run each corpus operator with production settings on a folder's standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from holdfast.llm import pii, secret_scan
from holdfast.llm.decontamination import find_leaks
from holdfast.llm.documents import in_fold
from holdfast.llm.html_text import extract_main_text
from holdfast.llm.language_id import fit_dictionaries, identify_language
from holdfast.llm.line_dedup import dedup_lines
from holdfast.llm.mixing import assign_cyclic_weights, measure_documents, plan_mix
from holdfast.llm.quality_classifier import fit_quality_model, score_quality
from holdfast.llm.quality_rules import apply_quality_rules
from holdfast.llm.simhash import group_near_duplicates
from holdfast.llm.spans import format_spans, filter_by_kind
from holdfast.sources.tables import load, load_repartitioned

GOOD_FROM_SCORE = 0.3


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed ranges."""
    deduplicated = dedup_lines(load_repartitioned(spark, folder, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_runs, 0L, (n, run) -> n + run.last - run.first + 1) AS n_removed_lines",
        "array_join(transform(removed_runs, run -> run.first || '-' || run.last), ',') AS removed",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(load_repartitioned(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans detected in each document."""
    scanned = secret_scan.find_secrets(load_repartitioned(spark, folder, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return scanned.select("doc_id", *_span_report_columns(col("secrets"), kinds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = load_repartitioned(spark, folder, "documents")
    held_out = in_fold(5, 0)
    trusted = load(spark, folder, "labels").filter(col("quality") == 1)
    scored = score_quality(
        docs, fit_quality_model(docs.filter(~held_out), trusted.filter(~held_out))
    )
    predicted = (col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% when fitting the dictionaries."""
    docs = load_repartitioned(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, fit_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PII spans detected in each document, with their scores."""
    scanned = pii.find_personal_data(load_repartitioned(spark, folder, "documents"))
    kinds = [recogniser.kind for recogniser in pii.RECOGNISERS if recogniser.base]
    spans = col("personal_data")
    scores = array_join(spans["score"].cast("array<string>"), ",")
    return scanned.select(
        "doc_id", *_span_report_columns(spans, kinds), scores.alias("scores")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(load_repartitioned(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination, matched items and maximum item coverage."""
    docs = load_repartitioned(spark, folder, "documents")
    return find_leaks(docs, load(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(leaks.coverage), 0) AS coverage",
        "array_contains(leaks.reparameterised, true) AS reparameterised",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    doc_sizes = measure_documents(load_repartitioned(spark, folder, "documents"))
    return plan_mix(doc_sizes, assign_cyclic_weights(doc_sizes)).selectExpr(
        "document.id AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, using `source` as the host."""
    return apply_quality_rules(
        load_repartitioned(spark, folder, "documents"), host="source"
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_blocked",
    )


def _span_report_columns(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Return counts and a digest of the base-kind spans (for comparing runs), plus all spans."""
    counts = [
        size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]
