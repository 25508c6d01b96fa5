"""Test quality metrics against a brute-force reference, and host blocking with the fitted prior."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.quality_rules import fit_beta_prior, extract_host, apply_quality_rules
from holdfast.llm.queries import rule_verdicts
from holdfast.sources.tables import load, save
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    WORD_PATTERN,
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, small, out):
    rng = random.Random(6)
    tokens = ["a ", "a ", "b ", "a\n", "\n", " \r\n", "é😀\t", "#|", "\xa0"]
    texts = [
        None,
        "",
        "a " * 8,
        "a " * 9,
        *collect_by_id(load(spark, small, "documents"), "text").values(),
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 200))) for _ in range(300)]
    save(documents(spark, texts), out, "documents")
    rows = sorted(rule_verdicts(spark, out).collect())
    assert [row[1:7] for row in rows] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 40, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist())
    counts_df = spark.createDataFrame(list(counts), "documents long, failures long")
    assert fit_beta_prior(counts_df) == pytest.approx((2, 8), rel=0.15)


def test_blocks_entire_low_quality_host_but_not_host_with_few_documents(spark):
    hosts = {f"good{i}": (2, 28) for i in range(30)}
    hosts |= {"farm": (80, 1), "unlucky": (2, 1), None: (50, 1)}
    rows = [
        (i, generate_text(i, 30) if i >= bad_count else "buy now", None, host)
        for host, (bad_count, good_count) in hosts.items()
        for i in range(bad_count + good_count)
    ]
    results = apply_quality_rules(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "source"
    ).collect()
    kept_counts = Counter(row.host for row in results if row.kept)
    assert [kept_counts[host] for host in ("good0", "farm", "unlucky", None)] == [
        28,
        0,
        1,
        1,
    ]
    assert {row.host for row in results if row.host_blocked} == {"farm"}


def test_filter_agrees_with_labels_on_documents_passing_base_rules(spark, medium):
    labels = load(spark, medium, "labels")
    rows = (
        rule_verdicts(spark, medium)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_extracts_host_from_url(spark):
    urls = ["https://WWW.Example.com:80/a?b", "http://blog.example.org", "no url", None]
    hosts = collect_by_id(documents(spark, urls), extract_host("text"))
    assert hosts == {0: "example.com", 1: "blog.example.org", 2: None, 3: None}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = apply_quality_rules(make_edge_case_documents(spark), "source").collect()
    assert len(rows) == 11
    assert sorted(row.n_words for row in rows if not row.failed_rules) == [
        40,
        60,
        60,
        60,
        120_000,
    ]
    assert apply_quality_rules(documents(spark, []), "source").collect() == []
