"""Tests for source token targets, balanced sampling rates and rounding to copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import hot_keys, mixing
from holdfast.llm.entropy_balancing import fit_sampling_rates
from holdfast.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from holdfast.llm.queries import source_mix
from holdfast.sources.tables import load
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    WORD_PATTERN,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
)


def compute_sampling_rates(spark, token_counts, targets):
    rows = [
        (i, float(target), [cell for cell in enumerate(cells) if cell[1]])
        for i, (cells, target) in enumerate(zip(token_counts, targets))
    ]
    schema = (
        "source int, target double, cells array<struct<stratum: int, tokens: long>>"
    )
    rate_rows = sorted(
        fit_sampling_rates(spark.createDataFrame(rows, schema).coalesce(1), 3).collect()
    )
    return np.array(
        [
            [row.rates.get(stratum, 0) for stratum in range(len(token_counts[0]))]
            for row in rate_rows
        ]
    )


def build_mix_plan(docs):
    measured_df = measure_documents(docs)
    return plan_mix(measured_df, assign_cyclic_weights(measured_df))


def test_rates_satisfy_both_marginals_and_match_iterative_scaling(spark):
    token_counts = np.array([[900, 100, 50], [200, 600, 100], [300, 300, 450]])
    targets = np.array([600, 1300, 1100])
    actual = token_counts * compute_sampling_rates(
        spark, token_counts.tolist(), targets
    )
    expected = token_counts.astype(float)
    for _ in range(200):
        expected *= token_counts.sum(axis=0) / expected.sum(axis=0)
        expected *= (targets / expected.sum(axis=1))[:, None]
    assert actual.sum(axis=1) == pytest.approx(targets)
    assert actual == pytest.approx(expected, rel=0.01)


def test_targets_take_priority_over_strata_and_rates_are_capped(spark):
    token_counts = np.array([[1000, 0], [10, 190], [0, 100]])
    targets = [500, 500, 300]
    rates = compute_sampling_rates(spark, token_counts.tolist(), targets)
    assert (token_counts * rates).sum(axis=1) == pytest.approx(targets)
    assert rates.max() <= 3 and rates[1, 0] == 3


def test_mix_redistributes_excess_and_is_invariant_to_partitioning_and_join_strategy(
    spark, monkeypatch
):
    rng = random.Random(4)
    counts = {"B": 900, "a": 10, "é": 60, None: 200}
    rows = [
        (rng.getrandbits(40), "w " * 10, rng.choice(["xx", "yy", None]), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    plan = sorted(build_mix_plan(docs).collect())
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 4800, "a": 300, "é": 1800, None: 4800})
    for source, target in targets.items():
        assert sum(
            10 * row.copies for row in plan if row.source == source
        ) == pytest.approx(target)
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", 0)
    assert sorted(build_mix_plan(docs.repartition(5)).collect()) == plan


def test_pools_rare_strata_and_still_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STRATA", 3)
    rows = [(i, "w " * 10, f"l{i % 2 or i}", "abc"[i % 3]) for i in range(600)]
    plan = build_mix_plan(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).collect()
    copies_by_source = Counter(row.source for row in plan for _ in range(row.copies))
    assert len(plan) == 600 and copies_by_source == {"a": 100, "b": 200, "c": 300}
    assert sum(row.copies for row in plan if row.document.id % 2) == pytest.approx(
        300, rel=0.1
    )


@pytest.mark.parametrize("size", ["small", "medium"])
def test_query_meets_every_target_within_half_a_document(spark, request, size):
    data_dir = request.getfixturevalue(size)
    docs = {row.doc_id: row for row in load(spark, data_dir, "documents").collect()}
    rows = source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.size == len(WORD_PATTERN.findall(docs[row.doc_id].text)) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    for source in {doc.source for doc in docs.values()}:
        source_rows = [row for row in rows if docs[row.doc_id].source == source]
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= min(
            max(row.size for row in source_rows) / 2, 0.05 * source_rows[0].target
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)


def test_replicates_edge_case_rows_as_planned_and_drops_blank_documents(spark):
    docs = make_edge_case_documents(spark)
    plan_df = build_mix_plan(docs)
    plan_rows = plan_df.collect()
    rows = apply_mix(docs, plan_df).collect()
    assert len(plan_rows) == 11 and all(
        row.copies == 0 for row in plan_rows if not row.size
    )
    expected_copies = Counter(
        row.document.id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in rows) == expected_copies
    assert {row["copy"] for row in rows} == {1, 2, 3} and preserves_extra_columns(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_blank_documents(spark, texts):
    rows = build_mix_plan(documents(spark, texts)).collect()
    assert [(row.source_size, row.target, row.copies) for row in rows] == [
        (0, 0, 0)
    ] * len(texts)
