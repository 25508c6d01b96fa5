"""Tests for the quality classifier and language identification, using held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from holdfast.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from holdfast.llm.pu_learning import estimate_prior, fit_non_negative
from holdfast.llm.quality_classifier import fit_quality_model, score_quality
from holdfast.llm.queries import predicted_languages, quality_scores
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import load, save
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
)

OTHER_SYLLABLES = ("zu", "pf", "ei", "ch", "ung", "bä", "gy", "qw")


def examples(spark, features, trusted):
    rows = [
        (x.tolist(), bool(t), i % 2) for i, (x, t) in enumerate(zip(features, trusted))
    ]
    schema = "features array<double>, trusted boolean, half int"
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def linear_design():
    return lambda features: np.column_stack([features, np.ones(len(features))])


def test_recovers_prior_and_classes_without_negative_labels(spark):
    rng = np.random.default_rng(1)
    is_positive = rng.random(6000) < 0.6
    features = rng.normal(size=(6000, 2)) + np.where(is_positive, 2, -2)[:, None]
    train_df = examples(spark, features, is_positive & (rng.random(6000) < 0.3))
    design = linear_design()
    prior = estimate_prior(train_df, design, 3, 0.1)
    assert prior == pytest.approx(0.6, abs=0.04)
    weights = fit_non_negative(train_df, design, 3, 0.1, prior)
    assert np.mean((design(features) @ weights > 0) == is_positive) > 0.98


def test_high_capacity_model_converges_at_zero_negative_risk(spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(60, 40))
    trusted = np.arange(60) < 15
    design = linear_design()
    weights = fit_non_negative(examples(spark, features, trusted), design, 41, 0.1, 0.4)

    def compute_risks(coefs):
        margins = design(features) @ coefs
        negative_losses = np.logaddexp(0, margins)
        positive_risk = (
            0.4 * np.logaddexp(0, -margins[trusted]).mean() + 0.1 * coefs @ coefs / 30
        )
        return (
            positive_risk,
            negative_losses.mean() - 0.4 * negative_losses[trusted].mean(),
        )

    positive_risk, negative_risk = compute_risks(weights)
    assert negative_risk == pytest.approx(0, abs=0.002)
    for perturbed in weights + rng.normal(scale=0.05, size=(200, 41)):
        assert (
            compute_risks(perturbed)[0] + max(compute_risks(perturbed)[1], 0)
            > positive_risk + max(negative_risk, 0) - 1e-4
        )


def test_predicts_held_out_quality_without_label_leakage(spark, medium, out):
    scores = sorted(quality_scores(spark, medium).collect())
    labels_df = load(spark, medium, "labels")
    quality_by_id = collect_by_id(labels_df, "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    eval_rows = [row for row in scores if row.held_out and row.doc_id in quality_by_id]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in eval_rows
            if quality_by_id[row.doc_id] == label
        ]
        assert np.mean(is_correct) > 0.9
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    save(labels_df.withColumn("quality", flipped_label), out, "labels")
    save(load(spark, medium, "documents").drop("lang", "source"), out, "documents")
    rerun_scores = [row.score for row in sorted(quality_scores(spark, out).collect())]
    assert rerun_scores == pytest.approx([row.score for row in scores], abs=1e-6)


def test_quality_scoring_handles_edge_cases_and_empty_training_set(spark):
    docs = make_edge_case_documents(spark).withColumn("score", lit("old"))
    rows = score_quality(
        docs, fit_quality_model(docs, docs.filter("lang = 'xx'"))
    ).collect()
    assert len(rows) == 11 and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert preserves_extra_columns(rows)
    empty_df = documents(spark, [])
    untrained_model = fit_quality_model(empty_df, empty_df)
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    assert score_quality(empty_df, untrained_model).collect() == []


def test_predicts_languages_of_held_out_documents(spark, medium):
    languages = collect_by_id(load(spark, medium, "documents"), "lang")
    rows = predicted_languages(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.02


@pytest.fixture(scope="module")
def bilingual(spark):
    rows = [(i, generate_text(i, 80), "xx", None) for i in range(40)]
    rows += [
        (i, generate_text(i, 80, OTHER_SYLLABLES), "yy", None) for i in range(40, 80)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def test_language_id_uses_full_text_and_rejects_low_margins(spark, bilingual):
    mixed_text = (
        generate_text(100, 900) + " " + generate_text(101, 3000, OTHER_SYLLABLES)
    )
    texts = [
        generate_text(102, 30).upper(),
        mixed_text,
        "漢字 ελληνικά кириллица",
        "12 + 34",
        None,
    ]
    rows = sorted(
        identify_language(
            documents(spark, texts), fit_dictionaries(bilingual)
        ).collect()
    )
    assert [row.lang_pred for row in rows] == ["xx", "yy", "xx", "und", "und"]
    assert [row.rejected for row in rows] == [False, False, True, True, True]


def test_dictionaries_are_bounded_and_ignore_partitioning_and_duplicates(bilingual):
    baseline = fit_dictionaries(bilingual, sample_documents=5)
    assert baseline == fit_dictionaries(
        bilingual.union(bilingual).repartition(5), sample_documents=5
    )
    assert all(1000 < len(content) < 4000 for content in baseline.values())


def test_language_id_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    dictionaries = fit_dictionaries(docs)
    rows = identify_language(
        docs.withColumn("score", lit("old")), dictionaries
    ).collect()
    assert [row.lang_pred == "und" for row in rows] == [
        not (r.text or "").strip() for r in rows
    ]
    assert all(0 <= row.score <= 1 for row in rows) and preserves_extra_columns(rows)
    assert drop_unidentified(docs, dictionaries).count() == sum(
        not row.rejected for row in rows
    )
    assert fit_dictionaries(documents(spark, [])) == {}
    assert drop_unidentified(docs, {}).collect() == []
