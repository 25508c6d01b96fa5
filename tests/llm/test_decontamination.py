"""Tests for detecting verbatim and reparameterised benchmark leaks. All questions are synthetic."""

import re

import pytest

from holdfast.llm import hot_keys
from holdfast.llm.decontamination import drop_leaks, find_leaks
from holdfast.llm.queries import benchmark_leaks
from holdfast.llm.templates import NAME, NUMBER, UNIT, WORD, Tokeniser
from holdfast.sources.tables import load
from tests.llm.corpus import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {5} to the lake. If {6} then runs {7} {8} "
    "back home, how much farther than {9} did {10} travel?"
).format
ORIGINAL_QUESTION = QUESTION_TEMPLATE(
    "Ada", 3, "miles", "Bo", 5, "miles", "Ada", 3, "miles", "Bo", "Ada"
)
PASSAGE = generate_text(7, 40)
SHORT_QUESTION = "Name the largest moon of Saturn."
BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, PASSAGE),
        (3, SHORT_QUESTION),
        (4, "Yes."),
    ]
    return spark.createDataFrame(
        [*items, (5, None), (6, ""), (None, generate_text(8, 20))], BENCHMARK_SCHEMA
    )


def test_tokeniser_assigns_types_and_ignores_case_and_punctuation():
    tokenise = Tokeniser()
    tokens = tokenise(["If Ada buys 1,250.5kg, two.", "", "STRASSE straße 漢字"])
    assert tokens.kind.tolist() == [WORD, NAME, WORD, NUMBER, UNIT, NUMBER, *[WORD] * 4]
    assert tokens.text.tolist() == [0] * 6 + [2] * 4
    assert tokens.value[6] == tokens.value[7] and len(set(tokens.value)) == 9
    assert tokenise(["ADA!"]).value[0] == tokens.value[1]


@pytest.mark.parametrize("broadcast_bytes", [hot_keys.BROADCAST_BYTES, 0])
def test_flags_copies_and_consistent_substitutions_without_false_positives(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", broadcast_bytes)
    words = PASSAGE.split()
    cases = [
        (ORIGINAL_QUESTION, [(1, False)]),
        (f"Exercise {ORIGINAL_QUESTION}", [(1, False)]),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n"), [(1, False)]),
        (
            QUESTION_TEMPLATE(
                "Kim", 12.5, "km", "Lee", 9, "km", "Kim", 12.5, "km", "Lee", "Kim"
            ),
            [(1, True)],
        ),
        (ORIGINAL_QUESTION.lower().replace("3", "seven"), [(1, True)]),
        (
            QUESTION_TEMPLATE(
                "Kim", 1, "km", "Lee", 9, "feet", "Max", 4, "days", "Sam", "Joy"
            ),
            [],
        ),
        (" ".join(words[10:25]), [(2, False)]),
        (" ".join(words[10:20]), []),
        (
            " ".join("x" if i % 12 == 11 else word for i, word in enumerate(words)),
            [(2, False)],
        ),
        (f"{SHORT_QUESTION} {PASSAGE} {PASSAGE}", [(2, False), (3, False)]),
        ("Yes.", []),
        (generate_text(8, 20), [(None, False)]),
    ]
    texts = [
        f"{generate_text(20 + i, 30)} {case} {generate_text(9, 30)}"
        for i, (case, _) in enumerate(cases)
    ]
    leaks_by_id = collect_by_id(find_leaks(documents(spark, texts), benchmark), "leaks")
    for i, (case, expected) in enumerate(cases):
        assert [
            (leak.item_id, leak.reparameterised) for leak in leaks_by_id[i]
        ] == expected, case


def test_merges_adjacent_names_or_numbers_until_punctuation_or_end_of_text():
    tokens = Tokeniser()(["Mary Ann owes twenty-five euros to Bo, Kim", "Lee"])
    merged = tokens.merged(NUMBER, NAME)
    assert merged.kind.tolist() == [NAME, WORD, NUMBER, UNIT, WORD, NAME, NAME, NAME]
    assert len(tokens.merged().kind) == 10 and len(tokens.merged(NUMBER).kind) == 9


def test_matches_slot_values_with_different_word_counts(spark):
    ann = "Mary Ann"
    paul = "Jean-Paul Roux"
    distance = "two hundred fifty"
    multiword = QUESTION_TEMPLATE(
        ann, distance, "km", paul, "1 200", "km", ann, distance, "km", paul, ann
    )
    inconsistent = QUESTION_TEMPLATE(
        "Kim Lee", 1, "km", "Max", distance, "feet", "Mary Lou", 4, "days", "Sam", "Joy"
    )
    docs = documents(
        spark,
        [f"Problem: {text}" for text in (ORIGINAL_QUESTION, multiword, inconsistent)],
    )
    benchmark_df = spark.createDataFrame(
        [(1, ORIGINAL_QUESTION), (2, multiword)], BENCHMARK_SCHEMA
    )
    leaks_by_id = collect_by_id(find_leaks(docs, benchmark_df), "leaks")
    actual = [
        [(leak.item_id, leak.reparameterised) for leak in leaks_by_id[i]]
        for i in range(3)
    ]
    assert actual == [[(1, False), (2, True)], [(1, True), (2, False)], []]
    assert {leak.coverage for leak in leaks_by_id[0] + leaks_by_id[1]} == {1}


def test_flags_slot_heavy_questions_but_not_unrelated_number_lists(spark):
    race_template = "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?".format
    item_numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 20))) for start in (1, 101)
    )
    items = [
        (1, race_template("Tom", 5, 30, "Ann", 8, 50)),
        (2, f"Find the mean of {item_numbers}."),
        (3, item_numbers),
    ]
    cases = [
        (race_template("Tom", 5, 30, "Ann", 8, 50), [(1, False)]),
        (race_template("Tom", 6, 40, "Ann", 9, 55), [(1, True)]),
        (race_template("Tom", 6, 40, "Ann", 9, 55).lower(), [(1, True)]),
        (race_template("Kim", 6, 40, "Lee", 9, 55), [(1, True)]),
        (f"Find the mean of {other_numbers}.", [(2, True)]),
        (f"Pages of {other_numbers}.", []),
        (other_numbers, []),
        (item_numbers, [(2, False), (3, False)]),
    ]
    docs = documents(
        spark,
        [f"{generate_text(1, 30)} {case} {generate_text(2, 30)}" for case, _ in cases],
    )
    leaks_by_id = collect_by_id(
        find_leaks(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA)), "leaks"
    )
    for i, (case, expected) in enumerate(cases):
        assert [
            (leak.item_id, leak.reparameterised) for leak in leaks_by_id[i]
        ] == expected, case
    assert {leaks_by_id[i][0].coverage for i in range(5)} == {1}


def test_windows_respect_document_boundaries_and_cover_long_documents(spark, benchmark):
    texts = [
        "Name the largest",
        "moon of Saturn.",
        generate_text(1, 100_000) + " " + SHORT_QUESTION,
    ]
    docs = documents(spark, texts).coalesce(1)
    assert sorted(row.doc_id for row in drop_leaks(docs, benchmark).collect()) == [0, 1]


def test_handles_edge_cases_and_empty_input(spark, benchmark):
    duplicated_text_df = spark.createDataFrame(
        [(1, generate_text(1, 60))], BENCHMARK_SCHEMA
    )
    rows = drop_leaks(
        make_edge_case_documents(spark), benchmark.union(duplicated_text_df)
    ).collect()
    assert len(rows) == 9 and preserves_extra_columns(rows)
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert drop_leaks(documents(spark, [PASSAGE]), benchmark.limit(0)).count() == 1


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [normalize(row.text) for row in load(spark, medium, "benchmark").collect()]
    texts = {
        row.doc_id: normalize(row.text)
        for row in load(spark, medium, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert collect_by_id(benchmark_leaks(spark, medium), "contaminated") == expected
