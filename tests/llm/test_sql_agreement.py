"""Test corpus queries against their reference SQL."""

import random

import pytest

from holdfast.llm import queries, queries_sql
from holdfast.sources.tables import save
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text

parametrize_queries = pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, id="lines"
        ),
        pytest.param(queries.rule_verdicts, queries_sql.RULE_VERDICTS, id="rules"),
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_corpus(spark, medium, query, sql):
    assert_same_rows(query(spark, medium), run_sql(sql, medium))


@parametrize_queries
def test_matches_sql_on_nulls_blank_lines_and_overlapping_duplicates(
    spark, out, query, sql
):
    rng = random.Random(11)
    lines = [
        "",
        " \r",
        "a",
        "b",
        "SALE # NOW",
        "é😀",
        generate_text(1, 9),
        generate_text(2, 30),
    ]
    texts = [None, "", "\n", *(generate_text(seed, 40) for seed in range(3, 60))]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)]
    rows = [
        (i, text, None, f"h{i // 25}" if i % 7 else None)
        for i, text in enumerate(texts)
    ]
    save(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), out, "documents")
    assert_same_rows(query(spark, out), run_sql(sql, out))
