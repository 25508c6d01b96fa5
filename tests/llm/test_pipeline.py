"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from holdfast.sources.tables import save
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    generate_text,
)

ITEM = generate_text(50, 30)
PARAGRAPH = generate_text(51, 60)
INJECTED_DOCUMENTS = {
    100: f"{generate_text(52, 40)}\n{PARAGRAPH}",
    101: "12345 67890",
    102: f"{PARAGRAPH}\n{generate_text(53, 40)}",
    103: PARAGRAPH,
    104: generate_text(54, 80),
    105: generate_text(54, 80).upper().replace(" ", "  "),
    106: f"{generate_text(55, 40)} {ITEM} {generate_text(56, 40)}",
}


def save_benchmark(spark, data_dir):
    save(
        spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
        data_dir,
        "benchmark",
    )


def test_pipeline_removes_injected_documents_and_handles_edge_cases(
    spark, out, monkeypatch
):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, list(INJECTED_DOCUMENTS.items())), True
    )
    docs = save(
        docs.withColumn("n_chars", length("text").cast("long")), out, "documents"
    )
    save_benchmark(spark, out)
    paths = corpus_pipeline.run_stages(spark, out, f"{out}/stages")
    *filtered_dfs, mixed_df = map(spark.read.parquet, paths.values())
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    removed_ids = [
        set(INJECTED_DOCUMENTS) - set(collect_by_id(df, "text")) for df in filtered_dfs
    ]
    assert removed_ids == [{101}, {101, 103}, {101, 103, 105}, {101, 103, 105, 106}]
    retained_texts = collect_by_id(filtered_dfs[-1], "text")
    assert (retained_texts[100], retained_texts[102]) == (
        INJECTED_DOCUMENTS[100],
        generate_text(53, 40),
    )
    assert filtered_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert filtered_dfs[-1].filter("doc_id = 1").count() == 2
    assert mixed_df.columns == [*docs.columns, "copy"] and set(
        CONFLICTING_COLUMNS
    ) < set(mixed_df.columns)
    assert set() < set(collect_by_id(mixed_df, "text")) <= set(retained_texts)

    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run_stages(spark, out, f"{out}/stages") == paths
    save_benchmark(spark, out)
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run_stages(spark, out, f"{out}/stages")


@pytest.mark.parametrize(
    "stage, wordless_rows, repeated_rows",
    [
        (corpus_pipeline.keep_identified_languages, 0, {2}),
        (corpus_pipeline.remove_repeated_lines, 4, {2}),
        (corpus_pipeline.remove_near_duplicates, 1, {1}),
        (corpus_pipeline.remove_benchmark_leaks, 4, {2}),
        (corpus_pipeline.mix_sources, 0, {0, 2, 4, 6}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, out, stage, wordless_rows, repeated_rows
):
    save_benchmark(spark, out)
    rows = stage(spark, make_edge_case_documents(spark), out).collect()
    assert sum(not (row.text or "").strip() for row in rows) == wordless_rows
    assert sum(row.text == generate_text(1, 60) for row in rows) in repeated_rows
    assert rows and preserves_extra_columns(rows)


def test_each_stage_handles_empty_input(spark, out):
    save_benchmark(spark, out)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), out).collect() == []
