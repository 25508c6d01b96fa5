"""Build a training mix from raw documents in five stages, each writing a Parquet table.

Every stage takes the session, the previous stage's output and the directory of the standard
tables. All stages except the last preserve their input columns, regardless of column names.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdfast.llm.decontamination import drop_leaks
from holdfast.llm.language_id import drop_unidentified, fit_dictionaries
from holdfast.llm.line_dedup import drop_repeated_lines
from holdfast.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.session import build_session
from holdfast.sources import files
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import fingerprint, load, read_table, spread, table_path

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null, empty and letterless texts.

    Dictionaries are fitted on rows with a `lang`; if there are none, all rows are dropped. Each
    full text is classified independently, so duplicate rows get the same result and nulls in other
    columns have no effect. Documents tied between languages are dropped. Extra columns pass
    through, and empty input produces empty output.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents left empty and recompute `n_chars`.

    Documents are ordered by id, nulls last, with ties broken by text hash. Duplicate rows count as
    one document and are not collapsed. Null and empty input texts are kept, and long texts are not
    truncated. Extra columns pass through, and empty input produces empty output.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per full-text SimHash cluster. Null and wordless texts form a single cluster.

    The row with the smallest id is kept, nulls last, with ties broken by row hash. Duplicate rows
    are collapsed. Extra columns pass through, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table anywhere in their text.

    Null and empty texts are kept, nulls in other columns have no effect, and duplicate rows get the
    same result. An empty benchmark drops nothing. Extra columns pass through, and empty input
    produces empty output.
    """
    return drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents into the training mix, with one row per copy, numbered by `copy`.

    Null and wordless texts are dropped. A null id, source or language is treated as a regular
    value, ties are broken by hash, and duplicate rows get the same number of copies. Extra columns
    pass through, but an existing `copy` column is overwritten. Empty input produces empty output.
    """
    doc_stats = measure_documents(docs)
    return apply_mix(docs, plan_mix(doc_stats, assign_cyclic_weights(doc_stats)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_stages(spark: SparkSession, sf_dir: str, out: str) -> dict[str, str]:
    """Run all stages on `documents` and return each stage's output path under `out`.

    Outputs are keyed by a fingerprint of their inputs and never overwritten, so a rerun reuses
    completed stages as long as their inputs are unchanged.
    """
    input_path = table_path(sf_dir, "documents")
    output_paths = {}
    for name, stage in STAGES:
        digest = fingerprint(spark, [input_path, table_path(sf_dir, "benchmark")], name)
        stage_dir = f"{out}/{name}/{digest}"
        success_glob = f"{stage_dir}/*/_SUCCESS"
        if not files.exists(spark, success_glob):
            docs = spread(read_table(spark, input_path), input_path)
            writer = stage(spark, docs, sf_dir).write.option(_MARK_SUCCESS, True)
            writer.parquet(f"{stage_dir}/{uuid.uuid4().hex}")
        input_path = output_paths[name] = files.matching(spark, success_glob)[
            0
        ].removesuffix("/_SUCCESS")
    return output_paths


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix for `documents`, writing stage outputs to shared scratch storage."""
    *_, final_path = run_stages(spark, sf_dir, new_scratch_path(spark)).values()
    return read_table(spark, final_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the folder to write the table of each stage to")
    options = parser.parse_args()
    session = build_session("holdfast corpus pipeline")
    print(files.to_json(run_stages(session, options.data, options.out)))
