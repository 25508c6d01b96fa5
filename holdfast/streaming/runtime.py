"""Shared streaming helpers for incremental reads, deduplication and writing to sinks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.settings import StreamSettings
from holdfast.sources import files
from holdfast.sources.scratch import cached
from holdfast.streaming.tables import StreamTable, day_partition


@dataclass(frozen=True)
class KeyedStream:
    """A stream where rows with equal `keys` are exact duplicates and share event time `moment`."""

    rows: DataFrame
    keys: list[str]
    moment: str


def read_stream(
    spark: SparkSession, path: str, schema: str, settings: StreamSettings
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    files.require_path(spark, path, "table")
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", settings.max_files_per_batch).parquet(
        path
    )


def run_stream(
    stream: KeyedStream,
    write_batch: Callable[[DataFrame, int], object],
    state_dir: str,
    settings: StreamSettings,
) -> None:
    """Deduplicate a stream by key and pass each batch to `write_batch`, which must be idempotent.

    No watermark is used because it would drop late rows. Instead, seen keys are stored under
    `state_dir`, partitioned by day, so duplicates are removed however late they arrive. Each
    micro-batch reads only the partitions for the days it contains.
    """
    spark = stream.rows.sparkSession
    keys = stream.keys
    day_expr = day_partition(stream.moment)
    seen_keys = StreamTable(spark, f"{state_dir}/seen", "day")

    def deduplicate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            deduped_df = stack.enter_context(cached(batch_df.distinct()))
            if batch_id:
                days = [
                    day
                    for (day,) in deduped_df.selectExpr(day_expr).distinct().collect()
                ]
                unseen_df = deduped_df.join(
                    seen_keys.read_parts(days, batch_id - 1), keys, "left_anti"
                )
                deduped_df = stack.enter_context(cached(unseen_df))
            write_batch(deduped_df, batch_id)
            seen_keys.add(deduped_df.selectExpr(*keys, f"{day_expr} AS day"), batch_id)

    seconds = settings.interval_seconds
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    writer = stream.rows.writeStream.foreachBatch(deduplicate_and_write).trigger(
        **trigger
    )
    query = writer.option("checkpointLocation", f"{state_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: KeyedStream,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    partition_expr: str,
    path: str,
    settings: StreamSettings,
) -> DataFrame:
    """Maintain and return running aggregates at `path`, partitioned by `partition_expr`.

    `aggregate_batch` computes a micro-batch's partial aggregates, and `merge` combines them by key.
    """
    table = StreamTable(stream.rows.sparkSession, path, partition_expr, merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(aggregate_batch(batch_df), batch_id)

    run_stream(stream, write_batch, f"{path}/state", settings)
    return table.read()


def append_stream(
    stream: KeyedStream,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    output_dir: str,
    settings: StreamSettings,
) -> list[DataFrame]:
    """Append each output to a day-partitioned table of the same name, and return the tables."""
    spark = stream.rows.sparkSession
    day_expr = day_partition(stream.moment)
    tables = {
        name: StreamTable(spark, f"{output_dir}/{name}", day_expr) for name in outputs
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, transform in outputs.items():
            tables[name].add(transform(batch_df), batch_id)

    run_stream(
        stream, write_batch, f"{output_dir}/{next(iter(outputs))}/state", settings
    )
    return [table.read() for table in tables.values()]
