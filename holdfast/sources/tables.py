"""Parquet table I/O and size-checked transfer of small results between Spark and Python."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import MissingInput, SizeLimitExceeded
from holdfast.sources import files

SMALL_BYTES_PER_CORE = 8 * 2**20


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table `name` under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, needs: Iterable[str] = ()) -> DataFrame:
    """Read a Parquet file or directory, checking that it exists and has the columns in `needs`."""
    files.require_path(spark, path, "table")
    df = spark.read.parquet(path)
    missing_cols = [name for name in needs if name not in df.columns]
    if missing_cols:
        raise MissingInput(
            f"the table at {path} has no column {', '.join(missing_cols)}"
        )
    return df


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table read from `path` across all cores before expensive per-row work.

    The shuffle is skipped if the table is large enough for its scan to use every core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = files.size(df.sparkSession, path) < parallelism * SMALL_BYTES_PER_CORE
    return df.repartition(parallelism) if is_small else df


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from `base_dir`."""
    return read_table(spark, table_path(base_dir, name))


def load_repartitioned(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name`, repartitioning it across all cores if it is small."""
    return spread(load(spark, base_dir, name), table_path(base_dir, name))


def load_all(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables from `base_dir`, keyed by name."""
    return {name: load(spark, base_dir, name) for name in names}


def save(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite table `name` under `base_dir` and return the stored rows."""
    path = table_path(base_dir, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_with_metrics(
    df: DataFrame, base_dir: str, name: str, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Save a table and observe named aggregates during the write, avoiding a second scan."""
    observation = Observation()
    return (
        save(df.observe(observation, *map(expr, metric_exprs)), base_dir, name),
        observation.get,
    )


def overwrite_partitions(
    df: DataFrame, base_dir: str, name: str, partition_col: str
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the full table."""
    path = table_path(base_dir, name)
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, records: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small local DataFrame that needs no tasks to read. Extra record keys are ignored."""
    arrow_table = pa.Table.from_pylist(list(records), arrow_schema(schema))
    return spark.createDataFrame(arrow_table, StructType.fromDDL(schema))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect all rows to the driver, raising `SizeLimitExceeded` if there are over `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise SizeLimitExceeded(f"there are more than {max_rows:,} {description}")
    return arrow_table.to_pylist()


def collect_single_row(df: DataFrame) -> dict | None:
    """Collect a result with at most one row, such as a global aggregate. Return None if empty."""
    rows = df.collect()
    return rows[0].asDict(recursive=True) if rows else None


def fingerprint(spark: SparkSession, paths: list[str], settings: object) -> str:
    """Return a hash that changes when a file under `paths` or anything in `settings` changes.

    Files are hashed by path, size and modification time, so their contents are never read.
    """
    for path in paths:
        files.require_path(spark, path, "input")
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    checksum = collect_single_row(
        listing_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime)) AS all"
        )
    )
    payload = json.dumps([checksum, settings], sort_keys=True, default=repr)
    return hashlib.sha256(payload.encode()).hexdigest()[:20]
