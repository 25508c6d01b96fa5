"""Convert between Arrow batches and NumPy matrices, and sum arrays across a DataFrame's batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.sources.scratch import materialize

# Maximum number of partial sums combined by any one task or by the driver.
FAN_IN = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def _sum_serialised_totals(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total) for total in batch["total"].to_pylist())


def _partition_sums(rows: DataFrame, measure: Callable) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            measure(batch).astype(np.float64) for batch in batches if batch.num_rows
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    return rows.mapInArrow(sum_partition, "total binary")


def sum_batches(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum `measure` into a flat array by tree reduction over a materialised, non-empty DataFrame."""
    partials = _partition_sums(rows, measure)
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials = _partition_sums(
            partials.repartition(num_partitions), _sum_serialised_totals
        )
    return _sum_serialised_totals(partials.toArrow())


def pack_batches(rows: DataFrame) -> DataFrame:
    """Materialise each Arrow batch as one binary value to avoid row conversion on every pass."""

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch)
                yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})

    return materialize(rows.mapInArrow(serialise, "batch binary"))


def unpack_batches(packed: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deserialise the Arrow batches stored in rows produced by `pack_batches`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in packed["batch"]:
        yield from pa.ipc.open_stream(payload.as_py(), options=options)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds margins to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def log_loss(margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the per-example log loss (natural log) without overflowing on large margins."""
    return np.logaddexp(0, np.where(labels == 1, -margin, margin))
