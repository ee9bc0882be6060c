"""Helpers for processing text with NumPy inside Spark tasks, in size-bounded Arrow batches."""

import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20
# Small enough for a chunk's per-character arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session unless one is already configured.

    Each task needs several times its batch size in non-JVM memory. The setting must stay in place
    because it is read lazily, when the caller triggers an action on the result.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@dataclass(frozen=True)
class _CallOnUnpickle:
    """Wrapper that unpickles to the result of ``function(argument)``."""

    function: Callable
    argument: object

    def __reduce__(self) -> tuple:
        return self.function, (self.argument,)


def broadcast_compressed(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value, keeping it compressed on each executor's disk until a worker loads it."""
    pickled = _CallOnUnpickle(
        zlib.decompress, zlib.compress(pickle.dumps(value, protocol=5), level=1)
    )
    return spark.sparkContext.broadcast(_CallOnUnpickle(pickle.loads, pickled))


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that split a string or list array into chunks.

    Excluding its first element, each chunk holds at most ``chunk_size`` bytes or list items.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Return a column function that applies ``func`` to chunks of sanitised text in an Arrow UDF."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return lambda text: arrow_udf(process_batch, return_type)(sanitise_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix."""
    return (
        rows.flatten().to_numpy().astype(np.float64, copy=False).reshape(len(rows), -1)
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
