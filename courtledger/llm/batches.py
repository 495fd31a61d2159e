"""Run NumPy code on a Spark column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

from courtledger.shipping import ship_package

# Measured in bytes for strings and elements for lists. Bounds worker memory regardless of Spark's Arrow batch size.
SLICE_SIZE = 1 << 22

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size unless one is already configured.

    With Spark's default size, several off-heap copies of a large batch are held in both the JVM and the worker.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_SIZE // 2)


def text_of(column: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: DataType | str
) -> Column:
    """Apply a length-preserving Arrow array function to slices of a column of non-null strings or lists."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        pa.default_memory_pool().release_unused()

    prepare_workers(SparkSession.active())
    return arrow_udf(process_batches, return_type)(column)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield row-aligned slices of at most ``size`` bytes or list elements. An oversized row gets its own slice."""
    offsets, start = _get_offsets(values), 0
    while start < len(values):
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield values.slice(start, end - start)
        start = end


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a single array of UTF-8 bytes and its row offsets."""
    offsets = _get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and row offsets. Inverse of ``flatten_text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array, null: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null numeric lists into a single array and its row offsets, filling null elements with ``null``."""
    offsets = _get_offsets(lists)
    return lists.flatten().fill_null(null).to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Convert sorted row indices to offsets for ``num_rows`` rows. Inverse of ``offsets_to_row_indices``."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1))


def _get_offsets(values: pa.Array) -> np.ndarray:
    dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)
