"""Helpers for viewing Arrow columns as NumPy arrays and running kernels over them in bounded-size blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, forall, lit, make_valid_utf8

from panelrank.functions.scalars import quoted

BLOCK_BYTES = 1 << 20


def column(df: DataFrame, name: str) -> Column:
    """Return a column bound to ``df``, so it stays unambiguous if a join adds a column with the same name."""
    return df[quoted(name)]


def clean_text_column(df: DataFrame, name: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(column(df, name), lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all of its components are non-null and finite."""
    all_finite = forall(
        vector, lambda component: coalesce(F.abs(component) < float("inf"), lit(False))
    )
    return coalesce(all_finite, lit(False))


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_func = (
        pc.list_value_length if hasattr(values.type, "value_type") else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all strings, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Build a matrix with one row per list, zero-padded to ``width`` (by default, the longest list's length)."""
    sizes = get_lengths(lists)
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=0) if width is None else width), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def iter_block_slices(
    sizes: np.ndarray, max_block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most ``max_block_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_block_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def block_udf(
    kernel_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    max_block_size: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that builds its kernel once per task and applies it to blocks of rows.

    A block holds up to ``max_block_size`` bytes or list elements of the first argument.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_block_slices(get_lengths(columns[0]), max_block_size):
                yield kernel(*(values[block] for values in columns))
        # Workers are reused across tasks, so release the memory that Arrow's pool would retain while idle.
        del kernel
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


class WorkerLocal:
    """Broadcast plain data once and lazily build an object from it once per Python worker.

    The object lives as long as the worker's tasks use the broadcast, so it can hold a cache.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data: object):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"data": data})

    def __call__(self):
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]
