"""Arrow batch helpers for the few steps that cannot be written as Spark expressions."""

from collections.abc import Callable, Iterable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

MAX_COLLECTED_PARTIALS = 32


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted partition into blocks of about ``block_rows`` rows without splitting any group.

    ``find_group_starts`` returns the start index of each group in a block. A task buffers one
    block and one incomplete group at a time, so groups must be bounded in size.
    """
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= block_rows:
            block = pa.concat_batches(pending)
            last_group_start = int(find_group_starts(block)[-1])
            if last_group_start:
                yield block.slice(0, last_group_start)
            pending = [block.slice(last_group_start)]
            pending_rows = block.num_rows - last_group_start
    if pending_rows:
        yield pa.concat_batches(pending)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct key, in ascending key order."""
    sort_order = np.argsort(keys, kind="stable")
    return np.split(sort_order, np.flatnonzero(np.diff(keys[sort_order])) + 1)


def sum_arrays(arrays: RDD, num_partitions: int) -> np.ndarray:
    """Sum arrays of the same shape. With many partitions, partial sums are merged on the executors first."""
    return (
        arrays.sum()
        if num_partitions <= MAX_COLLECTED_PARTIALS
        else arrays.treeReduce(add)
    )


def sum_vectors(
    df: DataFrame,
    summarise: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Return the element-wise sum of the vectors of length ``size`` that ``summarise`` yields for each partition."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarise(batches), np.zeros(size))
        yield pa.record_batch([as_vectors(total.reshape(1, size))], ["cells"])

    partials_df = df.mapInArrow(sum_partition, "cells array<double>")
    element_sums = (
        partials_df.selectExpr("posexplode(cells)")
        .filter("col != 0")
        .groupBy("pos")
        .sum("col")
        .toArrow()
    )
    total = np.zeros(size)
    total[element_sums[0].to_numpy()] = element_sums[1].to_numpy()
    return total
