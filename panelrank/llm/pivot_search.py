"""Exact top-k inner product search, using pivot tables to prune candidates before scoring them.

Queries and rows both grow with the data, so neither is broadcast. Each side is hash-partitioned by id
into blocks, every (query block, row block) pair is searched in a task of bounded size, and only each
query's top ``k`` per pair reach the final ranking. A block is shuffled once per block of the other
side, so blocks are as large as the task's byte budget allows. The task splits its rows into small
pivot tables and uses each query's running top-k scores to prune candidates in subsequent tables.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType

from panelrank.llm.arrays import column, is_finite_vector, to_padded_matrix, get_lengths
from panelrank.operators.ordering import top_k

# Bounds are widened by this fraction of the squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_ROW_BYTES = 64
# Caps the task count; above the cap, each task processes several block pairs sequentially.
_TASKS_PER_CORE = 32

Matches = tuple[np.ndarray, np.ndarray]


class PivotTable:
    """A block of vectors with their distances to pivots (LAESA; Micó, Oncina and Vidal 1994).

    An extra coordinate gives all vectors the same norm, so the highest inner product corresponds to the
    smallest distance and the triangle inequality applies. Pivots are selected by farthest-first traversal.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.ids = ids
        self.vectors = vectors
        self.evaluated = 0
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._square = squared_norms.max()
        points = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        pivot_indices = []
        distances = []
        min_distances = np.full(len(points), np.inf)
        while len(pivot_indices) < pivots and min_distances.max() > 0:
            pivot_indices.append(min_distances.argmax())
            distances.append(np.linalg.norm(points - points[pivot_indices[-1]], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = points[pivot_indices]
        self._distances = np.array(distances)

    def ceilings(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score, derived from the tightest lower bound on its distance."""
        point = np.append(query, 0.0)
        pivot_distances = np.linalg.norm(self._pivots - point, axis=1)
        distance_lower_bounds = np.abs(self._distances - pivot_distances[:, None]).max(
            axis=0
        )
        squared_norm_sum = point @ point + self._square
        return (
            squared_norm_sum - distance_lower_bounds**2
        ) / 2 + _ROUNDING_TOLERANCE * squared_norm_sum

    def search(
        self,
        query: np.ndarray,
        k: int,
        without_id: int | None = None,
        known: Matches | None = None,
    ) -> Matches:
        """Return the top ``k`` ids and scores across this table and the ``known`` matches from other tables.

        Candidates are scored in descending order of their upper bounds, in batches that double in size,
        until the next bound falls below the k-th best score.
        """
        upper_bounds = self.ceilings(query)
        pending = np.argsort(-upper_bounds)
        if without_id is not None:
            pending = pending[self.ids[pending] != without_id]
        ids, scores = known or (self.ids[:0], np.zeros(0, self.vectors.dtype))
        batch_size = k
        while len(pending) and (len(ids) < k or upper_bounds[pending[0]] >= scores[-1]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_scores = self.vectors[batch] @ query
            self.evaluated += len(batch)
            eligible = batch_scores >= scores[-1] if len(ids) == k else slice(None)
            ids = np.append(ids, self.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    pivots: int = 32,
    block_rows: int = 4096,
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, the id and ``score``.

    Integer vectors produce exact long scores; other types produce doubles. Ties are broken by the smaller
    id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. A row is dropped if its id or vector is
    null, if a component is null or not finite, or if its squared norm overflows the score type. Other
    columns are ignored, and the result is empty if either input is empty.

    A task holds about ``task_bytes`` of vectors, and a pivot table holds up to ``block_rows`` vectors.
    Neither these settings nor the number of ``pivots`` affect the result.
    """
    if min(k, pivots, block_rows, task_bytes) < 1:
        raise ValueError("k, pivots, block_rows and task_bytes must be positive")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, rows)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, rows = (
        _filter_valid_vectors(df, id_column, vector_column, score_type)
        for df in (queries, rows)
    )
    query_blocks, row_blocks = (
        _estimate_block_count(df, task_bytes / 2) for df in (queries, rows)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": query_blocks,
        "row_block": max(row_blocks, math.ceil(cores / query_blocks)),
    }

    def group_by_block_pair(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {block_counts[block_column]})) AS {block_column}",
            f"explode(sequence(0, {block_counts[other_block_column] - 1})) AS {other_block_column}",
        )
        # Block pairs are compute-heavy for their size, so Spark must not coalesce partitions by size.
        shuffled = replicated.repartition(
            min(math.prod(block_counts.values()), _TASKS_PER_CORE * cores),
            *block_counts,
        )
        return (
            shuffled.groupBy(*block_counts, "id")
            .agg(F.min("vector").alias("vector"))
            .groupBy(*block_counts)
        )

    block_pairs = group_by_block_pair(queries, "query_block", "row_block").cogroup(
        group_by_block_pair(rows, "row_block", "query_block")
    )
    candidates = block_pairs.applyInArrow(
        lambda query_block, row_block: _search_block(
            query_block, row_block, k, pivots, block_rows, skip_own_id
        ),
        f"query_id bigint, id bigint, score {score_type}",
    )
    ranked = top_k(candidates, k, within=["query_id"], order="score DESC, id")
    return ranked.select(
        "query_id",
        col("rank_position").alias("rank"),
        col("id").alias(id_column),
        "score",
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, score_type: str
) -> DataFrame:
    vectors = df.select(
        column(df, id_column).cast("bigint").alias("id"),
        column(df, vector_column).cast(f"array<{score_type}>").alias("vector"),
    )
    limit = (
        np.iinfo(np.int64).max
        if score_type == "bigint"
        else np.finfo(np.float64).max / 4
    )
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return vectors.filter(
        col("id").isNotNull()
        & (squared_norm < float(limit))
        & is_finite_vector(col("vector"))
    )


def _estimate_block_count(df: DataFrame, block_bytes: float) -> int:
    total_bytes = df.agg(expr(f"sum(8L * size(vector) + {_ROW_BYTES})")).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def _search_block(
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    pivots: int,
    block_rows: int,
    skip_own_id: bool,
) -> pa.Table:
    score_type = rows.schema.field("vector").type.value_type
    schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": score_type})
    if not (queries.num_rows and rows.num_rows):
        return schema.empty_table()
    dimension = max(get_lengths(block["vector"]).max() for block in (queries, rows))
    query_ids = queries["id"].to_numpy()
    query_vectors = to_padded_matrix(queries["vector"], dimension)
    top_matches = [None] * len(query_ids)
    for start in range(0, rows.num_rows, block_rows):
        batch = rows.slice(start, block_rows)
        table = PivotTable(
            batch["id"].to_numpy(), to_padded_matrix(batch["vector"], dimension), pivots
        )
        top_matches = [
            table.search(query, k, query_id if skip_own_id else None, known)
            for query_id, query, known in zip(
                query_ids, query_vectors, top_matches, strict=True
            )
        ]
    ids, scores = zip(*top_matches, strict=True)
    return pa.table(
        [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ],
        schema,
    )
