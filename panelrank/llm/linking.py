"""Cluster duplicates from similarity links without materialising all pairs in a cluster.

Similarity operators compare items in *tiles*: one bounded block of items against another, or against
itself. A tile emits one row per linked item, with its link count and the smallest id reachable within
the tile. Those rows are enough to count every link and to find the connected components.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from panelrank.llm.scratch import Store
from panelrank.runtime import checkpoint_frame

TILE_LINKS_SCHEMA = "id bigint, links bigint, reaches bigint"
TILE_LINKS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("id", "links", "reaches"), pa.int64())
)
_BATCH_ROWS = 128


class TileItems(NamedTuple):
    """One side of a tile: distinct item ids and the number of rows each represents."""

    ids: np.ndarray
    copies: np.ndarray


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each index pair in place. ``roots`` maps each index to its set's minimum."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def summarise_tile_links(
    adjacency: np.ndarray, left: TileItems, right: TileItems | None = None
) -> pa.RecordBatch:
    """Summarise a tile's adjacency matrix as ``TILE_LINKS_SCHEMA`` rows.

    If ``right`` is omitted, the tile compares ``left`` with itself and the matrix must be symmetric
    with a zero diagonal.
    """
    ids = left.ids if right is None else np.concatenate([left.ids, right.ids])
    column_offset = 0 if right is None else len(left.ids)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(adjacency), _BATCH_ROWS):
        rows, columns = np.nonzero(adjacency[start : start + _BATCH_ROWS])
        rows += start
        np.add.at(link_counts, rows, (right or left).copies[columns])
        if right is not None:
            np.add.at(link_counts, column_offset + columns, left.copies[rows])
        union_sets(roots, rows, column_offset + columns)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.record_batch(
        {"id": ids, "links": link_counts, "reaches": min_ids[roots]}
    ).filter(link_counts > 0)


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``id`` in a two-column undirected edge list to ``component_id``, its component's smallest id.

    The smallest id itself gets no row. Each iteration redirects a node's edge to its minimum neighbour
    to that neighbour's own minimum, and moves every other edge to the minimum neighbours of its endpoints
    (Liu and Tarjan 2019). The edge count never grows, and the graph converges to stars in O(log^2 n)
    iterations.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("id"),
        least(*endpoint_columns).alias("parent"),
    )
    edges = store(
        edges.filter("id != parent").distinct().withColumn("moved", lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = edges.filter("id != parent")
        min_neighbours = store(edges.groupBy("id").agg(F.min("parent").alias("lowest")))
        edges = store(
            edges.join(min_neighbours, "id")
            .join(min_neighbours.toDF("parent", "above"), "parent", "left")
            .selectExpr(
                "if(parent = lowest, id, lowest) AS one",
                "coalesce(above, parent) AS other",
                "parent != lowest OR above IS NOT NULL AS moved",
            )
            .groupBy(
                greatest("one", "other").alias("id"),
                least("one", "other").alias("parent"),
            )
            .agg(F.max("moved").alias("moved"))
        )
    return edges.selectExpr("id", "parent AS component_id")


def cluster_duplicates(
    df: DataFrame,
    find_links: Callable[[DataFrame], DataFrame],
    store: Store,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return a checkpointed DataFrame with each row's ``id``, ``keep`` columns, ``n_links`` and ``component_id``.

    ``df`` must have a unique ``id`` and a ``fingerprint``. Rows with equal fingerprints are linked as
    exact duplicates; rows with a null fingerprint are never linked. ``find_links`` receives one row per
    fingerprint, with its row count in ``copies``, and returns ``TILE_LINKS_SCHEMA`` rows.
    """
    df = store(df)
    fingerprinted = df.filter("fingerprint IS NOT NULL")
    copy_counts = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    tile_links = store(
        find_links(
            store(
                fingerprinted.drop("fingerprint").join(
                    copy_counts.drop("fingerprint"), "id"
                )
            )
        )
    )
    clusters = store(
        copy_counts.join(
            tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            connected_components(tile_links.select("id", "reaches"), store),
            "id",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    clustered = fingerprinted.join(clusters, "fingerprint").select(
        "id", *keep, "n_links", "component_id"
    )
    singletons = df.filter("fingerprint IS NULL").selectExpr(
        "id", *keep, "0L AS n_links", "id AS component_id"
    )
    return checkpoint_frame(clustered.unionByName(singletons))
