"""Find near-duplicate vectors within each label by searching sharded small-world graphs.

Exact duplicates are collapsed first. Each label's distinct vectors are hash-partitioned into shards of
bounded size, so a skewed label just gets more shards. Each shard's graph is built once, and every pair of
shards in a label is searched in both directions. Shards are grouped (the ``bank`` column) and each pair
of groups is one task, or tile, so a shard is shuffled once per group rather than once per shard.
"""

from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from panelrank.llm.arrays import (
    column,
    is_finite_vector,
    sizes_to_offsets,
    to_padded_matrix,
    get_lengths,
)
from panelrank.llm.linking import (
    TILE_LINKS_SCHEMA,
    TILE_LINKS_ARROW_SCHEMA,
    TileItems,
    cluster_duplicates,
    summarise_tile_links,
)
from panelrank.llm.scratch import Store, scratch_tables
from panelrank.llm.small_world import RangeSearch, SmallWorld

INITIAL_BEAM_WIDTH = 16
RECALL_SAMPLE_SIZE = 128
MAX_SHARDS_PER_GROUP = 8


class _Shard(NamedTuple):
    items: TileItems
    search: RangeSearch


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    min_recall: float = 0.98,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return one row per id with ``n_links``, ``component_id`` and ``kept``, which flags each component's representative.

    Vectors with the same label are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives, and each search widens its beam until recall, measured against brute force,
    reaches ``min_recall``. If ``label_column`` is None, all vectors are compared. ``component_id`` is the
    smallest id in the connected component.

    A vector has no links if it or its label is null, if it is all zeros, or if any element is null or
    non-finite. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the maximum
    (label, vector) pair, and rows with a null id are dropped. Other columns are ignored.
    Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < min_recall <= 1 and shard_rows > 0):
        raise ValueError(
            "threshold and min_recall must lie in (0, 1], and shard_rows must be positive"
        )
    label = column(vectors, label_column) if label_column else lit(0)
    deduplicated_rows = (
        vectors.groupBy(column(vectors, id_column).cast("bigint").alias("id"))
        .agg(
            F.max(
                struct(
                    label.alias("label"), column(vectors, vector_column).alias("vector")
                )
            ).alias("row")
        )
        .filter("id IS NOT NULL")
        .select("id", "row.*")
    )
    is_comparable = is_finite_vector(col("vector")) & expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
    )
    fingerprint = expr("array(xxhash64(0, label, vector), xxhash64(1, label, vector))")
    with scratch_tables(vectors.sparkSession) as store:
        clusters = cluster_duplicates(
            deduplicated_rows.withColumn(
                "fingerprint", when(is_comparable, fingerprint)
            ),
            lambda distinct_vectors: _find_links(
                distinct_vectors, threshold, min_recall, shard_rows, store
            ),
            store,
        )
    return clusters.select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        expr("id = component_id AS kept"),
    )


def tune_beam_width(search: RangeSearch, queries: np.ndarray, min_recall: float) -> int:
    """Double the beam width from ``INITIAL_BEAM_WIDTH`` until recall reaches ``min_recall`` on two evaluation sets.

    The first set is a sample of the queries. Since these may have no true neighbours, the second uses
    synthetic queries just within range of sampled nodes, which are the hardest neighbours to find. Recall
    is averaged per query, so that a large cluster cannot hide missed pairs.
    """
    rng = np.random.default_rng(0)
    sampled_queries, sampled_nodes = (
        rows[rng.permutation(len(rows))[:RECALL_SAMPLE_SIZE]]
        for rows in (queries, search.vectors)
    )
    orthogonal = rng.standard_normal(sampled_nodes.shape)
    orthogonal = _l2_normalise(
        orthogonal
        - sampled_nodes * np.sum(orthogonal * sampled_nodes, axis=1, keepdims=True)
    )
    angle = 0.999 * np.arccos(search.threshold)
    beam_width = INITIAL_BEAM_WIDTH
    for eval_queries in (
        sampled_queries,
        _l2_normalise(np.cos(angle) * sampled_nodes + np.sin(angle) * orthogonal),
    ):
        ground_truth = eval_queries @ search.vectors.T >= search.threshold
        eval_queries = eval_queries[ground_truth.any(axis=1)]
        neighbour_counts = ground_truth.sum(axis=1)[ground_truth.any(axis=1)]
        while len(eval_queries) and beam_width < len(search.vectors):
            if (
                np.mean(
                    search.links(eval_queries, beam_width).sum(axis=1)
                    / neighbour_counts
                )
                >= min_recall
            ):
                break
            beam_width *= 2
    return beam_width


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    min_recall: float,
    shard_rows: int,
    store: Store,
) -> DataFrame:
    label_counts = distinct_vectors.groupBy("label").count().filter("count > 1")
    shard_counts = store(
        label_counts.selectExpr("label", f"int(ceil(count / {shard_rows})) AS shards")
    )
    sharded_vectors = distinct_vectors.join(shard_counts, "label").selectExpr(
        "*", "int(pmod(xxhash64(id), shards)) AS shard", "xxhash64(1, id) AS draw"
    )
    graphs = sharded_vectors.groupBy("label", "shard").applyInArrow(
        _add_neighbours,
        f"{sharded_vectors.schema.toNullable().toDDL()}, neighbours array<array<int>>",
    )
    # A group size of sqrt(shards) gives each label about one task for every two shards.
    shards_per_group = f"least(floor(sqrt(shards)), {MAX_SHARDS_PER_GROUP})"
    tiles = graphs.selectExpr(
        "*",
        f"shard DIV {shards_per_group} AS bank",
        f"explode(sequence(0, (shards - 1) DIV {shards_per_group})) AS partner",
    ).selectExpr(
        "* EXCEPT (partner, shards)",
        "least(bank, partner) AS low",
        "greatest(bank, partner) AS high",
    )
    return tiles.groupBy("label", "low", "high").applyInArrow(
        lambda tile: _search_tile(tile, threshold, min_recall), TILE_LINKS_SCHEMA
    )


def _add_neighbours(shard: pa.Table) -> pa.Table:
    """Build the shard's graph and add each node's per-layer adjacency lists as ``neighbours``."""
    shard = _sort_nodes(shard)
    layers = SmallWorld.build(_l2_normalise(to_padded_matrix(shard["vector"]))).layers
    neighbours = [
        [layer[node] for layer in layers if node < len(layer)]
        for node in range(shard.num_rows)
    ]
    return shard.append_column(
        "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
    )


def _search_tile(tile: pa.Table, threshold: float, min_recall: float) -> pa.Table:
    """Search all shard pairs within one shard group or across two, loading at most two shards at a time."""
    dimension = get_lengths(tile["vector"]).max()
    low_group = tile["low"][0]
    high_group = tile["high"][0]
    low_shards, high_shards = (
        tile["shard"].filter(pc.equal(tile["bank"], group)).unique().to_pylist()
        for group in (low_group, high_group)
    )
    link_batches = []
    for pair in (
        combinations_with_replacement(low_shards, 2)
        if low_group == high_group
        else product(low_shards, high_shards)
    ):
        shards = (
            _load_shard(tile.filter(pc.field("shard") == shard), dimension, threshold)
            for shard in set(pair)
        )
        link_batches.append(_search_shards(*shards, min_recall=min_recall))
    return pa.Table.from_batches(link_batches, TILE_LINKS_ARROW_SCHEMA)


def _search_shards(
    left: _Shard, right: _Shard | None = None, *, min_recall: float
) -> pa.RecordBatch:
    def find_matches(query_shard: _Shard, index_shard: _Shard) -> np.ndarray:
        queries = query_shard.search.vectors
        return index_shard.search.links(
            queries, tune_beam_width(index_shard.search, queries, min_recall)
        )

    adjacency = find_matches(left, right or left)
    if right:
        adjacency |= find_matches(right, left).T
        return summarise_tile_links(adjacency, left.items, right.items)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return summarise_tile_links(adjacency, left.items)


def _load_shard(rows: pa.Table, dimension: int, threshold: float) -> _Shard:
    rows = _sort_nodes(rows)
    layer_counts = get_lengths(rows["neighbours"])
    adjacency_lists = to_padded_matrix(pc.list_flatten(rows["neighbours"]))
    offsets = sizes_to_offsets(layer_counts)[:-1]
    layers = [
        adjacency_lists[offsets[layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]
    search = RangeSearch(
        _l2_normalise(to_padded_matrix(rows["vector"], dimension)), layers, threshold
    )
    return _Shard(TileItems(rows["id"].to_numpy(), rows["copies"].to_numpy()), search)


def _sort_nodes(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("draw", "ascending"), ("id", "ascending")])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length. Max-abs scaling first avoids overflow and underflow when squaring."""
    epsilon = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=epsilon)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), epsilon)
