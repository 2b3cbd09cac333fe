"""Tests for small-world graph search and embedding deduplication against a brute-force reference."""

import numpy as np
import pytest

from panelrank.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from panelrank.llm.small_world import DEGREE, NO_NODE, RangeSearch, SmallWorld
from panelrank.operators.bounded import create_small_dataframe
from tests.helpers import INF, NAN
from tests.llm.corpora import connected_components, rows_of, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def shard():
    vectors = unit(np.random.default_rng(4).normal(size=(1500, 48)))
    return vectors, SmallWorld.build(vectors).layers


def test_layers_shrink_and_have_valid_neighbours(shard):
    _, layers = shard
    assert [layer.shape for layer in layers] == [
        (1500, 2 * DEGREE),
        (93, DEGREE),
        (5, DEGREE),
    ]
    for layer in layers:
        for node, slots in enumerate(layer):
            neighbours = slots[slots != NO_NODE]
            assert len(set(neighbours) - {node}) == len(
                neighbours
            ) > 0 and neighbours.max() < len(layer)


def test_tuned_beam_finds_matches_near_threshold_without_full_scan(shard):
    vectors, layers = shard
    search = RangeSearch(vectors, layers, 0.93)
    queries = vectors_at_cosine(vectors, 0.931, np.random.default_rng(5))
    beam_width = tune_beam_width(search, queries, min_recall=0.98)
    assert beam_width <= 128
    assert search.links(queries, beam_width).diagonal().mean() > 0.96


def test_tuning_widens_beam_for_sparse_graph_and_uses_exact_scan_for_edgeless_graph(
    shard,
):
    vectors, layers = shard
    sparse_search = RangeSearch(vectors, [layer[:, :6] for layer in layers], 0.93)
    assert (
        tune_beam_width(sparse_search, vectors, min_recall=0.9) > 2 * INITIAL_BEAM_WIDTH
    )
    edgeless_search = RangeSearch(vectors, [np.full((1500, 1), NO_NODE)], 0.93)
    assert (
        edgeless_search.links(
            vectors, tune_beam_width(edgeless_search, vectors, min_recall=0.9)
        )
        .diagonal()
        .all()
    )


@pytest.mark.parametrize(
    "shard_rows", [250, 60], ids=["single shards", "banks of shards"]
)
def test_links_across_shards_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(6)
    base = unit(rng.normal(size=(300, 32)))
    dense_cluster = vectors_at_cosine(np.repeat(base[:1], 200, axis=0), 0.99, rng)
    duplicates = np.repeat(base[1:3], 30, axis=0)
    above_threshold = vectors_at_cosine(base[:100], 0.9301, rng)
    below_threshold = vectors_at_cosine(base[100:200], 0.9299, rng)
    vectors = np.vstack(
        [base, above_threshold, below_threshold, dense_cluster, duplicates]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    ids = rng.permutation(len(vectors))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    rows = zip(ids.tolist(), (3 * vectors).tolist(), labels.tolist(), strict=True)
    actual = rows_of(
        find_near_duplicate_vectors(
            create_small_dataframe(spark, rows, SCHEMA), shard_rows=shard_rows
        ),
        "vec_id",
    )

    link_counts = np.array([row["n_links"] for row in actual])
    expected = adjacency.sum(axis=1)[np.argsort(ids)]
    assert (link_counts <= expected).all()
    assert np.mean(link_counts[expected > 0] / expected[expected > 0]) >= 0.98
    component_ids = connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    assert all(
        component_ids[row["component_id"]] == component_ids[row["vec_id"]]
        for row in actual
    )
    assert (
        np.mean([row["component_id"] == component_ids[row["vec_id"]] for row in actual])
        >= 0.99
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_counts_each_pair_once_with_empty_shards_and_banks(spark):
    rows = [(n, [1.0, n / 1000], n % 5) for n in range(35)]
    result_df = find_near_duplicate_vectors(
        create_small_dataframe(spark, rows, SCHEMA), shard_rows=1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, 6, n % 5, n < 5) for n in range(35)
    ]


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    similar = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300], 0),
        (3, [1e-300, 0.0, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    invalid = [
        (None, 0),
        ([], 0),
        ([0.0, -0.0], 0),
        ([1.0, None], 0),
        ([1.0, NAN], 0),
        ([INF, 0.0], 0),
        ([1.0, 0.0], None),
    ]
    rows = [
        *similar,
        (4, [1.0, 0.0], 1),
        *((i, *row) for i, row in enumerate(invalid * 2, start=5)),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA))
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((i, 0, i, True) for i in range(4, 19)),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
