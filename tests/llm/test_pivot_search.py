"""Tests for exact top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelrank.llm.pivot_search import PivotTable, top_inner_products
from panelrank.operators.bounded import create_small_dataframe
from tests.helpers import INF, NAN
from tests.llm.corpora import DETERMINISTIC_SETTINGS, with_clashing_columns


def best(query, rows, k, without=None):
    scored = [
        (-sum(a * b for a, b in zip(query, vector, strict=False)), i)
        for i, vector in rows
        if i != without
    ]
    return [(i, -negated_score) for negated_score, i in sorted(scored)[:k]]


@DETERMINISTIC_SETTINGS
@given(
    arrays(
        np.int64, (30, 3), elements=st.integers(-3, 3) | st.integers(-(10**9), 10**9)
    ),
    st.integers(1, 35),
)
def test_pruning_preserves_top_k_including_ties(vectors, k):
    ids, scores = PivotTable(np.arange(30), vectors, pivots=6).search(
        vectors[0], k, without_id=0
    )
    assert list(zip(ids, scores, strict=True)) == best(
        vectors[0].tolist(), enumerate(vectors.tolist()), k, without=0
    )


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(20, 16)), 100, axis=0) + rng.normal(
        scale=0.02, size=(2000, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = PivotTable(np.arange(2000), vectors, pivots=32)
    for query in vectors[::100]:
        assert list(table.search(query, 10)[0]) == list(
            np.argsort(-(vectors @ query))[:10]
        )
    assert table.evaluated < 0.1 * 20 * 2000


def test_known_matches_prune_distant_table_without_scoring():
    rng = np.random.default_rng(8)
    near, far = (
        np.eye(8)[axis] + rng.normal(scale=0.01, size=(200, 8)) for axis in (0, 1)
    )
    known_matches = PivotTable(np.arange(200), near, pivots=8).search(near[0], 10)
    distant_table = PivotTable(np.arange(200, 400), far, pivots=8)
    assert list(distant_table.search(near[0], 10, known=known_matches)[0]) == list(
        np.argsort(-(near @ near[0]))[:10]
    )
    assert distant_table.evaluated == 0


@pytest.mark.parametrize(
    "sizes", [{"block_rows": 16, "task_bytes": 3000}, {"block_rows": 3}]
)
def test_blockwise_search_matches_brute_force(spark, sizes):
    vectors = np.random.default_rng(3).integers(-4, 5, (90, 5))
    vectors[:30] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-20))
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<int>")
    result_df = top_inner_products(df.filter("vec_id % 3 = 0"), df, k=4, **sizes)
    expected = [
        (i, rank, *match)
        for i, query in rows
        if i % 3 == 0
        for rank, match in enumerate(best(query, rows, 4, i), 1)
    ]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_invalid_duplicate_and_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (2, [4.0, 4.0]),
        (3, []),
        (4, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [NAN, 1.0]),
        (8, [INF, 1.0]),
        (9, [1e200]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        create_small_dataframe(
            spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
        )
    )
    result_df = top_inner_products(
        df.filter("vec_id NOT BETWEEN 2 AND 4"), df, skip_own_id=False
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, 5.0),
        (1, 2, 2, 3.0),
        (1, 3, 4, 3.0),
        (1, 4, 3, 0.0),
    ]
    assert (
        top_inner_products(df, df.limit(0)).count()
        == top_inner_products(df.limit(0), df).count()
        == 0
    )
    with pytest.raises(ValueError, match="positive"):
        top_inner_products(df, df, k=0)
