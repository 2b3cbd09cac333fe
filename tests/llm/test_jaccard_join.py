"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from panelrank.llm import jaccard_join
from panelrank.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from panelrank.llm.shingles import required_prefix_matches
from tests.helpers import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    keeps_clashing_columns,
    random_words,
    rows_of,
    with_clashing_columns,
)


def brute_force_jaccard(texts, threshold, width):
    def build_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = list(map(build_shingles, texts))
    pairs = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]
    component_ids = connected_components(range(len(texts)), pairs)
    link_counts = Counter(itertools.chain(*pairs))
    return [
        (i, len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(texts))
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
    return words


def mixed_corpus():
    """Build a corpus of near and exact duplicates, cumulative edits, growing prefixes and texts sharing passages."""
    rng, base_words, revision = (
        random.Random(9),
        random_words(1, 120),
        random_words(2, 100),
    )
    passages = [random_words(10 + n, 12 * n + 6) for n in range(6)]
    word_lists = [
        *(
            apply_random_edits(base_words, rng.choice([0, 1, 1, 2, 3, 5]), rng)
            for _ in range(130)
        ),
        *((revision := apply_random_edits(revision, 1, rng)) for _ in range(15)),
        *(random_words(3, size) for size in range(1, 45)),
        *(sum(rng.sample(passages, rng.randint(1, 3)), []) for _ in range(90)),
        *(random_words(100 + n, 50) for n in range(20)),
        *(
            apply_random_edits(random_words(4, 12_000), n_edits, rng)
            for n_edits in (0, 200, 400)
        ),
    ]
    short_texts = [
        "ONE\ttwo\x0bTHREE ",
        "one two three",
        "É",
        "é",
        "la " * 9,
        "la " * 5,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2, *short_texts]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "options"),
    [
        ("0.8", 5, {"cell_documents": 16, "block_bytes": 20_000}),
        ("0.8", 5, {"cell_documents": 16, "count_links": False}),
        ("0.5", 2, {}),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, threshold, width, options):
    texts = mixed_corpus()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = cluster_by_jaccard(
            documents(spark, texts), float(threshold), width, **options
        )
    expected = brute_force_jaccard(texts, Fraction(threshold), width)
    assert sorted(map(tuple, result_df.collect())) == [
        row[: len(result_df.columns)] for row in expected
    ]


def test_dense_near_duplicate_cluster_needs_no_tiles(spark, monkeypatch):
    def record_tile_count(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    tile_counts = []
    original_tiles = jaccard_join._tiles
    words = random_words(5, 400)
    monkeypatch.setattr(jaccard_join, "_tiles", record_tile_count)
    texts = [" ".join([*words[:n], "edit", *words[n + 1 :]]) for n in range(400)]
    actual = (
        cluster_by_jaccard(documents(spark, texts), cell_documents=4)
        .select("component_id", "n_links")
        .collect()
    )
    assert list(map(tuple, actual)) == [(0, 399)] * 400
    assert tile_counts == [0]


def test_prefix_is_extended_while_cheaper_than_verification():
    uniform = np.full(1000, 50.0)
    skewed = np.append(np.full(205, 2.0), np.full(795, 10_000.0))
    assert required_prefix_matches(uniform, size=1000, least_overlap=800) > 20
    assert required_prefix_matches(skewed, size=1000, least_overlap=800) == 5
    assert required_prefix_matches(uniform[:10], size=10, least_overlap=8) == 1


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    original, other = (" ".join(random_words(seed, 80)) for seed in (6, 7))
    rows = [
        (5, original),
        *[(3, f"{original} more")] * 2,
        (8, other),
        (8, None),
        (1, None),
        (2, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (None, original), (None, original)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = rows_of(deduplicated_df)
    expected = [
        (1, None),
        (2, None),
        (3, f"{original} more"),
        (8, other),
        (None, original),
        (None, original),
    ]
    assert [(row["doc_id"], row["text"]) for row in actual] == expected
    assert deduplicated_df.columns == docs_df.columns and keeps_clashing_columns(actual)
