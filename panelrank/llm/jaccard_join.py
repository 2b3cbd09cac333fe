"""An exact Jaccard self-join on word shingles, by adaptive prefix filtering.

``shingles`` gives every document a prefix and the number of matches that a partner must have in it.
Joining prefixes document by document would list all pairs of a group of near copies. Documents
therefore gather in *families*, around the leader of their most crowded prefix shingle, and only
families are joined. Each is cut into cells of bounded size. A pair of cells is one tile, which counts
prefix matches, verifies the candidates and reports a row per linked document.

In a crowded family, the members that are close to the leader form its *core*. They are known to
belong together, so no tile compares them, and a hot group of near copies costs linear work.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from panelrank.llm.arrays import (
    column,
    sizes_to_offsets,
    get_lengths,
    clean_text_column,
)
from panelrank.llm.linking import (
    TILE_LINKS_SCHEMA,
    TileItems,
    cluster_duplicates,
    summarise_tile_links,
)
from panelrank.llm.scratch import Store, scratch_tables
from panelrank.llm.shingles import build_ordered_sets
from panelrank.runtime import checkpoint_frame

# A document takes one place in a cell, or one for every so many shingles.
_SHINGLES_PER_SLOT = 512
_SHINGLE_BATCH_SIZE = 4096
_EXPLODE_PREFIX_EXPR = "explode(slice(shingles, 1, prefix)) AS shingle"


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    cell_documents: int = 512,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per document with ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Two documents link if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``threshold``, compared as exact fractions. ``component_id`` is the smallest id reachable by links.
    Without ``count_links`` the components are the same, but crowded groups take less work.

    Texts of any length are read whole. One with fewer than ``width`` words is a single shingle, and a
    null or wordless one has none and links with nothing. Rows that repeat an id are one document,
    with the greatest of their texts, and rows without an id are left out. Other columns are ignored,
    and an empty table gives no rows. The last two parameters size tasks and never change the result.
    """
    if not 0 < threshold <= 1 or min(width, cell_documents, block_bytes) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and the other numbers must be positive"
        )
    least = Fraction(threshold).limit_denominator(10**6)
    # Jaccard distance is a metric: members within half the allowed distance of the leader all link.
    core_least = (1 + least) / 2 if count_links else least
    texts = docs.select(
        column(docs, id_column).cast("bigint").alias("id"),
        clean_text_column(docs, text_column).alias("text"),
    )

    with scratch_tables(docs.sparkSession) as store:
        classes = cluster_duplicates(
            build_ordered_sets(
                texts.filter("id IS NOT NULL"), width, least, block_bytes
            ),
            lambda sets: _find_links(
                _assign_candidate_groups(sets, core_least, cell_documents, store),
                least,
                cell_documents,
                store,
            ),
            store,
            keep=["size"],
        )
    counted = ["n_links"] if count_links else []
    return classes.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        *counted,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id of their ``jaccard_classes``.

    Of rows that repeat an id, one with the greatest text stays. Rows without an id all stay.
    """
    classes = cluster_by_jaccard(
        docs,
        threshold,
        width,
        id_column=id_column,
        text_column=text_column,
        count_links=False,
    )
    dropped = classes.toDF("id", "size", "component_id").filter("id != component_id")
    rows = docs.select(
        column(docs, id_column).alias("id"), struct("*").alias("row")
    ).filter("id IS NOT NULL")
    place = row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text_column].desc())
    )
    kept = (
        rows.withColumn("place", place)
        .filter("place = 1")
        .join(dropped, "id", "left_anti")
    )
    return kept.select("row.*").union(docs.filter(column(docs, id_column).isNull()))


def _assign_candidate_groups(
    sets: DataFrame, core_least: Fraction, cell_documents: int, store: Store
) -> DataFrame:
    """The sets that share a prefix shingle with any other, each with its ``family``: (leader, core)."""
    sets = sets.withColumn(
        "places", expr(f"greatest(1, size(shingles) / {_SHINGLES_PER_SLOT})")
    )
    postings = sets.selectExpr("id", "oddness", "places", _EXPLODE_PREFIX_EXPR)
    lists = postings.groupBy("shingle").agg(
        count("*").alias("holders"), min_by("id", "oddness").alias("leader")
    )
    followers = store(
        postings.join(store(lists.filter("holders > 1")), "shingle")
        .groupBy("id", "places")
        .agg(max_by("leader", "holders").alias("leader"))
    )
    crowded = (
        followers.groupBy("leader")
        .agg(F.sum("places").alias("places"))
        .filter(f"places > {cell_documents}")
    )
    leaders = sets.selectExpr(
        "id AS leader", "size AS leader_size", "shingles AS leader_shingles"
    )
    overlap = size(array_intersect("shingles", "leader_shingles")).cast("bigint")
    core = col("leader_size").isNotNull() & _meets_jaccard_threshold(
        overlap, col("size") + col("leader_size"), core_least
    )
    return store(
        sets.join(followers.drop("places"), "id")
        .join(store(leaders.join(crowded, "leader", "left_semi")), "leader", "left")
        .withColumn("family", struct("leader", core.alias("core")))
        .drop("oddness", "leader", "leader_size", "leader_shingles")
    )


def _find_links(
    members: DataFrame, least: Fraction, cell_documents: int, store: Store
) -> DataFrame:
    families = store(
        members.groupBy("family")
        .agg(F.sum("places").alias("volume"), F.sum("copies").alias("documents"))
        .withColumn("cells", ceil(col("volume") / cell_documents).cast("int"))
    )
    placed = members.join(families, "family")
    sets = collect_list(
        struct("id", "copies", "size", "shingles", "prefix", "matches")
    ).alias("sets")
    # Rows this large are read one at a time from a checkpoint, but by the thousand from a table.
    cells = checkpoint_frame(
        placed.groupBy("family", expr("int(pmod(xxhash64(id), cells)) AS cell")).agg(
            sets
        )
    )
    tiles = (
        _tiles(members, families)
        .join(cells, ["family", "cell"])
        .join(cells.toDF("other", "other_cell", "other_sets"), ["other", "other_cell"])
        .selectExpr(
            "sets",
            "if(family = other AND cell = other_cell, NULL, other_sets) AS other_sets",
        )
    )
    cores = placed.filter("family.core").selectExpr(
        "id", "documents - copies AS links", "family.leader AS reaches"
    )
    return tiles.mapInArrow(
        lambda batches: _compare_tiles(batches, least), TILE_LINKS_SCHEMA
    ).unionByName(store(cores))


def _tiles(members: DataFrame, families: DataFrame) -> DataFrame:
    """The pairs of cells to compare: within a family that is no core, and across families with enough matches.

    The smaller family comes first, because only the first cell of a tile travels through a shuffle.
    """
    held = (
        members.selectExpr("family", "matches", _EXPLODE_PREFIX_EXPR)
        .groupBy("shingle", "family")
        .agg(F.min("matches").alias("matches"))
    )
    neighbours = (
        held.join(held.toDF("shingle", "other", "other_matches"), "shingle")
        .filter("family != other")
        .groupBy("family", "other")
        .agg(expr("count(*) >= min(least(matches, other_matches)) AS enough"))
        .filter("enough")
        .drop("enough")
    )
    return (
        neighbours.union(families.filter("NOT family.core").select("family", "family"))
        .join(families.select("family", "cells", "volume"), "family")
        .join(
            families.selectExpr(
                "family AS other", "cells AS other_cells", "volume AS other_volume"
            ),
            "other",
        )
        .filter("volume < other_volume OR (volume = other_volume AND family <= other)")
        .selectExpr("*", "explode(sequence(0, cells - 1)) AS cell")
        .repartition("family", "cell")
        .selectExpr(
            "family",
            "cell",
            "other",
            "explode(sequence(if(family = other, cell, 0), other_cells - 1)) AS other_cell",
        )
    )


class _Cell(NamedTuple):
    """The sets of a cell, with their shingles end to end and the position of the set that ``owns`` each."""

    items: TileItems
    sizes: np.ndarray
    matches: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "_Cell":
        ids, copies, sizes, prefixes, matches = (
            sets.field(name).to_numpy()
            for name in ("id", "copies", "size", "prefix", "matches")
        )
        lengths = get_lengths(sets.field("shingles"))
        owners = np.repeat(np.arange(len(ids)), lengths)
        in_prefix = (
            np.arange(len(owners)) < (sizes_to_offsets(lengths)[:-1] + prefixes)[owners]
        )
        return cls(
            TileItems(ids, copies),
            sizes,
            matches,
            sets.field("shingles").flatten().to_numpy(),
            owners,
            in_prefix,
        )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["sets"], batch["other_sets"], strict=True)
        yield pa.concat_batches(
            [
                _compare_cells(
                    _Cell.of(one.values), other.values and _Cell.of(other.values), least
                )
                for one, other in tiles
            ]
        )


def _compare_cells(left: _Cell, other: _Cell | None, least: Fraction) -> pa.RecordBatch:
    """Verify the pairs whose prefixes share as many shingles as the less demanding of the two requires."""
    right = other or left
    matches = _intersection_sizes(left, left.in_prefix, right, right.in_prefix)
    candidates = matches >= np.minimum.outer(left.matches, right.matches)
    if other is None:
        np.fill_diagonal(candidates, False)
    overlaps = _intersection_sizes(
        left,
        candidates.any(axis=1)[left.owners],
        right,
        candidates.any(axis=0)[right.owners],
    )
    linked = candidates & _meets_jaccard_threshold(
        overlaps, np.add.outer(left.sizes, right.sizes), least
    )
    return summarise_tile_links(linked, left.items, other and other.items)


def _intersection_sizes(
    left: _Cell, left_used: np.ndarray, right: _Cell, right_used: np.ndarray
) -> np.ndarray:
    """How many of the used shingles each left set has in common with each right set."""
    distinct, numbers = np.unique(
        np.append(left.shingles[left_used], right.shingles[right_used]),
        return_inverse=True,
    )
    left_numbers, right_numbers = np.split(numbers, [np.count_nonzero(left_used)])

    def incidence(
        cell: _Cell, owners: np.ndarray, numbers: np.ndarray, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (len(cell.sizes), min(_SHINGLE_BATCH_SIZE, len(distinct) - start)),
            np.float32,
        )
        inside = (numbers >= start) & (numbers < start + _SHINGLE_BATCH_SIZE)
        matrix[owners[inside], numbers[inside] - start] = 1
        return matrix

    sides = (
        (left, left.owners[left_used], left_numbers),
        (right, right.owners[right_used], right_numbers),
    )
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(distinct), _SHINGLE_BATCH_SIZE):
        rows, columns = (incidence(*side, start) for side in sides)
        counts += (rows @ columns.T).astype(np.int64)
    return counts


def _meets_jaccard_threshold(overlap, total_size, least: Fraction):
    """Whether intersection over union is at least ``least``; works on columns and on arrays."""
    return overlap * least.denominator >= (total_size - overlap) * least.numerator
