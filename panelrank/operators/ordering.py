"""Top-k selection and global row numbering, without sorting any large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelrank.operators.columns import derive_columns, drop_temp_columns
from panelrank.runtime import checkpoint_frame

RANKING_ORDER = "score DESC, ticker"


def top_k(
    scored_df: DataFrame,
    k: int,
    within: Sequence[str] = ("trade_date",),
    order: str = RANKING_ORDER,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_position``.

    Spark applies the limit before the shuffle, so each input partition contributes
    at most ``k`` rows per group, regardless of group size.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(within)} ORDER BY {order})"
    return derive_columns(scored_df, {"rank_position": rank_expr}).filter(
        f"rank_position <= {k}"
    )


def top_n(
    df: DataFrame, n: int, order: str = RANKING_ORDER, rank_col: str = "rank_position"
) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1. At most ``n`` rows per partition are shuffled."""
    return derive_columns(
        df, {rank_col: f"row_number() OVER (ORDER BY {order})"}
    ).filter(f"{rank_col} <= {n}")


def number_rows(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``row_no`` by ascending ``order`` and a ``row_count`` per group, for a few very large groups.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions.
    ``order`` should be nearly unique to avoid skew, since equal keys share a partition. Range bounds
    come from a random sample, so the partitions are checkpointed before they are counted.
    """
    sort_keys = [*within, *order]
    partitioned_df = checkpoint_frame(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    offsets_df = (
        partitioned_df.groupBy(*within, "_range")
        .agg(expr("count(*) AS size"), expr("min(_serial) AS first_serial"))
        .selectExpr(
            *within,
            "_range",
            f"sum(size) OVER ({partition_clause} ORDER BY _range) - size - first_serial AS _offset",
            f"sum(size) OVER ({partition_clause}) AS row_count",
        )
    )
    # The offsets are small enough to broadcast: one row per partition and group.
    joined_df = partitioned_df.join(broadcast(offsets_df), [*within, "_range"])
    return drop_temp_columns(derive_columns(joined_df, {"row_no": "_serial + _offset"}))
