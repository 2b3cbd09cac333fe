"""Build relevance-graded query groups from a feature feed, one per date, and split them chronologically."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrank.functions.scalars import array, bin_index, number, text
from panelrank.operators.calendar import (
    FOLDS,
    TRAIN_END_PCT,
    VALIDATION_END_PCT,
    Calendar,
)
from panelrank.operators.cleaning import (
    dedup_panel,
    forward_fill,
    last_snapshot,
    nullify_non_finite,
    filter_labelled,
)
from panelrank.operators.columns import KEYS, LABEL, derive_columns, feature_columns
from panelrank.operators.ordering import number_rows
from panelrank.operators.quantiles import quartiles

MAX_RELEVANCE_GRADE = 3


def labelled_panel(df: DataFrame) -> DataFrame:
    """Deduplicate the labelled rows and forward-fill missing features per ticker, defaulting to 0."""
    return forward_fill(
        dedup_panel(filter_labelled(df)), feature_columns(df), default=0.0
    )


def labelled_panel_on(df: DataFrame, dates: Calendar) -> DataFrame:
    """Compute :func:`labelled_panel` for ``dates``, shuffling only one row of earlier history per ticker."""
    prior_snapshot_df = last_snapshot(
        nullify_non_finite(filter_labelled(df).filter(dates.earlier_condition))
    )
    panel = dedup_panel(dates.rows_of(filter_labelled(df))).unionByName(
        prior_snapshot_df
    )
    return dates.rows_of(forward_fill(panel, feature_columns(df), default=0.0))


def label_quartiles(labelled_df: DataFrame) -> tuple[float, ...]:
    """Return the label quartiles that separate relevance grades, or an empty tuple for empty input."""
    return quartiles(labelled_df, [LABEL]).get(LABEL, ())


def add_relevance(
    labelled_df: DataFrame, cut_points: Sequence[float] | None = None
) -> DataFrame:
    """Add ``relevance`` (0 to 3), the number of ``cut_points`` the label exceeds. Defaults to the label quartiles."""
    cut_points = label_quartiles(labelled_df) if cut_points is None else cut_points
    return derive_columns(
        labelled_df,
        {"relevance": bin_index(LABEL, map(number, cut_points)) if cut_points else "0"},
    )


def build_query_groups(panel: DataFrame) -> DataFrame:
    """Return one row per date with its 0-based ``query_id``, ``split_name`` and ``group_size``."""
    group_sizes_df = panel.groupBy("trade_date").agg(expr("count(*) AS group_size"))
    split_expr = f"""CASE
        WHEN query_id < dates * {TRAIN_END_PCT} DIV 100 THEN 'train'
        WHEN query_id < dates * {VALIDATION_END_PCT} DIV 100 THEN 'validation'
        ELSE 'test'
    END"""
    numbered_df = derive_columns(
        group_sizes_df,
        {
            "query_id": "row_number() OVER (ORDER BY trade_date) - 1",
            "dates": "count(*) OVER ()",
        },
    )
    return numbered_df.selectExpr(
        "trade_date", "query_id", f"{split_expr} AS split_name", "group_size"
    )


def assign_blocks(df: DataFrame, blocks: Mapping[str, Calendar]) -> DataFrame:
    """Explode each row into one row per date block that contains it, identified by ``block_name``."""
    block_name_exprs = [
        f"if({dates.condition}, {text(name)}, NULL)" for name, dates in blocks.items()
    ]
    return df.selectExpr(
        "*", f"explode({array([*block_name_exprs, 'string(NULL)'])}) AS block_name"
    ).filter("block_name IS NOT NULL")


def evaluation_blocks(
    calendar: Calendar, num_folds: int = FOLDS
) -> dict[str, Calendar]:
    """Return the walk-forward validation blocks and a final test block of the same length, which may overlap them."""
    blocks = {
        f"fold_{i}": block
        for i, (_, block) in enumerate(calendar.walk_forward(num_folds), start=1)
    }
    return blocks | {"test": calendar.last(len(calendar) // (num_folds + 1))}


def time_series_folds(panel: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Assign equal-sized chronological test folds ending at the last row; each trains on all earlier rows."""
    return derive_columns(
        number_rows(panel.select(*KEYS), order=["trade_date", "ticker"]),
        {"fold_rows": f"nullif(row_count DIV {num_folds + 1}, 0)"},
        {"folds_after": "(row_count - 1 - row_no) DIV fold_rows"},
        {
            "test_fold": f"if(folds_after < {num_folds}, int({num_folds} - folds_after), NULL)"
        },
    ).selectExpr(
        *KEYS,
        "row_no",
        "test_fold",
        f"row_count - ({num_folds + 1} - test_fold) * fold_rows AS train_rows",
    )
