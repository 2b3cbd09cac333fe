"""Streaming jobs that maintain the clean bar panel and each ticker's latest recursive indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelrank.operators.calendar import Calendar
from panelrank.operators.columns import KEYS
from panelrank.runtime import checkpoint_frame, keeps_state, resolve_output_dir
from panelrank.sources.bars import filter_complete_bars
from panelrank.sources.tables import BAR_VALUES, BAR_VALUES_SCHEMA
from panelrank.streaming.batch_table import BatchTable, keep_latest_by
from panelrank.streaming.landing import process_batches, read_landed

EMA_SPAN = 20
HISTORY_BUCKETS = 64

_PANEL_SCHEMA = f"ticker string, trade_date date, bar_id bigint, {BAR_VALUES_SCHEMA}, delivery_count bigint"
_STATE_SCHEMA = (
    "ticker string, trade_date date, bar_count bigint, ema_20 double, volume_obv double, "
    "close_price double, batch_id bigint"
)


@keeps_state
def stream_clean_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert complete bars into the ``bars`` table, deduplicated by ticker and date.

    The bar with the lowest ``bar_id`` is kept regardless of arrival order. ``delivery_count`` counts
    all complete bars received for the key.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_clean_bars")
    panel = bar_panel(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.forget_before(batch_id - 1)
        panel.commit(batch_id, lambda: _deduplicate_deliveries(batch_df))

    process_batches(
        read_landed(spark, data_dir, "price_bars", files_per_batch),
        process_batch,
        f"{folder}/progress",
        every,
    )
    return panel.read()


@keeps_state
def stream_indicator_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each ticker's latest 20-bar EMA and on-balance volume in the ``state`` table.

    Bars after a ticker's last date update its stored state incrementally. Its history is replayed only
    if a late bar fills a gap, or supersedes a stored bar with different values. The history is bucketed
    by ticker so that a replay reads only the affected buckets.
    """
    folder = resolve_output_dir(spark, output_dir, "stream_indicator_state")
    history = bar_history(spark, folder)
    states = indicator_states(spark, folder)

    def compute_state_updates(new_bars: DataFrame, batch_id: int) -> DataFrame:
        prior_states = checkpoint_frame(
            states.read(batch_id - 1, new_bars.select("ticker"))
        )
        with_last_date = new_bars.join(
            prior_states.selectExpr("ticker", "trade_date AS last_date"),
            "ticker",
            "left",
        )
        replay_tickers = _revised_tickers(
            checkpoint_frame(with_last_date.filter("trade_date <= last_date")),
            history,
            batch_id - 1,
        )
        in_order_bars = with_last_date.filter(
            "last_date IS NULL OR trade_date > last_date"
        ).drop("last_date")
        bars = in_order_bars.join(replay_tickers, "ticker", "left_anti").unionByName(
            history.read(batch_id, replay_tickers)
        )
        return _compute_indicator_states(
            bars, prior_states.join(replay_tickers, "ticker", "left_anti")
        ).selectExpr("*", f"{batch_id}L AS batch_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.forget_before(batch_id - 1)
        states.forget_before(batch_id - 1)
        new_bars = history.commit(batch_id, lambda: _deduplicate_deliveries(batch_df))
        states.commit(batch_id, lambda: compute_state_updates(new_bars, batch_id))

    process_batches(
        read_landed(spark, data_dir, "price_bars", files_per_batch),
        process_batch,
        f"{folder}/progress",
        every,
    )
    return states.read().drop("close_price", "batch_id")


def bar_panel(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of clean bars in a stream's output folder."""
    return BatchTable(spark, f"{folder}/bars", _PANEL_SCHEMA, _merge_deliveries)


def bar_history(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of clean bars, bucketed by ticker, used to recompute indicators."""
    return BatchTable(
        spark,
        f"{folder}/history",
        _PANEL_SCHEMA,
        _merge_deliveries,
        buckets=HISTORY_BUCKETS,
    )


def indicator_states(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of per-ticker indicator state in a stream's output folder."""
    return BatchTable(spark, f"{folder}/state", _STATE_SCHEMA, keep_latest_by("ticker"))


def _deduplicate_deliveries(batch_df: DataFrame) -> DataFrame:
    return _merge_deliveries(
        filter_complete_bars(batch_df).selectExpr("*", "1L AS delivery_count")
    )


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    first_bar_exprs = (
        expr(f"min_by({column}, bar_id) AS {column}")
        for column in ("bar_id", *BAR_VALUES)
    )
    return rows.groupBy(*KEYS).agg(
        *first_bar_exprs, expr("sum(delivery_count) AS delivery_count")
    )


def _revised_tickers(late: DataFrame, history: BatchTable, as_of: int) -> DataFrame:
    """Return tickers with a late bar that fills a gap, or supersedes a stored bar and changes indicator inputs."""
    inputs_expr = "struct(close_price, adj_close, volume)"
    stored = Calendar.of(late).rows_of(history.read(as_of, late.select(*KEYS)))
    joined = late.join(
        stored.selectExpr(*KEYS, "bar_id AS stored_id", f"{inputs_expr} AS stored"),
        list(KEYS),
        "left",
    )
    revised = joined.filter(
        f"stored_id IS NULL OR (bar_id < stored_id AND NOT {inputs_expr} <=> stored)"
    )
    return checkpoint_frame(revised.select("ticker").distinct())


def _compute_indicator_states(bars: DataFrame, prior_states: DataFrame) -> DataFrame:
    """Fold each ticker's bars (one per date) into its state, starting from ``prior_states`` where available."""
    series = bars.groupBy("ticker").agg(
        expr(
            "sort_array(collect_list(struct(trade_date, close_price, adj_close, volume))) AS series"
        )
    )
    initial_expr = """struct(
        trade_date, coalesce(bar_count, 0) AS bar_count, ema_20, coalesce(volume_obv, 0D) AS volume_obv, close_price)"""
    update_expr = f"""struct(
        bar.trade_date AS trade_date,
        s.bar_count + 1 AS bar_count,
        coalesce(s.ema_20 + 2 * (bar.adj_close - s.ema_20) / {EMA_SPAN + 1}, s.ema_20, bar.adj_close) AS ema_20,
        s.volume_obv + coalesce(if(bar.close_price < s.close_price, -bar.volume, bar.volume), 0D) AS volume_obv,
        bar.close_price AS close_price)"""
    state_expr = f"aggregate(series, {initial_expr}, (s, bar) -> {update_expr})"
    return series.join(prior_states, "ticker", "left").selectExpr(
        "ticker", f"inline(array({state_expr}))"
    )
