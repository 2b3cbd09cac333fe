"""Ranking metrics: NDCG and precision per date, per block of dates and over time."""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelrank.functions.scalars import literal_at, safe_divide
from panelrank.operators.bounded import broadcast_per_date
from panelrank.operators.columns import derive_columns
from panelrank.operators.ordering import number_rows, top_k
from panelrank.operators.ranking_sets import MAX_RELEVANCE_GRADE

TOP_K = 5
RELEVANT_GRADE = 2
LINEAR_GAINS = tuple(range(MAX_RELEVANCE_GRADE + 1))
BASELINE_MONTHS = 3


def ideal_dcg(k: int, gains: Sequence[float] = LINEAR_GAINS) -> str:
    """Build the aggregate expression for a query group's ideal DCG@k, using only relevance grade counts."""
    cumulative_discounts = list(
        accumulate(
            (1 / math.log2(position + 1) for position in range(1, k + 1)), initial=0.0
        )
    )
    return " + ".join(
        f"{gain - previous_gain} * {literal_at(cumulative_discounts, f'int(least(count_if(relevance >= {grade}), {k}))')}"
        for grade, (previous_gain, gain) in enumerate(pairwise(gains), start=1)
    )


def compute_ranking_metrics(
    scored_df: DataFrame, within: Sequence[str] = ("trade_date",), k: int = TOP_K
) -> DataFrame:
    """Compute ``item_count``, NDCG@k (averaging gains over tied scores) and precision@k per query group.

    No group is fully sorted. Its top k rows determine the cutoff score, and one aggregation computes
    the mean gain of all rows tied at that score. ``within`` should be the date plus, optionally,
    low-cardinality keys such as the model, so the broadcast table is bounded by the number of dates.
    """
    partition_clause = f"PARTITION BY {', '.join(within)}"
    top_k_df = derive_columns(
        top_k(scored_df, k, within),
        {
            "gain": f"avg(relevance) OVER ({partition_clause}, score)",
            "at_cut_off": f"score = min(score) OVER ({partition_clause})",
            "discount": "1 / log2(rank_position + 1)",
        },
    )
    top_k_stats_df = top_k_df.groupBy(*within).agg(
        expr("min(score) AS cut_off"),
        expr("sum(if(at_cut_off, 0D, gain * discount)) AS dcg_above"),
        expr("sum(if(at_cut_off, discount, 0D)) AS cut_off_discount"),
        expr(f"avg(int(relevance >= {RELEVANT_GRADE})) AS top_precision"),
    )
    totals_df = (
        scored_df.join(broadcast_per_date(top_k_stats_df), list(within))
        .groupBy(*top_k_stats_df.columns)
        .agg(
            expr("count(*) AS item_count"),
            expr("avg(relevance) FILTER (WHERE score = cut_off) AS cut_off_gain"),
            expr(f"{ideal_dcg(k)} AS ideal"),
        )
    )
    ndcg = _normalised_dcg("dcg_above + cut_off_gain * cut_off_discount", "ideal")
    return totals_df.selectExpr(
        *within, "item_count", f"{ndcg} AS ndcg", "top_precision"
    )


def compute_mean_metrics(daily_metrics_df: DataFrame, *within: str) -> DataFrame:
    """Compute each group's date range and unweighted mean NDCG and precision."""
    return daily_metrics_df.groupBy(*within).agg(
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
        expr("int(count(*)) AS date_count"),
        expr(f"{_deterministic_mean('ndcg')} AS mean_ndcg"),
        expr(f"{_deterministic_mean('top_precision')} AS mean_precision"),
    )


def single_list_ndcg(scored_df: DataFrame) -> DataFrame:
    """Return one row with the NDCG of all rows ranked as a single list, averaging gains over tied scores."""
    keyed_df = scored_df.selectExpr(
        "-score AS descent", "hash(ticker, trade_date) AS tie_spreader", "relevance"
    )
    ranked_df = number_rows(keyed_df, order=["descent", "tie_spreader"])
    cumulative_grade_counts = ranked_df.selectExpr(
        *(f"count_if(relevance >= {grade})" for grade in LINEAR_GAINS[1:])
    ).collect()[0]
    ideal_gain = " + ".join(
        f"int(row_no < {count})" for count in cumulative_grade_counts
    )
    tie_groups_df = ranked_df.groupBy("descent").agg(
        expr("count(*) AS size"),
        expr("avg(relevance) * sum(1 / log2(row_no + 2)) AS dcg"),
        expr(f"sum(({ideal_gain}) / log2(row_no + 2)) AS ideal_dcg"),
    )
    totals_df = tie_groups_df.selectExpr(
        "coalesce(sum(size), 0) AS item_count",
        "coalesce(sum(dcg), 0D) AS dcg",
        "coalesce(sum(ideal_dcg), 0D) AS ideal_dcg",
    )
    return derive_columns(totals_df, {"ndcg": _normalised_dcg("dcg", "ideal_dcg")})


def compare_models(block_metrics_df: DataFrame) -> DataFrame:
    """Compute mean validation and test metrics per model. A winner must beat all others on both NDCGs."""
    summary_df = block_metrics_df.groupBy("model_name").agg(
        *(
            expr(
                f"{_deterministic_mean(f'if({condition}, mean_{metric}, NULL)')} AS {split}_{metric}"
            )
            for split, condition in (
                ("validation", "block_name != 'test'"),
                ("test", "block_name = 'test'"),
            )
            for metric in ("ndcg", "precision")
        )
    )

    def beats_all_others(metric: str) -> str:
        worse_model_count = f"count({metric}) OVER () - count({metric}) OVER (ORDER BY {metric} DESC NULLS LAST)"
        return f"{worse_model_count} = count(*) OVER () - 1"

    return derive_columns(
        summary_df,
        {
            "verdict": f"{beats_all_others('validation_ndcg')} AND {beats_all_others('test_ndcg')}"
        },
        {
            "verdict": "CASE WHEN verdict THEN 'winner' WHEN bool_or(verdict) OVER () THEN 'loser' ELSE 'close' END"
        },
    )


def monthly_quality(
    daily_metrics_df: DataFrame, baseline_months: int = BASELINE_MONTHS
) -> DataFrame:
    """Compare each calendar month's mean NDCG with the mean daily NDCG of the first ``baseline_months`` months."""
    monthly_df = (
        daily_metrics_df.filter("ndcg IS NOT NULL")
        .groupBy(expr("trunc(trade_date, 'month') AS month_start"))
        .agg(expr("int(count(*)) AS date_count"), expr("avg(ndcg) AS mean_ndcg"))
    )
    weight = "if(is_baseline, date_count, 0)"
    return derive_columns(
        monthly_df,
        {
            "is_baseline": f"row_number() OVER (ORDER BY month_start) <= {baseline_months}"
        },
        {"baseline_ndcg": f"sum({weight} * mean_ndcg) OVER () / sum({weight}) OVER ()"},
        {"ndcg_change": "mean_ndcg - baseline_ndcg"},
    )


def _normalised_dcg(dcg: str, idcg: str) -> str:
    return f"if(item_count > 1, coalesce({safe_divide(dcg, idcg)}, 0D), NULL)"


def _deterministic_mean(value: str) -> str:
    """Build a mean that sums in sorted order, so identical models tie exactly. Expects at most one value per date."""
    return safe_divide(
        f"aggregate(sort_array(collect_list({value})), 0D, (total, x) -> total + x)",
        f"count({value})",
    )
