"""Mix sources to target weights with a cap on repetition, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelrank.llm.arrays import column
from panelrank.llm.scratch import Store, scratch_tables
from panelrank.operators.bounded import broadcast_if_small
from panelrank.operators.ordering import number_rows
from panelrank.runtime import checkpoint_frame

Weights = Mapping[str | None, float] | Sequence[float]

MAX_BROADCAST_SOURCES = 100_000
_NUM_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The budget is ``share`` of the total size, allocated to sources by ``weights``: either a mapping, in
    which missing sources have weight 0, or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    by weight. Every row is copied once per full epoch of its source. For the remaining partial epoch,
    rows get an extra copy in seeded random order while that brings the source closer to its target. Each
    source is therefore within half a document of its target, and results do not depend on partitioning.

    Null is treated as a separate source, and null or negative sizes as 0. Duplicate rows are all counted;
    rows with equal ids, including null, are sampled together. Empty input gives empty output.
    """
    joined, plan, new_columns = _join_mix_plan(
        docs, size, weights, share, max_epochs, seed, id_column, source_column
    )
    return joined.withColumns(new_columns).drop(plan)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample ``docs``, repeating each row unchanged as many times as ``plan_mix`` specifies."""
    joined, _, new_columns = _join_mix_plan(
        docs, size, weights, share, max_epochs, seed, id_column, source_column
    )
    return joined.select(inline(array_repeat(struct(docs["*"]), new_columns["copies"])))


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Find the size per unit of ``weight`` at which the allocations, each limited to ``cap``, sum to ``budget``.

    Each iteration caps the over-allocated sources and redistributes their excess to the rest. If every
    source is capped, the budget cannot be met and the current level is returned.
    """
    level, prev_num_capped = 0.0, None
    while True:
        exceeds_cap = col("weight") * level > col("cap")
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, col("cap")).otherwise(0)),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_size) / float(uncapped_weight))
        prev_num_capped = num_capped


def _join_mix_plan(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float,
    max_epochs: int,
    seed: int,
    id_column: str,
    source_column: str,
) -> tuple[DataFrame, Column, dict[str, Column]]:
    """Return ``docs`` joined to the per-source plans, the plan struct column, and the expressions that apply it."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share) < 0 or max_epochs < 1:
        raise ValueError(
            "weights are needed, they and share must not be negative, and max_epochs must be positive"
        )
    source = column(docs, source_column).cast("string")
    size = greatest(size.cast("bigint"), lit(0))
    random_draw = shiftrightunsigned(
        xxhash64(lit(seed), column(docs, id_column)), 11
    ) / float(1 << 53)
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(
                source.alias("source"), size.alias("size"), random_draw.alias("draw")
            )
        )
        targets = store(
            _compute_source_targets(doc_sizes, weights, share, max_epochs, store)
        )
        plans = checkpoint_frame(
            _add_sampling_cutoffs(targets, doc_sizes, store).select(
                struct("*").alias("mix_plan")
            )
        )
    plan = plans["mix_plan"]
    copies = (plan["epochs"] + (random_draw < plan["cutoff"]).cast("int")).cast("int")
    new_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return (
        docs.join(
            broadcast_if_small(plans, MAX_BROADCAST_SOURCES),
            source.eqNullSafe(plan["source"]),
        ),
        plan,
        new_columns,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int, store: Store
) -> DataFrame:
    """Compute each source's size and target, and split the target into full ``epochs`` and a ``remainder``."""
    sources = store(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = store(
        _add_weights(sources, weights).withColumn(
            "cap", col("source_size") * max_epochs
        )
    )
    level = solve_water_filling(
        sources, share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    )
    return (
        sources.select(
            "source", "source_size", least(col("weight") * level, "cap").alias("target")
        )
        .withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", expr("target - epochs * source_size"))
    )


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight`` as a decimal, so that sums do not depend on row order."""
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sources = number_rows(
            sources.withColumn("unnamed", col("source").isNull()), ["unnamed", "source"]
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("row_no") % len(weights)).cast("int"),
        )
    return sources.select(
        "source", "source_size", weight.cast("decimal(28, 15)").alias("weight")
    )


def _add_sampling_cutoffs(
    targets: DataFrame, doc_sizes: DataFrame, store: Store
) -> DataFrame:
    """Add each source's ``cutoff``; rows whose random ``draw`` is below it get an extra copy.

    To avoid sorting an entire source, sizes are aggregated into buckets by ``draw``. Only the bucket
    where the running total reaches the remainder is sorted by individual draw.
    """

    def preceding_size(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("key").orderBy(order_column)
        ) - col("size")

    # Wrap the source in a struct to make the join key null-safe.
    targets = targets.withColumn("key", struct("source"))
    doc_sizes = doc_sizes.selectExpr(
        "struct(source) AS key",
        "size",
        "draw",
        f"floor(draw * {_NUM_BUCKETS}) AS stripe",
    )
    boundary_buckets = store(
        doc_sizes.groupBy("key", "stripe")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", preceding_size("stripe"))
        .join(targets, "key")
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("key", "stripe", "remainder - before AS wanted")
    )
    cutoffs = (
        doc_sizes.join(boundary_buckets, ["key", "stripe"])
        .groupBy("key", "stripe", "wanted", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", preceding_size("draw") + col("size") / 2 < col("wanted"))
        .groupBy("key")
        .agg(expr(f"min(if(taken, (stripe + 1) / {_NUM_BUCKETS}, draw)) AS cutoff"))
    )
    return targets.join(cutoffs, "key", "left").selectExpr(
        "source", "source_size", "target", "epochs", "coalesce(cutoff, 0) AS cutoff"
    )
