"""Prune a frequency table to bound model size."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    desc,
    floor,
    lit,
    log2,
    size,
)


def collect_most_frequent(
    counts: DataFrame, limit: int, per: str | None = None
) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``count``, splitting the limit evenly across ``per`` groups.

    To avoid sorting the table, a log2 histogram of the counts gives the lowest power-of-two cutoff that
    stays within the limit. Ties are therefore kept or dropped together. ``counts`` is scanned twice.
    """
    group_keys = [per] if per else []
    bucketed_counts = counts.withColumn("magnitude", floor(log2("count")))
    histogram = bucketed_counts.groupBy(*group_keys, "magnitude").agg(
        count("*").alias("rows")
    )
    num_groups = size(collect_set(per).over(Window.partitionBy())) if per else lit(1)
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*group_keys).orderBy(desc("magnitude"))
    )
    retained_buckets = histogram.withColumn(
        "fits", cumulative_rows * num_groups <= limit
    ).filter("fits")
    # Safe to broadcast: the histogram has at most 64 rows per group.
    return (
        bucketed_counts.join(
            broadcast(retained_buckets), [*group_keys, "magnitude"], "left_semi"
        )
        .drop("magnitude")
        .toArrow()
    )
