"""Read landed files as a stream and process them in micro-batches."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrank.sources import files
from panelrank.sources.tables import SCHEMAS, table_path


def read_landed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files, oldest first, using its declared schema."""
    path = files.require_path(spark, table_path(data_dir, table_name), table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, so use a glob pattern to also support single-file tables.
    return reader.parquet(re.sub(r"(.)$", r"[\1]", path))


def process_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> None:
    """Run ``batch_fn`` on each micro-batch, resuming from ``checkpoint_dir``.

    Returns once all available files are processed. If ``every`` is set to a trigger interval, such as
    '1 hour', the query keeps running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
