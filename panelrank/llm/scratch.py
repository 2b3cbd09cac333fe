"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelrank.runtime import get_checkpoint_dir
from panelrank.sources.files import remove_scratch_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a new scratch directory and reads it back.

    Unlike a checkpoint, a scratch table has size statistics and supports column pruning. Spark can
    therefore broadcast it if it is small, and apply skew join optimisation if it is not.
    Shuffle files are cleaned up as soon as a table is written. The directory is deleted when the
    context exits, so any result needed afterwards must be checkpointed.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield store
    finally:
        if not cleanup_was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        remove_scratch_folder(spark, scratch_dir)
