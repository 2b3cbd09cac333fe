"""Spark session setup, the shared checkpoint directory, and helpers for caching and checkpointing."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelrank.errors import JobError

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window functions take seconds per megabyte of bars, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
# Computed doubles have high cardinality, so dictionary encoding and Snappy barely compress them.
_COMPACT_PARQUET = {
    _PARQUET_CODEC: "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "100000",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("panelrank").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_compact_parquet(spark: SparkSession) -> SparkSession:
    """Clone the session with lossless Parquet settings that compress double columns better.

    ``spark`` is not modified and cannot see temporary views created in the clone.
    If it already sets a Parquet codec explicitly, it is returned as is.
    """
    if spark.conf.get(_PARQUET_CODEC, None):
        return spark
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), _COMPACT_PARQUET
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise JobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="panelrank-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def keeps_state[Job: Callable](job: Job) -> Job:
    """Mark a job as storing state in ``output_dir`` between runs, so that the CLI requires that argument."""
    job.keeps_state = True
    return job


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
