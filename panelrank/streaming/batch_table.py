"""A keyed Parquet table that a stream updates exactly once per micro-batch."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.bounded import create_small_dataframe
from panelrank.operators.cleaning import dedup_by_key
from panelrank.sources import files

SEGMENTS_PER_MERGE = 8


def keep_latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest ``batch_id`` for each key."""
    return lambda df: dedup_by_key(df, keys, "batch_id", keep="last")


class BatchTable:
    """A merge-on-read table in which each batch writes only its changed keys as a new segment.

    ``merge`` reduces the rows for each key to one row with the same schema. A batch is committed once
    its commit file, which lists the live segments, exists: partial writes are never read and replayed
    batches are skipped. If ``buckets`` is set, segments are partitioned by a hash of the ticker, and
    reads by key scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        segments_per_merge: int = SEGMENTS_PER_MERGE,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.segments_per_merge = segments_per_merge
        self._bucket = buckets and f"pmod(hash(ticker), {buckets}) AS bucket"
        self._written = set()

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot after batch ``as_of`` (the latest by default), optionally filtered to ``keys``."""
        segments = self._segments(as_of)
        if keys is None:
            df = self._scan(segments)
        else:
            buckets = self._bucket and {
                f"bucket={n}"
                for (n,) in keys.selectExpr(self._bucket).distinct().collect()
            }
            df = self._scan(segments, buckets).join(keys, keys.columns, "left_semi")
        return self.merge(df) if len(segments) > 1 else df

    def commit(
        self, batch_id: int, compute_changes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Idempotently commit a batch's changes (one row per key) and return them as stored."""
        commit_path = self._commit_file(batch_id)
        if files.exists(self.spark, commit_path):
            return self._scan([files.read_json(self.spark, commit_path)["changes"]])
        new_segment = self._write(compute_changes())
        segments = self._compacted(
            [*self._segments(batch_id - 1), new_segment], batches=batch_id + 1
        )
        files.write_json(
            self.spark, commit_path, {"changes": new_segment, "segments": segments}
        )
        return self._scan([new_segment])

    def forget_before(self, batch_id: int) -> None:
        """Delete segments written by this instance that only snapshots before ``batch_id`` need.

        Call this before committing the next batch. Segments from earlier runs are never deleted.
        """
        for name in self._written.difference(self._segments(batch_id)):
            files.remove_scratch_folder(self.spark, f"{self.path}/segments/{name}")
            self._written.remove(name)

    def _compacted(self, segments: list[str], batches: int) -> list[str]:
        """Apply tiered compaction: merge the newest segments once enough cover the same number of batches.

        The segment count and write amplification both grow logarithmically with ``batches``.
        """
        merge_factor = self.segments_per_merge
        while batches % merge_factor == 0:
            segments[-merge_factor:] = [
                self._write(self.merge(self._scan(segments[-merge_factor:])))
            ]
            batches //= merge_factor
        return segments

    def _segments(self, as_of: int | None) -> list[str]:
        if as_of is None:
            commits = files.list_names(self.spark, f"{self.path}/commits")
            as_of = int(commits[-1].removesuffix(".json")) if commits else -1
        return (
            files.read_json(self.spark, self._commit_file(as_of))["segments"]
            if as_of >= 0
            else []
        )

    def _scan(self, segments: list[str], buckets: set[str] | None = None) -> DataFrame:
        folders = [f"{self.path}/segments/{name}" for name in segments]
        if self._bucket:
            partitions = (
                (folder, name)
                for folder in folders
                for name in files.list_names(self.spark, folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in partitions
                if buckets is None or name in buckets
            ]
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, df: DataFrame) -> str:
        name, writer = uuid.uuid4().hex, df.write
        if self._bucket:
            writer = (
                df.selectExpr("*", self._bucket)
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.parquet(f"{self.path}/segments/{name}")
        self._written.add(name)
        return name

    def _commit_file(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id:012d}.json"
