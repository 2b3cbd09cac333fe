"""Model registry: versioned ranker releases and the time from which each one is served.

Every job that takes an ``artifact_dir`` reads it through this module. The directory is either a registry,
or holds just the ``ranker_inputs`` and ``ranker_trees`` tables, in which case their 'champion' model is served.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from panelrank.errors import JobError, MissingInputError
from panelrank.ranker.model import SERVING_MODEL, Ranker, read_rankers
from panelrank.sources import files
from panelrank.sources.tables import FEED, detect_feature_pipeline

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """Metadata of a saved ranker, including its feature pipeline and optional serving start time (ISO 8601)."""

    version: int = 0
    model_name: str = SERVING_MODEL
    pipeline: str = FEED
    serves_from: str | None = None
    folder: str | None = None

    @property
    def start(self) -> dt.datetime:
        """``serves_from`` as a datetime, or ``datetime.min`` if unset. Naive values are treated as UTC."""
        timestamp = (
            dt.datetime.fromisoformat(self.serves_from)
            if self.serves_from
            else dt.datetime.min
        )
        return timestamp.replace(tzinfo=timestamp.tzinfo or dt.UTC)


class ModelRegistry:
    """Stores each release in its own directory, then registers it by atomically replacing a manifest file.

    A failure at any point therefore leaves earlier releases intact. Concurrent publishers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._listing = f"{folder}/releases.json"

    def published(self) -> list[Release]:
        """Return all published releases, oldest first."""
        manifest = (
            files.read_json(self.spark, self._listing)
            if files.exists(self.spark, self._listing)
            else []
        )
        return [Release(**entry) for entry in manifest]

    def publish(
        self, ranker: Ranker, pipeline: str = FEED, serves_from: str | None = None
    ) -> Release:
        """Publish a new release, which supersedes all earlier ones from its start time onwards."""
        existing = self.published()
        folder = f"version_{len(existing)}_{uuid.uuid4().hex[:8]}"
        release = Release(len(existing), ranker.name, pipeline, serves_from, folder)
        log.info(
            "publishing %s, to serve from %s",
            ranker.name,
            release.start if serves_from else "now on",
        )
        ranker.write_tables(self.spark, self.tables_of(release))
        files.write_json(
            self.spark, self._listing, [asdict(entry) for entry in (*existing, release)]
        )
        return release

    def in_service(self, timestamps: Sequence[dt.datetime]) -> list[Release]:
        """Return the active release at each timestamp."""
        releases = self.published() or [Release()]
        if timestamps and min(timestamps) < min(release.start for release in releases):
            raise MissingInputError(
                f"{self.folder} has no ranker in service at {min(timestamps)}"
            )
        return [
            next(release for release in reversed(releases) if release.start <= ts)
            for ts in timestamps
        ]

    def load_all(self, release: Release, pipeline: str | None = None) -> list[Ranker]:
        """Load all rankers in a release. Raises if ``pipeline`` is given and they were trained on a different one."""
        if pipeline not in (None, release.pipeline):
            raise JobError(
                f"the ranker in {self.folder} needs the features of {release.pipeline}, not of {pipeline}"
            )
        return read_rankers(self.spark, self.tables_of(release))

    def tables_of(self, release: Release) -> str:
        """Return the directory containing a release's ``ranker_inputs`` and ``ranker_trees`` tables."""
        return f"{self.folder}/{release.folder}" if release.folder else self.folder

    def load(
        self, release: Release, pipeline: str | None = None, name: str | None = None
    ) -> Ranker:
        """Load the ranker called ``name`` from a release, defaulting to the release's own model."""
        name = name or release.model_name
        for ranker in self.load_all(release, pipeline):
            if ranker.name == name:
                return ranker
        raise MissingInputError(f"{self.folder} holds no saved model named {name}")

    def current(self) -> Release:
        """Return the currently active release."""
        return self.in_service([dt.datetime.now(dt.UTC)])[0]


def load_ranker(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    pipeline: str | None = None,
) -> Ranker:
    """Load the active ranker in ``folder``, or the one called ``name`` from the same release."""
    registry = ModelRegistry(spark, folder)
    return registry.load(registry.current(), pipeline, name)


def load_compatible_ranker(
    spark: SparkSession, data_dir: str, artifact_dir: str | None
) -> Ranker:
    """Load the active ranker, validating that it matches the feature pipeline of ``data_dir``."""
    return load_ranker(
        spark,
        artifact_dir or data_dir,
        pipeline=detect_feature_pipeline(spark, data_dir),
    )


def load_compatible_rankers(
    spark: SparkSession, data_dir: str, artifact_dir: str | None
) -> list[Ranker]:
    """Load all rankers in the active release, validating that they match the feature pipeline of ``data_dir``."""
    registry = ModelRegistry(spark, artifact_dir or data_dir)
    return registry.load_all(
        registry.current(), detect_feature_pipeline(spark, data_dir)
    )
