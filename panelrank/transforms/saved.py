"""JSON serialisation for fitted transforms, so that scoring reuses the training statistics."""

from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from panelrank.sources import files


class JsonSerializable:
    """JSON persistence mixin for dataclasses whose fields are numbers, strings, lists and dictionaries."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a single JSON file without loss of precision."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance written by :meth:`save`."""
        return cls(**files.read_json(spark, path))
