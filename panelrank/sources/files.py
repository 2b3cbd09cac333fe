"""Utilities for small files, directories and datasets on any Hadoop file system the session can access."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrank.errors import JobError, MissingInputError
from panelrank.functions.scalars import quoted, text


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    location = _hadoop_path(spark, path)
    return _file_system(spark, location).exists(location)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``MissingInputError`` with ``what`` describing the input."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} was not found at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    location = _hadoop_path(spark, folder)
    file_system = _file_system(spark, location)
    if not file_system.exists(location):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(location))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read and parse a small JSON file on the driver."""
    location = _hadoop_path(spark, require_path(spark, path, "the saved file"))
    stream = _file_system(spark, location).open(location)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write a small JSON file via a staging path, replacing any existing file only once the write is complete."""
    encoded = json.dumps(content, indent=4, allow_nan=False, default=str).encode()
    staging_path = _staging_path(path)
    location = _hadoop_path(spark, staging_path)
    stream = _file_system(spark, location).create(location, False)
    try:
        stream.write(encoded)
    finally:
        stream.close()
    if exists(spark, path):
        _atomic_replace(spark, staging_path, path)
    else:
        _rename(spark, staging_path, path)


def replace_dataset(
    df: DataFrame, path: str, file_format: str = "parquet", options: dict | None = None
) -> None:
    """Overwrite the dataset at ``path``. Raises if it contains non-hidden entries other than part files."""
    _require_only_part_files(df.sparkSession, path)
    df.write.format(file_format).mode("overwrite").options(**(options or {})).save(path)


def replace_buckets(
    df: DataFrame, path: str, column: str, buckets: int, options: dict
) -> None:
    """Like :func:`replace_dataset`, but write Parquet files bucketed by ``column``."""
    spark = df.sparkSession
    _require_only_part_files(spark, path)
    with _temporary_table_name(spark) as name:
        writer = df.write.bucketBy(buckets, column).options(
            path=_qualify_path(spark, path), **options
        )
        writer.saveAsTable(name, "parquet", "overwrite")


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, column: str, buckets: int
) -> DataFrame:
    """Read the output of :func:`replace_buckets`. Windows, joins and aggregations by ``column`` avoid shuffling it."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(column)}) INTO {buckets} BUCKETS LOCATION {text(_qualify_path(spark, path))}"
        )
        return spark.table(name)


def create_table_if_not_exists(
    spark: SparkSession, path: str, rows: Callable[[], DataFrame]
) -> None:
    """Create a Parquet table if it does not exist. The write is staged, so a failure leaves no partial table."""
    if not exists(spark, path):
        staging_path = _staging_path(path)
        rows().write.parquet(staging_path)
        _rename(spark, staging_path, path)


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory. Use only on one that the caller named and created in this run."""
    location = _hadoop_path(spark, folder)
    _file_system(spark, location).delete(location, True)


def _require_only_part_files(spark: SparkSession, path: str) -> None:
    if unexpected := [
        name for name in list_names(spark, path) if not name.startswith("part-")
    ]:
        raise JobError(f"{path} is not overwritten, because it holds {unexpected[0]}")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"panelrank_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    location = _hadoop_path(spark, path)
    return _file_system(spark, location).makeQualified(location).toString()


def _staging_path(path: str) -> str:
    folder, separator, name = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}_{name}.{uuid.uuid4().hex}.draft"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    location = _hadoop_path(spark, source)
    if not _file_system(spark, location).rename(location, _hadoop_path(spark, target)):
        raise JobError(f"{source} could not be renamed to {target}")


def _atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Replace ``target`` with ``source``. Only Hadoop's ``FileContext`` can atomically rename over an existing file."""
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_system = _file_system(spark, _hadoop_path(spark, target))
    context = _hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        *(
            file_system.makeQualified(_hadoop_path(spark, path))
            for path in (source, target)
        ),
        options,
    )


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _hadoop_path(spark: SparkSession, path: str):
    return _hadoop_class(spark, "Path")(path)


def _file_system(spark: SparkSession, location):
    return location.getFileSystem(spark._jsc.hadoopConfiguration())
