"""Read and write CSV datasets with headers, using options that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelrank.functions.scalars import quoted
from panelrank.operators.columns import require_columns
from panelrank.sources import files

# Quotes are escaped by doubling (RFC 4180). Nulls are written as empty fields and empty strings as "".
DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Strings may contain newlines, so files are not splittable and their size must be capped.
ROWS_PER_FILE = 250_000
# At this row count, wide tables take gigabytes as text, and the fastest gzip level more than halves their size.
COMPRESSION_MIN_ROWS = 1_000_000
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, expected_rows: int = 0) -> None:
    """Overwrite the CSV dataset at ``path``. Row order is preserved across part files sorted by name.

    Files are gzipped if ``expected_rows``, which may be an estimate, is at least ``COMPRESSION_MIN_ROWS``.
    """
    compression = _GZIP if expected_rows >= COMPRESSION_MIN_ROWS else {}
    files.replace_dataset(
        df, path, "csv", DIALECT | {"maxRecordsPerFile": ROWS_PER_FILE} | compression
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the columns in ``schema``, matching them to the header by name. Raises if any is missing.

    Without a schema, all columns are read and their types are inferred in an extra scan.
    """
    files.require_path(spark, path, "the CSV dataset")
    if schema is None:
        return scan_csv(
            spark,
            path,
            spark.read.options(**DIALECT)
            .csv(path, inferSchema=True, multiLine=True)
            .schema,
        )
    header = require_columns(csv_header(spark, path), schema.names, path).columns
    file_schema = StructType(
        [
            schema[col] if col in schema.names else StructField(col, StringType())
            for col in header
        ]
    )
    return scan_csv(spark, path, file_schema).selectExpr(*map(quoted, schema.names))


def csv_header(spark: SparkSession, path: str) -> DataFrame:
    """Return a DataFrame with the dataset's column names, reading only the header line to resolve them."""
    return spark.read.options(**DIALECT).csv(
        files.require_path(spark, path, "the CSV dataset")
    )


def write_and_reload_csv(df: DataFrame, path: str, expected_rows: int = 0) -> DataFrame:
    """Overwrite the CSV dataset at ``path`` and read it back with the schema of ``df``."""
    write_csv(df, path, expected_rows)
    return scan_csv(df.sparkSession, path, df.schema)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dataset whose columns match ``schema`` exactly. Tasks validate each file's header."""
    # Spark reads any string equal to nullValue (by default "") as null, so use a sentinel to keep empty strings.
    null_sentinel = uuid.uuid4().hex
    options = {
        "multiLine": True,
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**DIALECT, **options).csv(path)
