"""Lossless reading and writing of UTF-8 CSV files with a header."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fareband.sources.files import FileStore

# RFC 4180 quoting. By default Spark escapes quotes with a backslash, and drops NUL from quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_TARGET_FILE_BYTES = 32 * 1024**2
# Estimated size of a row with a few numbers and short strings, used unless the caller measured it.
ESTIMATED_ROW_BYTES = 128

# Spark reads empty strings as null unless nullValue is overridden. This value never occurs in the
# data, so only unquoted empty fields are read as null.
_SENTINEL = uuid.uuid4().hex


def write_csv(
    frame: DataFrame, path: str, row_bytes: int = ESTIMATED_ROW_BYTES
) -> None:
    """Write CSV files to a new directory, with nulls as empty fields, empty strings as ``""`` and arrays as JSON.

    Files are capped at about 32 MiB, assuming an average row size of ``row_bytes``.
    """
    frame.withColumns(
        {field.name: F.to_json(field.name) for field in _array_fields(frame.schema)}
    ).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=max(_TARGET_FILE_BYTES // max(row_bytes, 1), 1),
    ).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, empty_as_null: bool = False
) -> DataFrame:
    """Read CSV files written by ``write_csv``. A malformed record fails the job."""
    array_fields = _array_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in array_fields else field
            for field in schema
        ]
    )
    return (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST")
        .option("nullValue", "" if empty_as_null else _SENTINEL)
        .csv(path)
        .withColumns(
            {
                field.name: F.from_json(field.name, field.dataType)
                for field in array_fields
            }
        )
    )


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line_text`` columns. Large files are split across tasks."""
    return reader.text(path, lineSep="\n").select(
        _url_decode("_metadata.file_name").alias("file_name"), _line_text()
    )


def read_line_splits(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all files at a path, with the metadata needed to restore their order.

    ``split`` is the start offset of the input split, and ``place`` increases by one per line
    within that split.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        _line_text(),
        F.when(F.col("value").endswith("\r"), "\r\n").otherwise("\n").alias("line_end"),
    )


def relative_file_path(spark: SparkSession, base_path: str) -> Column:
    """Return ``file_path`` relative to ``base_path``, always keeping at least the file name."""
    segments = F.split(
        F.regexp_replace(_url_decode("file_path"), r"\A[^/]*:(//[^/]*)?/", ""), "/"
    )
    relative_depth = F.greatest(
        F.size(segments) - FileStore(spark, base_path).depth(base_path), F.lit(1)
    )
    return F.array_join(F.slice(segments, -relative_depth, relative_depth), "/")


def _array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]


def _line_text() -> Column:
    return F.regexp_replace("value", r"\r\z", "").alias("line_text")


def _url_decode(column_name: str) -> Column:
    return F.url_decode(F.replace(F.col(column_name), F.lit("+"), F.lit("%2B")))
