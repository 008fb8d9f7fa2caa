"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareband.schemas import TABLES

# What a job's ``data_dir`` points to: the table directory, or CSV files with a header. ``csv`` has one
# record per line; ``multiline_csv`` allows line breaks in quoted fields.
OfferSource = Literal["table", "csv", "multiline_csv"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def offers_path(data_dir: str, source: OfferSource) -> str:
    """Return the path to the raw offer files."""
    return table_path(data_dir, "ticket_offers") if source == "table" else data_dir


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw offers from the ``ticket_offers`` table."""
    return read_table(spark, data_dir, "ticket_offers")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as model parameters, and a DDL schema.

    Rows are transferred via Arrow, so using the DataFrame needs no Python workers. The data is
    expected to be small and is coalesced to one partition, so it is written as a single file.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
