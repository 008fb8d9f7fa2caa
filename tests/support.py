"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fareband.schemas import TABLES
from fareband.session import build_session


def local_session() -> SparkSession:
    """Build a small local session with a non-UTC time zone, since results must not depend on the session zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The tests run the same short query plans many times, so compilation takes longer than execution.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return build_session("fareband tests", settings)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the table folders sf0.001 and sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def offer(id: int, **changes) -> dict:
    """Build a synthetic offer whose defaults pass every validation rule, with ``changes`` applied as overrides."""
    return {
        "id": id,
        "company": "northline",
        "origin": "Alder",
        "destination": "Birch",
        "departure": utc(2024, 3, 1, 8),
        "arrival": utc(2024, 3, 1, 10),
        "duration": 2.0,
        "vehicle_type": "Express",
        "vehicle_class": "Standard",
        "price": 20.0,
        "fare": "Flexible",
        "seats": None,
        "meta": "{}",
        "insert_date": utc(2024, 2, 1),
    } | changes


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet, leaving those not in ``tables`` empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def run_sql(data_dir: str, query: str, **results: DataFrame) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and any named Spark results."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, df in results.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    tables = [
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert [_type_name(field.type) for field in tables[0].schema] == [
        _type_name(field.type) for field in tables[1].schema
    ]
    assert tables[0].num_rows == tables[1].num_rows
    for actual_row, expected_row in zip(*map(rows_of, tables)):
        if actual_row != expected_row:
            assert list(actual_row) == [_approx(value) for value in expected_row]


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type).split("[")[0]
    )


def _approx(value):
    is_inexact = isinstance(value, float | list)
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True) if is_inexact else value
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 8))
    return (1, value)
