"""Size checks for data that is broadcast, sorted in a single task or collected to the driver.

Dictionaries and value counts are usually small, but this is not guaranteed. Their size is estimated
first, and operators that take a ``Measured`` table fall back to a fully distributed plan for large ones.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from fareband.functions.values import total
from fareband.session import shared_dir

SMALL_TABLE_SETTING = "fareband.smallTableBytes"
SMALL_TABLE_BYTES = 32 * 1024**2

# Maximum number of model parameters or cut points to hold in memory and send to every task.
PARAMETERS_SETTING = "fareband.maxParameters"
MAX_PARAMETERS = 2_000_000

# Maximum number of rows a single task should sort or hold in a hash table.
TASK_ROWS_SETTING = "fareband.rowsPerTask"
ROWS_PER_TASK = 500_000

# Bytes per field or array element in Spark's row format, excluding string contents.
FIELD_BYTES = 8

# High enough to use a large cluster, but low enough for one task to merge all the partial sketches.
_MAX_SKETCH_TASKS = 10_000


@dataclass(frozen=True)
class Measured:
    """A materialized table with an estimated upper bound on its in-memory size."""

    frame: DataFrame
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or process in a single task."""
        threshold = self.frame.sparkSession.conf.get(
            SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)
        )
        return self.n_bytes <= int(threshold)

    def narrowed(self, df: DataFrame) -> "Measured":
        """Reuse this size estimate for a derived DataFrame that adds no rows or string data."""
        return replace(self, frame=df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def measure(df: DataFrame) -> Measured:
    """Estimate the size of a materialized table of numbers, strings and numeric arrays in one pass."""
    return Measured(df, df.agg(total(row_bytes(df))).first()[0])


def row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    n_bytes = F.lit(FIELD_BYTES * (1 + len(df.columns))).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            n_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            n_bytes += FIELD_BYTES * F.coalesce(F.array_size(field.name), F.lit(0))
    return n_bytes


def materialize(df: DataFrame) -> Measured:
    """Checkpoint an aggregate so that later steps don't rescan its input, and estimate its size."""
    return measure(checkpoint(df))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that the number of sketches to merge doesn't grow with the table."""
    return df.coalesce(_MAX_SKETCH_TASKS)


def task_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(ROWS_PER_TASK)))


def repartition_by_row_limit(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition by ``key`` as needed to bound the rows per task, given the estimated row count ``n_rows``.

    Grouping by that key then needs no further shuffle, and never sorts or hashes a whole input split.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(n_rows / task_row_limit(spark))
    return (
        df.repartition(max(n_partitions, spark.sparkContext.defaultParallelism), key)
        if n_partitions > 1
        else df
    )


def parameter_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(PARAMETERS_SETTING, str(MAX_PARAMETERS)))


def collect_parameters(df: DataFrame, description: str) -> list[Row]:
    """Collect settings or model parameters to the driver, raising ``ValueError`` if they exceed the limit."""
    max_rows = parameter_limit(df.sparkSession)
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Found more than {max_rows:,} {description}. If that is right, raise {PARAMETERS_SETTING}."
        )
    return rows
