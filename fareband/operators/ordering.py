"""Running totals and row numbers that scale to large groups.

A window function sorts each group in a single task. To avoid that, large tables are range
partitioned into blocks. Each block is summed independently, and only the per-block sums go through
a group-wide window to compute each block's starting offset.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareband.functions.values import array_literal
from fareband.operators.sizing import Measured, checkpoint
from fareband.session import temporary_path

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def running_totals(
    table: Measured,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str] = ("n",),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the preceding rows in the group, and ``<weight>_total``.

    ``order_by`` must be unique within each group, as it is in a value counts table.
    """
    if table.is_small:
        return _windowed_totals(table.frame, keys, order_by, weights)

    # Range boundaries are sampled, so checkpoint the blocks to keep them consistent across both uses.
    partitioned = table.frame.repartitionByRange(*keys, *order_by)
    blocks = checkpoint(
        partitioned.withColumn(
            "_block", F.struct(*keys, F.spark_partition_id().alias("_no"))
        )
    )
    block_sums = blocks.groupBy("_block").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = _windowed_totals(
        block_sums, [f"_block.{key}" for key in keys], ["_block._no"], weights
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    prefix_sums = {
        f"{w}_before": F.col(f"{w}_before") + _sum_before(w, block_window)
        for w in weights
    }
    return (
        blocks.join(offsets.drop(*weights).hint("merge"), "_block")
        .withColumns(prefix_sums)
        .drop("_block")
    )


def number_rows(
    table: Measured,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_by`` must not have ties."""
    weighted = table.narrowed(table.frame.withColumn("_one", F.lit(1)))
    numbered = running_totals(weighted, keys, order_by, ["_one"])
    return numbered.select(*table.frame.columns, F.col("_one_before").alias(output_col))


def with_sort_position(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number to a materialized table, in ascending order, with one shuffle.

    Ties are broken by each row's position in its source file. This also avoids skew by letting rows
    with the same sort key span multiple blocks.
    """
    spark = df.sparkSession
    blocks = (
        df.withColumn("_place", F.monotonically_increasing_id())
        .repartitionByRange(*order_by, "_place")
        .sortWithinPartitions(*order_by, "_place")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_block"),
            (F.monotonically_increasing_id() % 2**_POSITION_BITS).alias("_in_block"),
        )
    )
    # Write to Parquet so that block sizes can be counted without reading full rows.
    temp_path = temporary_path(spark)
    blocks.write.parquet(temp_path)
    stored = spark.read.schema(blocks.schema).parquet(temp_path)

    # Collects one row per shuffle partition, regardless of table size.
    block_sizes = dict(stored.groupBy("_block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    position = array_literal(list(offsets), "array<bigint>")[F.col("_block")] + F.col(
        "_in_block"
    )
    return stored.select(position.alias(output_col), *df.columns)


def _windowed_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(_sum_before(weight, window).alias(f"{weight}_before") for weight in weights),
        *(
            F.sum(weight).over(unbounded_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )


def _sum_before(weight: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - F.col(weight)
