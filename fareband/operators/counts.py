"""Value counts for multiple columns in a single scan.

Partial aggregation runs before the shuffle, so even a heavily skewed value is shuffled as only one
row per task. Category codes, quantiles and histograms are all derived from these counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from fareband.operators.ordering import number_rows
from fareband.operators.sizing import materialize
from fareband.schemas import CATEGORY_COLUMNS

VALUE_TYPES = {
    "text_value": "string",
    "time_value": "timestamp",
    "number_value": "double",
}


def value_column(data_type: DataType) -> str:
    """Return the name of the ``value_counts`` column that holds values of this type."""
    match data_type:
        case StringType():
            return "text_value"
        case TimestampType():
            return "time_value"
        case NumericType():
            return "number_value"
    raise TypeError(f"Values of type {data_type.simpleString()} cannot be counted.")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` per ``column_name`` and value, with the value in the matching ``VALUE_TYPES`` column.

    Null is counted as a distinct value, with all three value columns null.
    """
    stack_args = []
    for column in columns:
        target_column = value_column(df.schema[column].dataType)
        stack_args.append(F.lit(column))
        for name, value_type in VALUE_TYPES.items():
            stack_args.append(
                (F.col(column) if name == target_column else F.lit(None)).cast(
                    value_type
                )
            )
    unpivoted_df = df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", *VALUE_TYPES)
    )
    return count_by(unpivoted_df, *unpivoted_df.columns)


def numbered_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with an ``id`` that indexes each column's values from 0 by descending frequency."""
    counts = materialize(value_counts(df, columns))
    indexed_df = number_rows(counts, ["column_name"], [F.desc("n"), *VALUE_TYPES], "id")
    return indexed_df.select("column_name", *VALUE_TYPES, "id", "n")


def unpivot_categories(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the category columns into ``column_name`` and ``category``, keeping ``id_columns``."""
    return df.unpivot(
        list(id_columns), list(CATEGORY_COLUMNS), "column_name", "category"
    )


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return each group's row count as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def share_within(*keys: str, count: str = "n") -> Column:
    """Return ``count`` as a fraction of its group total, or null if the total is 0. Intended for small groups."""
    return F.try_divide(count, F.sum(count).over(Window.partitionBy(*keys)))
