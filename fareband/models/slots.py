"""One-hot feature layout: one binary *slot* per category code of each feature column."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.operators.encoding import Encoding
from fareband.schemas import CODE_COLUMNS, FEATURE_COLUMNS


def nominal(values: Column, name: str, n_values: int) -> Column:
    """Attach nominal metadata for values 0 to ``n_values - 1``, so MLlib skips a scan to infer the cardinality."""
    return values.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
    )


@dataclass(frozen=True)
class SlotLayout:
    """Feature vector layout with one block of slots per column, in order. Code ``c`` activates slot ``c`` of its block.

    Null and out-of-range codes activate no slot.
    """

    widths: Mapping[str, int]

    @classmethod
    def below_largest(cls, max_codes: Mapping[str, int | None]) -> "SlotLayout":
        """Drop each column's largest code as the reference category, since the other slots imply it."""
        return cls({column: max(code or 0, 0) for column, code in max_codes.items()})

    @classmethod
    def of(cls, encoded_df: DataFrame) -> "SlotLayout":
        max_codes = encoded_df.agg(
            *(F.max(column).alias(column) for column in FEATURE_COLUMNS)
        ).first()
        return cls.below_largest(max_codes.asDict())

    @classmethod
    def for_all_codes(cls, encoding: Encoding) -> "SlotLayout":
        """Assign a slot to every code and duration bucket of an encoding, so only unknown values are all zeros."""
        widths = {
            CODE_COLUMNS[column]: n_codes
            for column, n_codes in encoding.codes.next_codes().items()
        }
        return cls({**widths, "duration_buckets": encoding.cuts.n_bands("duration")})

    @property
    def size(self) -> int:
        return sum(self.widths.values())

    @property
    def blocks(self) -> dict[str, range]:
        """The range of slot indices for each column."""
        ends = accumulate(self.widths.values())
        return {
            column: range(end - width, end)
            for (column, width), end in zip(self.widths.items(), ends)
        }

    @property
    def names(self) -> list[tuple[str, int]]:
        """The column and code of every slot."""
        return [
            (column, code)
            for column, width in self.widths.items()
            for code in range(width)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``(slot, column_name, code)`` row per slot."""
        block_dfs = (
            spark.range(len(block), numPartitions=1).select(
                (F.col("id") + block.start).cast("int").alias("slot"),
                F.lit(column).alias("column_name"),
                F.col("id").cast("int").alias("code"),
            )
            for column, block in self.blocks.items()
        )
        return reduce(DataFrame.union, block_dfs)

    def slot_of(self, column: str) -> Column:
        """Return the slot index for a row's code in this column, or null if the code has no slot."""
        block = self.blocks[column]
        return F.when(
            F.col(column).between(0, len(block) - 1), F.col(column) + block.start
        )

    def set_slots(self) -> Column:
        """Return a row's active slot indices in ascending order."""
        # Unlike array_compact, array_remove supports codegen.
        slots = (F.coalesce(self.slot_of(column), F.lit(-1)) for column in self.widths)
        return F.array_remove(F.array(*slots), -1)

    def with_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Add the slots as a sparse MLlib vector column named ``features``."""
        # MLlib does not accept empty vectors, so an empty layout gets a placeholder slot that is always zero.
        widths = {column: width for column, width in self.widths.items() if width} or {
            FEATURE_COLUMNS[0]: 1
        }
        code_cols = [f"_{column}" for column in widths]
        vector_cols = [f"_{column}_slots" for column in widths]
        # OneHotEncoder drops the last category, so map null and unknown codes to it.
        bounded_codes = (
            nominal(
                F.when(self.slot_of(column).isNull(), width).otherwise(F.col(column)),
                name,
                width + 1,
            )
            for (column, width), name in zip(widths.items(), code_cols)
        )
        df = encoded_df.select("*", *bounded_codes)
        df = (
            OneHotEncoder(inputCols=code_cols, outputCols=vector_cols)
            .fit(df)
            .transform(df)
        )
        return (
            VectorAssembler(inputCols=vector_cols, outputCol="features")
            .transform(df)
            .drop(*code_cols, *vector_cols)
        )
