"""Category codes, stored in a lookup table to support columns of any cardinality."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions.values import lookup_column_setting, total
from fareband.operators.counts import unpivot_categories, count_by
from fareband.operators.lookups import join_lookup
from fareband.operators.ordering import number_rows
from fareband.operators.sizing import Measured, checkpoint, materialize, row_bytes
from fareband.schemas import CATEGORY_COLUMNS, CODE_COLUMNS


def index_by_frequency(counts: Measured) -> DataFrame:
    """Index the categories of a ``value_counts`` table from 0 by descending frequency, breaking ties by byte order."""
    categories_df = counts.frame.filter(F.col("text_value").isNotNull()).select(
        "column_name", F.col("text_value").alias("category"), "n"
    )
    indexed_df = number_rows(
        counts.narrowed(categories_df),
        ["column_name"],
        [F.desc("n"), "category"],
        "code",
    )
    return indexed_df.select("column_name", "category", F.col("code").cast("int"), "n")


@dataclass(frozen=True)
class CodeBook:
    """Exact-match lookup table with one ``code`` per ``column_name`` and ``category``.

    Size is tracked per column, so only high-cardinality columns require a shuffle join.
    """

    entries: Measured
    column_bytes: Mapping[str, int]

    @classmethod
    def from_counts(cls, counts: Measured) -> "CodeBook":
        return cls.from_table(checkpoint(index_by_frequency(counts).drop("n")))

    @classmethod
    def from_table(cls, df: DataFrame) -> "CodeBook":
        entries_df = df.select("column_name", "category", "code")
        row_size = row_bytes(entries_df)
        column_sizes = (
            total(F.when(F.col("column_name") == column, row_size))
            for column in CATEGORY_COLUMNS
        )
        n_bytes, *column_bytes = entries_df.agg(total(row_size), *column_sizes).first()
        return cls(
            Measured(entries_df, n_bytes), dict(zip(CATEGORY_COLUMNS, column_bytes))
        )

    def next_codes(self) -> dict[str, int]:
        """Return the next unused code (maximum + 1) for each category column."""
        entries_df = self.entries.frame.filter(
            F.col("column_name").isin(*CATEGORY_COLUMNS)
        )
        max_codes = dict(entries_df.groupBy("column_name").max("code").collect())
        return {column: max_codes.get(column, -1) + 1 for column in CATEGORY_COLUMNS}

    def encode(self, offers_df: DataFrame) -> DataFrame:
        """Add the four code columns. Null and unknown categories get a null code."""
        for column, code_column in CODE_COLUMNS.items():
            lookup_df = (
                self._entries_of(column)
                .select("category", "code")
                .toDF(column, code_column)
            )
            offers_df = join_lookup(
                offers_df, Measured(lookup_df, self.column_bytes[column]), [column]
            )
        return offers_df

    def encode_with_spare_code(self, offers_df: DataFrame) -> DataFrame:
        """Like ``encode``, but null and unknown categories fall back to their column's next unused code."""
        fallback_codes = {
            CODE_COLUMNS[column]: code for column, code in self.next_codes().items()
        }
        return self.encode(offers_df).fillna(fallback_codes)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the four category columns to encoded rows. If categories share a code, use the first in byte order."""
        for column, code_column in CODE_COLUMNS.items():
            lookup_df = (
                self._entries_of(column)
                .groupBy("code")
                .agg(F.min("category"))
                .toDF(code_column, column)
            )
            df = join_lookup(
                df, Measured(lookup_df, self.column_bytes[column]), [code_column]
            )
        return df

    def renumbered(self) -> "CodeBook":
        """Return a copy with each column's codes reindexed to be contiguous and unique."""
        indexed_df = number_rows(
            self.entries, ["column_name"], ["code", "category"], "place"
        )
        entries_df = indexed_df.select(
            "column_name", "category", F.col("place").cast("int").alias("code")
        )
        return replace(self, entries=self.entries.narrowed(checkpoint(entries_df)))

    def extended_by(self, offers_df: DataFrame) -> DataFrame:
        """Return the entries plus the offers' unknown categories, assigned new codes by descending frequency.

        ``is_new`` flags the added entries and ``n_feed`` is each category's count in the offers.
        """
        counts_df = count_by(
            unpivot_categories(offers_df).dropna(subset=["category"]),
            "column_name",
            "category",
        )
        merged_df = (
            self.entries.frame.unionByName(counts_df, allowMissingColumns=True)
            .groupBy("column_name", "category")
            .agg(F.max("code").alias("code"), total("n").alias("n_feed"))
            .withColumn("is_new", F.col("code").isNull())
        )
        order_by = [F.desc("n_feed"), "category"]
        indexed_df = number_rows(
            materialize(merged_df), ["column_name", "is_new"], order_by, "place"
        )
        new_code = lookup_column_setting(self.next_codes()) + F.col("place")
        code = F.coalesce("code", new_code).cast("int").alias("code")
        return indexed_df.select("column_name", "category", code, "is_new", "n_feed")

    def _entries_of(self, column: str) -> DataFrame:
        return self.entries.frame.filter(F.col("column_name") == column)
