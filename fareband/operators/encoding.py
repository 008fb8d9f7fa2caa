"""Encode offers into the category codes and bands used as model input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fareband.functions.values import utc_timestamp
from fareband.operators.bands import BandCuts
from fareband.operators.codes import CodeBook
from fareband.operators.counts import value_counts
from fareband.operators.histogram import histogram
from fareband.operators.quantiles import column_quantiles
from fareband.operators.sizing import Measured, materialize
from fareband.schemas import BANDS, CATEGORY_COLUMNS
from fareband.sources.tables import create_dataframe, read_table, table_path


@dataclass(frozen=True)
class Encoding:
    """A feature encoding: category codes and the corresponding band cut points."""

    codes: CodeBook
    cuts: BandCuts

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        """Load ``code_book`` and ``band_cuts`` from the input tables or from a folder written by ``save``."""
        return cls(
            CodeBook.from_table(read_table(spark, folder, "code_book")),
            BandCuts.load(spark, folder),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.codes.entries.frame.write.parquet(table_path(folder, "code_book"))
        self.cuts.save(spark, folder)

    def apply(self, offers_df: DataFrame) -> DataFrame:
        """Add the code and band columns. Unknown or invalid values are encoded as null."""
        return self.codes.encode(self.cuts.apply(offers_df))

    def apply_with_spare_codes(self, offers_df: DataFrame) -> DataFrame:
        """Like ``apply``, but null and unknown categories fall back to their column's next unused code."""
        return self.codes.encode_with_spare_code(self.cuts.apply(offers_df))


@dataclass(frozen=True)
class OfferProfile:
    """The value counts and quantiles needed to fit an encoding, computed from one scan of the offers."""

    counts: Measured
    quantiles: dict[str, list[float]]

    @classmethod
    def of(
        cls,
        offers_df: DataFrame,
        columns: tuple[str, ...] = (*CATEGORY_COLUMNS, *BANDS),
    ) -> "OfferProfile":
        """Profile the offers. Prices and durations must be finite if included in ``columns``."""
        counts = materialize(value_counts(offers_df, columns))
        bands = {column: BANDS[column] for column in columns if column in BANDS}
        return cls(counts, column_quantiles(counts, bands))

    def cuts(self) -> BandCuts:
        return BandCuts.from_quantiles(self.quantiles)

    def encoding(self) -> Encoding:
        return Encoding(CodeBook.from_counts(self.counts), self.cuts())

    def price_histogram(self) -> DataFrame:
        """Return the price histogram, with the price quantiles as markers."""
        return histogram(self.counts.frame, "price", self.quantiles["price"])

    def price_marks(self) -> DataFrame:
        """Return the price quantiles used as histogram markers."""
        markers = enumerate(self.quantiles["price"], start=1)
        return create_dataframe(
            self.counts.frame.sparkSession, markers, "cut_no int, price double"
        )


def with_timestamps(offers_df: DataFrame) -> DataFrame:
    """Parse ``departure`` and ``arrival`` as timestamps unless they already have that type."""
    columns_to_parse = [
        name
        for name in ("departure", "arrival")
        if offers_df.schema[name].dataType != TimestampType()
    ]
    return offers_df.withColumns(
        {name: utc_timestamp(F.col(name).cast("string")) for name in columns_to_parse}
    )
