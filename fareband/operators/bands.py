"""Cut points for price bands and duration buckets."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.rules import has_usable_price
from fareband.functions.values import array_literal, assign_band
from fareband.operators.sizing import collect_parameters
from fareband.schemas import BANDS
from fareband.sources.tables import create_dataframe, read_table, table_path

# Increment that separates duplicate price cuts; smaller than any difference between real prices.
PRICE_CUT_STEP = 0.0001


def make_cuts_unique(quantiles: Sequence[float]) -> list[float]:
    """Increment duplicate quantiles until unique, so that every band keeps its number even if it is empty."""
    cuts: list[float] = []
    for cut in quantiles:
        while cut in cuts:
            cut = max(cut + PRICE_CUT_STEP, math.nextafter(cut, math.inf))
        cuts.append(cut)
    return cuts


@dataclass(frozen=True)
class BandCuts:
    """Inclusive lower bounds of the ``price`` and ``duration`` bands, keyed by band number. Band 0 has none."""

    cuts: Mapping[str, Mapping[int, float]]

    @classmethod
    def from_quantiles(cls, quantiles: Mapping[str, Sequence[float]]) -> "BandCuts":
        """Build cuts from quantiles, incrementing duplicate price cuts and dropping duplicate duration cuts."""
        unique_cuts = {
            "price": make_cuts_unique(quantiles.get("price", ())),
            "duration": sorted(set(quantiles.get("duration", ()))),
        }
        return cls(
            {
                column: dict(enumerate(cuts, start=1))
                for column, cuts in unique_cuts.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BandCuts":
        """Load the cut points from the ``band_cuts`` table."""
        rows = collect_parameters(read_table(spark, folder, "band_cuts"), "band limits")
        return cls(
            {
                name: {row.cut_no: row.cut for row in rows if row.column_name == name}
                for name in BANDS
            }
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (column, *cut) for column, cuts in self.cuts.items() for cut in cuts.items()
        ]
        cuts_df = create_dataframe(
            spark, rows, "column_name string, cut_no int, cut double"
        )
        cuts_df.write.parquet(table_path(folder, "band_cuts"))

    def n_bands(self, column: str) -> int:
        return len(self.cuts[column]) + 1

    def label(self) -> Column:
        """Return an offer's price band, or null if it has no usable price."""
        return F.when(
            has_usable_price(), assign_band("price", self.cuts["price"].values())
        )

    def duration_bucket(self) -> Column:
        """Return an offer's duration bucket, or null if it has no finite duration."""
        return assign_band("duration", self.cuts["duration"].values())

    def apply(self, offers_df: DataFrame) -> DataFrame:
        """Add the ``label`` and ``duration_buckets`` columns."""
        return offers_df.withColumns(
            {"label": self.label(), "duration_buckets": self.duration_bucket()}
        )

    def lower_limit(self, column: str, band: Column) -> Column:
        """Return a band's lower bound, or null if it has no cut point."""
        band_numbers = array_literal(list(self.cuts[column]), "array<bigint>")
        lower_bounds = array_literal(list(self.cuts[column].values()), "array<double>")
        return F.try_element_at(
            F.map_from_arrays(band_numbers, lower_bounds), band.cast("long")
        )
