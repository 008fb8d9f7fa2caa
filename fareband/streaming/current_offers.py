"""An incrementally updated table of the offers whose latest version is clean."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions.rules import is_clean
from fareband.operators.layers import LayeredTable
from fareband.operators.versions import newest_versions
from fareband.schemas import OFFER_COLUMNS
from fareband.sources.outputs import OutputDir


@dataclass(frozen=True)
class CurrentOffers:
    """Current offers, stored in the output ``name`` with one layer per micro-batch."""

    out: OutputDir
    name: str

    def upsert(self, batch_df: DataFrame) -> None:
        """Idempotently apply a batch of offer versions as inserts, updates and deletes.

        A version that isn't clean is written as a tombstone (a row with a null ``offer``), which
        prevents older versions from restoring the offer.
        """
        offer = F.when(is_clean(), F.struct(*OFFER_COLUMNS))
        updates_df = batch_df.select(
            "id", "insert_date", "feed_seq", offer.alias("offer")
        )
        LayeredTable.latest(self.out, self.name).with_layer(
            newest_versions(updates_df), weight=1
        )

    def read(self) -> DataFrame:
        """Return the latest version of each offer, excluding tombstones."""
        current_df = LayeredTable(
            self.out, self.name, self.out.require(self.name)
        ).current()
        return current_df.filter(F.col("offer").isNotNull()).select(
            "id", "feed_seq", "offer.*"
        )
