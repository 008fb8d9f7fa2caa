"""A classifier bundled with its feature encoding, so that it can score raw offers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareband.models.catalog import Model, load_model
from fareband.models.tally import Tally
from fareband.operators.encoding import Encoding, OfferProfile
from fareband.schemas import ENCODED_COLUMNS


@dataclass(frozen=True)
class OfferModel:
    encoding: Encoding
    classifier: Model

    @classmethod
    def fit(
        cls, offers: DataFrame, fit_classifier: Callable[[Tally], Model]
    ) -> "OfferModel":
        """Fit category codes, bucket boundaries and a classifier on encodable offers, in two scans."""
        encoding = OfferProfile.of(offers).encoding()
        return cls(encoding, fit_classifier(Tally.of(encoding.apply(offers))))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "OfferModel":
        return cls(Encoding.load(spark, model_dir), load_model(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.encoding.save(spark, model_dir)
        self.classifier.save(spark, model_dir)

    def predict(self, offers: DataFrame, key_col: str) -> DataFrame:
        """Return one row per ``key_col`` value, with the actual price band as ``label`` and the model's ``prediction``.

        Rows with the same key must be exact duplicates. Missing and unseen values activate no slot, so every offer
        gets a prediction; ``label`` is null if there is no valid price.
        """
        encoded_df = (
            self.encoding.apply(offers).select(key_col, *ENCODED_COLUMNS).distinct()
        )
        return self.classifier.predict(encoded_df).select(
            key_col, "label", "prediction"
        )
