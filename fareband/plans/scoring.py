"""Batch inference on offers not seen during training."""

from pyspark.sql import DataFrame, SparkSession

from fareband.functions.rules import (
    has_features,
    has_modelled_fare,
    has_usable_price,
    is_encodable,
)
from fareband.models.logistic import fit_logistic
from fareband.models.offer_model import OfferModel
from fareband.models.trees import fit_decision_tree
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_offers, read_table


def score_feed_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reuse_model: bool = False
) -> DataFrame:
    """Fit and save an encoding and decision tree on the stored offers, then reload them to score a feed batch.

    With ``reuse_model``, skip training and use the model saved by a previous run.
    """
    out = OutputDir(spark, output_dir)
    if not reuse_model:
        fitted_model = OfferModel.fit(
            read_offers(spark, data_dir).filter(is_encodable()), fit_decision_tree
        )
        with out.new_version("offer_model") as model_path:
            fitted_model.save(spark, model_path)

    model = OfferModel.load(spark, out.require("offer_model").path)
    feed = read_table(spark, data_dir, "offer_feed").filter(has_modelled_fare())
    out.write("feed_predictions", model.predict(feed, "feed_seq"))
    return out.read("feed_predictions")


def predict_unpriced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the band of Flexible offers with no valid price, using logistic regression trained on the priced ones."""
    offers = read_offers(spark, data_dir).filter(has_modelled_fare() & has_features())
    model = OfferModel.fit(offers.filter(has_usable_price()), fit_logistic)
    return model.predict(offers.filter(~has_usable_price()), "id").drop("label")


JOBS = (score_feed_with_saved_model, predict_unpriced_offers)
