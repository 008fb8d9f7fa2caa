"""Model promotion: retrain on a new feed batch, and deploy the candidate only if it outperforms the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import TRAIN_FRACTION, hash_bucket, is_within_fraction
from fareband.functions.rules import is_encodable
from fareband.functions.values import total
from fareband.models.naive_bayes import SlotCounts, count_slots
from fareband.models.offer_model import OfferModel
from fareband.models.slots import SlotLayout
from fareband.operators.bands import BandCuts
from fareband.operators.codes import CodeBook
from fareband.operators.counts import count_by, value_counts
from fareband.operators.encoding import Encoding
from fareband.operators.sizing import checkpoint, materialize
from fareband.operators.versions import version_order
from fareband.schemas import CATEGORY_COLUMNS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import create_dataframe, read_offers, read_table

COMPARISON = "model_comparison"
DEPLOYMENT = "deployed_model"

_SCORE_COLUMNS = "model_version string, n_train bigint, n_test bigint, n_correct bigint, deployed boolean"


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain naive Bayes with a feed batch, and deploy it only if it beats the current model on held-out new offers.

    The current model is trained on the stored offers. Both models are saved under ``offer_models`` and reloaded
    for evaluation. The deployment is switched last, so a failed run leaves a complete model deployed.
    """
    out = OutputDir(spark, output_dir)
    cuts = BandCuts.load(spark, data_dir)
    cases = _cases_by_role(
        read_offers(spark, data_dir), read_table(spark, data_dir, "offer_feed"), cuts
    )
    counts = dict(cases.groupBy("role").sum("n").collect())
    n_correct = {}
    for name in ("current", "candidate"):
        with out.new_version(f"offer_models/{name}") as model_path:
            _fit(cases.filter(F.col("role") == name), cuts).save(spark, model_path)
        if out.latest(DEPLOYMENT) is None:
            _deploy(out, name)
        n_correct[name] = _count_correct(
            OfferModel.load(spark, model_path), cases.filter(F.col("role") == "test")
        )

    best_model = (
        "candidate" if n_correct["candidate"] > n_correct["current"] else "current"
    )
    rows = [
        (name, counts.get(name, 0), counts.get("test", 0), n, name == best_model)
        for name, n in n_correct.items()
    ]
    out.write_csv(COMPARISON, create_dataframe(spark, rows, _SCORE_COLUMNS))
    _deploy(out, best_model)
    return out.read(COMPARISON)


def load_deployed_model(out: OutputDir) -> OfferModel:
    """Load the model deployed by ``retrain_and_promote_model``."""
    return OfferModel.load(
        out.spark, f"{out.path}/{out.read(DEPLOYMENT).first().folder}"
    )


def _deploy(out: OutputDir, name: str) -> None:
    model_path = f"offer_models/{name}/{out.require(f'offer_models/{name}').name}"
    out.write_csv(
        DEPLOYMENT,
        create_dataframe(
            out.spark, [(name, model_path)], "model_version string, folder string"
        ),
    )


def _cases_by_role(existing: DataFrame, feed: DataFrame, cuts: BandCuts) -> DataFrame:
    """Count encodable offers by categories, bands and ``role`` (``current``/``candidate`` training set or ``test``)."""
    case = F.when(
        is_encodable(), F.struct(*CATEGORY_COLUMNS, "duration_buckets", "label")
    )
    versions = cuts.apply(
        existing.unionByName(feed, allowMissingColumns=True)
    ).withColumn("case", case)
    is_existing = F.isnull("feed_seq")
    offers = versions.groupBy("id").agg(
        F.bool_or(is_existing).alias("was_stored"),
        F.max(F.when(is_existing, F.col("case"))).alias("before"),
        F.max_by("case", version_order()).alias("after"),
    )
    latest_role = F.when(
        F.col("was_stored") | is_within_fraction(hash_bucket("id"), TRAIN_FRACTION),
        "candidate",
    ).otherwise("test")
    stacked = offers.select(
        F.stack(F.lit(2), F.lit("current"), "before", latest_role, "after").alias(
            "role", "case"
        )
    )
    cases = stacked.dropna().select("role", "case.*")
    return checkpoint(count_by(cases, *cases.columns))


def _fit(train_cases: DataFrame, cuts: BandCuts) -> OfferModel:
    encoding = Encoding(
        CodeBook.from_counts(materialize(value_counts(train_cases, CATEGORY_COLUMNS))),
        cuts,
    )
    layout = SlotLayout.for_all_codes(encoding)
    counts = SlotCounts.from_table(
        count_slots(encoding.codes.encode(train_cases), layout), layout
    )
    return OfferModel(encoding, counts.fit_seen_slots())


def _count_correct(model: OfferModel, test_cases: DataFrame) -> int:
    predictions = model.classifier.predict(model.encoding.codes.encode(test_cases))
    return (
        predictions.filter(F.col("prediction") == F.col("label"))
        .agg(total("n"))
        .first()[0]
    )


JOBS = (retrain_and_promote_model,)
