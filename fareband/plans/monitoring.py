"""Performance metrics for the deployed models, computed from their prediction log.

Log entries are deduplicated after being projected to the columns that a report needs, so only
those columns are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareband.functions.rules import is_filled
from fareband.functions.values import total
from fareband.operators.counts import count_by, share_within
from fareband.operators.ordering import running_totals
from fareband.operators.sizing import materialize
from fareband.schemas import PRICE_BANDS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_table

_CONFIDENCE_BINS = 10

# A probability of exactly 0 for the true band would make the log loss infinite.
_LEAST_CHANCE = 1e-15


def logged_model_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each model's correct, incorrect and unscorable log entries, and write the accuracy table."""
    entries = _deduplicate_log(
        read_table(spark, data_dir, "prediction_log"), _is_correct().alias("is_right")
    )
    counts = entries.groupBy("model_name").agg(
        F.count_if("is_right").alias("n_right"),
        F.count_if(~F.col("is_right")).alias("n_wrong"),
        F.count_if(F.isnull("is_right")).alias("n_unscored"),
    )
    accuracy = F.try_divide("n_right", F.col("n_right") + F.col("n_wrong"))
    out = OutputDir(spark, output_dir)
    out.write_csv("logged_model_accuracy", counts.withColumn("accuracy", accuracy))
    return out.read("logged_model_accuracy")


def band_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix over the price bands."""
    return _confusion_counts(spark, data_dir).withColumn(
        "share_of_label", share_within("model_name", "label")
    )


def band_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and mean absolute error (in bands) for each model and price band."""
    absolute_error = F.abs(F.col("prediction").cast("long") - F.col("label"))
    cells = _confusion_counts(spark, data_dir).withColumn("off", absolute_error)
    # Each confusion matrix cell contributes twice: to its true band and to its predicted band.
    unpivoted = cells.unpivot(
        ["model_name", "n", "off"], ["label", "prediction"], "role", "band"
    )

    n, is_label = F.col("n"), F.col("role") == "label"
    n_true = total(F.when(is_label, n))
    n_predicted = total(F.when(~is_label, n))
    true_positives = total(F.when(is_label & (F.col("off") == 0), n))
    return unpivoted.groupBy("model_name", "band").agg(
        n_true.alias("n_true"),
        n_predicted.alias("n_predicted"),
        F.try_divide(true_positives, n_predicted).alias("band_precision"),
        F.try_divide(true_positives, n_true).alias("band_recall"),
        (2 * true_positives / (n_true + n_predicted)).alias("f1"),
        F.try_divide(F.sum(F.when(is_label, n * F.col("off"))), n_true).alias(
            "mean_bands_off"
        ),
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the calibration of the logged probabilities, reporting accuracy and log loss per confidence bin.

    Only entries with a prediction, a known band as label and a complete array of valid probabilities are used.
    """
    log = read_table(spark, data_dir, "prediction_log")
    entries = _deduplicate_log(
        log.filter(_has_valid_probabilities()),
        F.array_max("probability").alias("confidence"),
        F.get("probability", "label").alias("chance_of_label"),
        _is_correct().cast("int").alias("is_right"),
    )
    bin_no = F.least(
        F.floor(_CONFIDENCE_BINS * F.col("confidence")), F.lit(_CONFIDENCE_BINS - 1)
    )
    return entries.groupBy("model_name", bin_no.cast("int").alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("is_right").alias("accuracy"),
        F.avg(-F.ln(F.greatest("chance_of_label", F.lit(_LEAST_CHANCE)))).alias(
            "log_loss"
        ),
    )


def band_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest area under the ROC curve (AUC) for each model and price band.

    AUC is the fraction of positive/negative pairs in which the positive entry has the higher probability for
    the band; ties count as half. It is null if there are no such pairs. It is derived from running totals over
    the distinct probabilities, so no pairs are materialized. Uses the same entries as ``probability_calibration``.
    """
    log = read_table(spark, data_dir, "prediction_log").filter(
        _has_valid_probabilities()
    )
    is_positive = F.col("label") == F.col("band")
    counts = (
        _deduplicate_log(log, "label", "probability")
        .select(
            "model_name", "label", F.posexplode("probability").alias("band", "chance")
        )
        .groupBy("model_name", "band", "chance")
        .agg(
            F.count_if(is_positive).alias("n_true"),
            F.count_if(~is_positive).alias("n_other"),
        )
    )
    cumulative_counts = running_totals(
        materialize(counts), ["model_name", "band"], ["chance"], ["n_other"]
    )
    fraction_negatives_below = F.try_divide(
        F.col("n_other_before") + F.col("n_other") / 2, "n_other_total"
    )
    return cumulative_counts.groupBy("model_name", "band").agg(
        F.sum("n_true").alias("n_true"),
        F.sum("n_other").alias("n_other"),
        F.try_divide(
            F.sum(F.col("n_true") * fraction_negatives_below), F.sum("n_true")
        ).alias("roc_area"),
    )


def worst_predicted_routes(
    spark: SparkSession, data_dir: str, *, routes: int = 10
) -> DataFrame:
    """Rank the routes with the most misclassifications for each model."""
    log = read_table(spark, data_dir, "prediction_log")
    complete_entries = log.filter(
        is_filled("label", "prediction", "origin", "destination")
    )
    counts = (
        _deduplicate_log(
            complete_entries, "origin", "destination", _is_correct().alias("is_right")
        )
        .groupBy("model_name", "origin", "destination")
        .agg(F.count("*").alias("n"), F.count_if(~F.col("is_right")).alias("n_wrong"))
        .filter(F.col("n_wrong") > 0)
    )
    # The rank filter lets Spark keep only each task's top N routes per model before the window shuffle.
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("n_wrong"), "origin", "destination"
    )
    return counts.select(
        "model_name",
        F.row_number().over(rank_window).alias("place"),
        *("origin", "destination", "n", "n_wrong"),
        ((F.col("n") - F.col("n_wrong")) / F.col("n")).alias("accuracy"),
    ).filter(F.col("place") <= routes)


def majority_vote_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' latest predictions for each case by majority vote, breaking ties by lowest band."""
    vote_counts = count_by(
        _latest_predictions(spark, data_dir), "case_id", "prediction"
    )
    return vote_counts.groupBy("case_id").agg(
        F.min_by("prediction", F.struct(-F.col("n"), "prediction")).alias("prediction"),
        F.max("n").cast("int").alias("n_votes"),
        F.sum("n").cast("int").alias("n_models"),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models pairwise on shared cases: how often they agree, and how often only one is correct.

    Cases with identical votes are aggregated first, so model pairs are generated once per distinct
    vote pattern. The query plan is the same for any number of models.
    """
    vote = F.struct("model_name", "prediction", _is_correct().alias("is_right"))
    votes = F.sort_array(F.collect_list(vote)).alias("votes")
    cases = _latest_predictions(spark, data_dir).groupBy("case_id").agg(votes)
    pairs = (
        count_by(cases, "votes")
        .select("n", "votes", F.posexplode("votes").alias("place", "b"))
        .withColumn("a", F.explode(F.slice("votes", 1, F.col("place"))))
    )

    def count_cases_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("n")))

    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.sum("n").alias("n_cases"),
        count_cases_where(F.col("a.prediction") == F.col("b.prediction")).alias(
            "n_same"
        ),
        count_cases_where(F.col("a.is_right") & ~F.col("b.is_right")).alias(
            "only_a_right"
        ),
        count_cases_where(F.col("b.is_right") & ~F.col("a.is_right")).alias(
            "only_b_right"
        ),
    )


def _is_correct() -> Column:
    """Return whether the prediction matches the label, or null if either is missing."""
    return F.col("label") == F.col("prediction")


def _has_valid_probabilities() -> Column:
    is_valid_array = (F.size("probability") == PRICE_BANDS) & F.forall(
        "probability", lambda p: p.between(0, 1)
    )
    return (
        is_filled("prediction")
        & F.col("label").between(0, PRICE_BANDS - 1)
        & is_valid_array
    )


def _deduplicate_log(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select("log_id", "model_name", *columns).distinct()


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log").filter(
        is_filled("label", "prediction")
    )
    return count_by(
        _deduplicate_log(log, "label", "prediction"),
        "model_name",
        "label",
        "prediction",
    )


def _latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log entry with a non-null prediction for each case and model."""
    log = read_table(spark, data_dir, "prediction_log").filter(is_filled("prediction"))
    latest = (
        F.max_by(column, "log_id").alias(column) for column in ("prediction", "label")
    )
    return log.groupBy("case_id", "model_name").agg(*latest)


JOBS = (
    logged_model_accuracy,
    band_confusion_matrix,
    band_precision_recall,
    probability_calibration,
    band_roc_areas,
    worst_predicted_routes,
    majority_vote_bands,
    model_agreement,
)
