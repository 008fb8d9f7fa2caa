"""Streaming jobs for model training, scoring and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.rules import has_modelled_fare, is_filled
from fareband.functions.values import utc_date
from fareband.models.catalog import load_model
from fareband.models.naive_bayes import SlotCounts, count_slots, fit_naive_bayes
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.operators.codes import CodeBook
from fareband.operators.encoding import Encoding
from fareband.schemas import CODE_COLUMNS, DURATION_BANDS
from fareband.sources.outputs import OutputDir
from fareband.sources.tables import read_table
from fareband.streaming.runner import FILES_PER_BATCH, Sink, read_table_stream

_WINDOW_DAYS = 7


def stream_score_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Predict the price band of incoming Flexible offers, using the saved code book and band boundaries.

    A naive Bayes model is fitted to ``coded_offers`` and saved before the stream first starts, so
    restarts reuse the same model.
    """
    out = OutputDir(spark, output_dir)
    if out.latest("scoring_model") is None:
        with out.new_version("scoring_model") as model_dir:
            fit_naive_bayes(Tally.of(read_table(spark, data_dir, "coded_offers"))).save(
                spark, model_dir
            )
    model = load_model(spark, out.require("scoring_model").path)

    offers_df = read_table_stream(
        spark, data_dir, "offer_feed", files_per_batch
    ).filter(has_modelled_fare())
    scored_df = model.predict(Encoding.load(spark, data_dir).apply(offers_df))
    predictions_df = scored_df.select("feed_seq", "id", "prediction", "confidence")
    return Sink(out, "streamed_predictions", interval).append(predictions_df)


def stream_train_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update naive Bayes parameters from a stream of encoded offers.

    The maximum codes in a stream are not known in advance, so the feature slot layout comes from the
    code book. The streaming state holds one count per label and slot.
    """
    next_codes = CodeBook.from_table(
        read_table(spark, data_dir, "code_book")
    ).next_codes()
    cardinalities = {**next_codes, "duration_buckets": DURATION_BANDS}
    layout = SlotLayout.below_largest(
        {column: n - 1 for column, n in cardinalities.items()}
    )

    encoded_df = read_table_stream(spark, data_dir, "coded_offers", files_per_batch)
    train_df = encoded_df.withColumnsRenamed(
        {code_column: column for column, code_column in CODE_COLUMNS.items()}
    )

    def build_parameter_table(counts_df: DataFrame) -> DataFrame:
        return SlotCounts.from_table(counts_df, layout).parameter_table(spark).drop("k")

    sink = Sink(OutputDir(spark, output_dir), "streamed_naive_bayes", interval)
    return sink.replace(
        count_slots(train_df.withColumn("n", F.lit(1)), layout), build_parameter_table
    )


def stream_weekly_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Monitor each deployed model's accuracy over seven-day sliding windows starting at each UTC midnight.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every ``log_id``. Entries
    are aggregated by day first, so only the daily totals are exploded into their seven windows.
    """
    log_df = read_table_stream(spark, data_dir, "prediction_log", files_per_batch)
    is_correct = F.col("label") == F.col("prediction")
    daily = (
        log_df.filter(is_filled("label", "prediction", "scored_at"))
        .select(
            "log_id",
            "model_name",
            utc_date("scored_at").alias("day"),
            is_correct.alias("is_right"),
        )
        .dropDuplicates(["log_id"])
        .groupBy("model_name", "day")
        .agg(F.count("*").alias("n"), F.count_if("is_right").alias("n_right"))
    )
    return Sink(
        OutputDir(spark, output_dir), "weekly_model_accuracy", interval
    ).replace(daily, _rolling_weekly_accuracy)


def _rolling_weekly_accuracy(daily: DataFrame) -> DataFrame:
    window_starts = F.sequence(F.date_sub("day", _WINDOW_DAYS - 1), "day")
    return (
        daily.withColumn("first_day", F.explode(window_starts))
        .groupBy("model_name", "first_day")
        .agg(F.sum("n").alias("n"), (F.sum("n_right") / F.sum("n")).alias("accuracy"))
    )


JOBS = (stream_score_offers, stream_train_naive_bayes, stream_weekly_model_accuracy)
