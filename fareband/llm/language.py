"""Language identification using a classifier trained on labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareband.llm.classifier import TextClassifier, fit_classifier
from fareband.llm.ftrl import CharGrams

UNDETERMINED = "und"


def fit_language_model(
    train_df: DataFrame, *, rows_per_language: int = 2500
) -> TextClassifier:
    """Train a classifier to predict ``lang`` using only the character 1- to 3-grams of ``text``.

    Rows with a null ``lang`` or no letters are excluded. Frequencies are computed over all remaining rows, and
    weights are fitted on at most ``rows_per_language`` distinct texts per language. Languages are never dropped:
    exceeding the ``fareband.maxLabels`` setting raises an error.
    """
    examples = train_df.filter(_has_letter()).select(
        "text", F.col("lang").alias("label")
    )
    return fit_classifier(
        examples, CharGrams(orders=(1, 2, 3)), rows_per_label=rows_per_language
    )


def identify_language(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its probability.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no labels.
    Ties go to the language that sorts first. Rows are scored independently, so duplicates are preserved and empty
    input returns no rows. Existing ``lang_pred`` and ``score`` columns are overwritten; all others pass through.
    """
    scored = docs.select(
        F.struct("*").alias("row"),
        _has_letter().alias("has_letter"),
        model.posterior(F.col("text")).alias("chances"),
    )
    score = F.when(F.col("has_letter"), F.array_max("chances"))
    languages = F.lit(list(model.labels)).cast("array<string>")
    language = F.get(languages, F.array_position("chances", score).cast("int") - 1)
    with_language = F.col("row").withField(
        "lang_pred", F.coalesce(language, F.lit(UNDETERMINED))
    )
    return scored.select(
        with_language.withField("score", F.coalesce(score, F.lit(0.0))).alias("row")
    ).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: TextClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a probability of at least ``min_score``, leaving them unchanged.

    A model with no labels produces no scores, so in that case only texts without letters are dropped.
    """
    if not model.labels:
        return docs.filter(_has_letter())
    return docs.filter(
        _has_letter() & (F.array_max(model.posterior(F.col("text"))) >= min_score)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
