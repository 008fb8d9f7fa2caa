"""Holdout evaluation: fit a classifier on the training split and evaluate it on the test split."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.functions.lots import count_fractions_exceeded, is_within_fraction
from fareband.functions.values import total
from fareband.models.catalog import CLASSIFIERS, Classifier, Model
from fareband.models.tally import CASE_COLUMNS, Tally
from fareband.operators.lookups import join_lookup
from fareband.operators.sizing import checkpoint, measure
from fareband.session import map_concurrently


def accuracy(n_correct: int, n_rows: int) -> float | None:
    """Return the fraction of correct predictions, or None if there are no rows."""
    return n_correct / n_rows if n_rows else None


@dataclass(frozen=True)
class HoldOut:
    """Encoded rows with a ``lot`` column, aggregated in one scan for splits at one or more training fractions."""

    rows: DataFrame
    shares: list[float]
    tally: Tally

    @classmethod
    def of(cls, encoded_df: DataFrame, train_fractions: Iterable[float]) -> "HoldOut":
        fractions = sorted(set(train_fractions))
        return cls(
            encoded_df,
            fractions,
            Tally.of(
                encoded_df, part=count_fractions_exceeded(F.col("lot"), fractions)
            ),
        )

    def train(self, train_fraction: float) -> Tally:
        return self.tally.only(range(self.shares.index(train_fraction) + 1))

    def test(self, train_fraction: float) -> Tally:
        return self.tally.only(
            range(self.shares.index(train_fraction) + 1, len(self.shares) + 1)
        )

    def test_rows(self, train_fraction: float) -> DataFrame:
        return self.rows.filter(~is_within_fraction(F.col("lot"), train_fraction))


@dataclass(frozen=True)
class Trial:
    """A fitted model with its predictions for the held-out cases."""

    classifier: Classifier
    holdout: HoldOut
    model: Model
    scored_cases: DataFrame

    @classmethod
    def run(cls, classifier: Classifier, holdout: HoldOut) -> "Trial":
        model = classifier.fit(holdout.train(classifier.train_share))
        scored_df = model.predict(holdout.test(classifier.train_share).cases())
        return cls(
            classifier,
            holdout,
            model,
            checkpoint(scored_df.select(*CASE_COLUMNS, "n", *classifier.outputs)),
        )

    @property
    def n_train(self) -> int:
        return self.holdout.train(self.classifier.train_share).n_rows

    @property
    def n_test(self) -> int:
        return self.holdout.test(self.classifier.train_share).n_rows

    def count_correct(self) -> int:
        return (
            self.scored_cases.filter(F.col("prediction") == F.col("label"))
            .agg(total("n"))
            .first()[0]
        )

    def answered_rows(self) -> DataFrame:
        """Join the held-out rows to the model's outputs, which were computed once per distinct case."""
        test_df = self.holdout.test_rows(self.classifier.train_share)
        return join_lookup(test_df, measure(self.scored_cases.drop("n")), CASE_COLUMNS)

    def predictions(self) -> DataFrame:
        return self.answered_rows().select("row_id", "label", *self.classifier.outputs)


def evaluate_classifiers(
    encoded_df: DataFrame,
    build_report: Callable[[Trial], DataFrame],
    classifiers: Sequence[Classifier] = CLASSIFIERS,
) -> DataFrame:
    """Aggregate encoded rows with a ``lot`` column once, evaluate classifiers concurrently and union their reports."""
    holdout = HoldOut.of(
        encoded_df, (classifier.train_share for classifier in classifiers)
    )
    reports = map_concurrently(
        encoded_df.sparkSession,
        lambda classifier: build_report(Trial.run(classifier, holdout)),
        classifiers,
    )
    return reduce(DataFrame.union, reports)
