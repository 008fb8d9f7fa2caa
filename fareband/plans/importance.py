"""Permutation feature importance for each classifier."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.values import array_literal, assign_band
from fareband.models.catalog import CLASSIFIERS
from fareband.models.holdout import HoldOut, Trial, accuracy
from fareband.models.tally import CASE_COLUMNS, Tally
from fareband.operators.counts import count_by
from fareband.operators.ordering import with_sort_position
from fareband.operators.sizing import checkpoint, collect_parameters
from fareband.plans.training import read_coded_offers
from fareband.schemas import FEATURE_COLUMNS
from fareband.session import map_concurrently
from fareband.sources.tables import create_dataframe


def permutation_importance(
    spark: SparkSession, data_dir: str, *, seed: int = 1
) -> DataFrame:
    """Measure the drop in each classifier's holdout accuracy when one feature is permuted across the test rows.

    Each model is fitted once. Unlike the forest's impurity-based importance, this metric is not biased
    towards high-cardinality features. It can be negative.
    """
    holdout = HoldOut.of(
        read_coded_offers(spark, data_dir),
        (classifier.train_share for classifier in CLASSIFIERS),
    )
    permuted_cases = {
        share: _permute_test_cases(holdout, share, seed) for share in holdout.shares
    }

    def compute_importances(trial: Trial) -> list[tuple]:
        scored = trial.model.predict(permuted_cases[trial.classifier.train_share])
        correct_by_column = dict(
            scored.filter(F.col("prediction") == F.col("label"))
            .groupBy("column_name")
            .sum("n")
            .collect()
        )
        name = trial.classifier.name
        n_test = trial.n_test
        n_correct = trial.count_correct()
        return [
            (
                name,
                column,
                n_test,
                accuracy(n_correct, n_test),
                accuracy(n_correct - correct_by_column.get(column, 0), n_test),
            )
            for column in FEATURE_COLUMNS
        ]

    rows_per_model = map_concurrently(
        spark,
        lambda classifier: compute_importances(Trial.run(classifier, holdout)),
        CLASSIFIERS,
    )
    schema = "model_name string, column_name string, n_test bigint, accuracy double, accuracy_lost double"
    return create_dataframe(
        spark, (row for rows in rows_per_model for row in rows), schema
    )


def _permute_test_cases(holdout: HoldOut, share: float, seed: int) -> DataFrame:
    """Return the test cases with row counts ``n``, once per ``column_name`` with that column's codes permuted.

    The rows are ordered randomly and then assigned each column's codes in ascending order, so a
    single random ordering is reused for all columns.
    """
    rows = holdout.test_rows(share).select(
        *CASE_COLUMNS, F.xxhash64("row_id", F.lit(seed)).alias("turn")
    )
    test_counts = holdout.test(share)

    def permute_column(column: str) -> Column:
        case = F.struct(F.lit(column).alias("column_name"), *CASE_COLUMNS)
        return case.withField(column, _code_at_position(test_counts, column))

    shuffled = with_sort_position(rows, ["turn"], "position")
    permuted = shuffled.select(F.inline(F.array(*map(permute_column, FEATURE_COLUMNS))))
    return checkpoint(count_by(permuted, *permuted.columns))


def _code_at_position(test_counts: Tally, column: str) -> Column:
    """Return the code that the row at ``position`` would have if the rows were sorted by ``column``."""
    counts = sorted(
        collect_parameters(test_counts.frame.groupBy(column).sum("n"), "codes")
    )
    cumulative_counts = accumulate(n for _, n in counts)
    return F.get(
        array_literal([code for code, _ in counts], "array<int>"),
        assign_band("position", cumulative_counts),
    )


JOBS = (permutation_importance,)
