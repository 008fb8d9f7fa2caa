"""Model validation jobs: baselines, alternative splits and parameter sweeps.

Each job scans the offers once, regardless of how many models it compares.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareband.functions.lots import (
    TRAIN_FRACTION,
    TREE_TRAIN_FRACTION,
    assign_fold,
    hash_bucket,
    count_fractions_exceeded,
    is_within_fraction,
)
from fareband.functions.rules import is_filled, is_priced
from fareband.functions.values import array_literal, is_finite, total, utc_date
from fareband.models.holdout import HoldOut, accuracy
from fareband.models.linear import count_correct
from fareband.models.naive_bayes import SlotCounts
from fareband.models.slots import SlotLayout
from fareband.models.tally import Tally
from fareband.models.tree_nodes import predict_by_depth
from fareband.models.trees import fit_decision_tree
from fareband.operators.encoding import Encoding
from fareband.plans.training import read_coded_offers
from fareband.schemas import FEATURE_COLUMNS
from fareband.sources.tables import create_dataframe, read_offers

# Grouping keys per baseline. A test row is predicted from the training rows that match it on these keys.
BASELINES = {
    "majority": (),
    "route": ("origin_id", "destination_id"),
    "all_codes": FEATURE_COLUMNS,
}

TREE_DEPTHS = (5, 10, 20, 30)
SMOOTHINGS = (0.1, 1.0, 10.0)
SAMPLE_SHARES = (0.01, 0.05, 0.25, 1.0)


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three majority-class baselines: global, per route and per feature combination.

    These are the benchmark for the classifiers. Groups with no training rows fall back to the
    global majority label, and ties go to the lowest label.
    """
    holdout = HoldOut.of(read_coded_offers(spark, data_dir), [TRAIN_FRACTION])
    train = holdout.train(TRAIN_FRACTION)
    test = holdout.test(TRAIN_FRACTION)
    majority_label = max(train.labels, key=train.rows_by_label.get, default=None)
    combined_df = train.frame.withColumnRenamed("n", "trained").unionByName(
        test.frame, allowMissingColumns=True
    )

    def score_baseline(baseline: str, keys: tuple[str, ...]) -> DataFrame:
        counts = combined_df.groupBy(*keys, "label").agg(
            F.sum("trained").alias("trained"), total("n").alias("tested")
        )
        rank_key = F.when(
            F.col("trained") > 0, F.struct("trained", -F.col("label").cast("long"))
        )
        fallback = F.sum(
            F.when(F.col("label") == F.lit(majority_label), F.col("tested"))
        )
        group_scores = counts.groupBy(*keys).agg(
            F.coalesce(F.max_by("tested", rank_key), fallback).alias("right")
        )
        return group_scores.agg(
            F.lit(baseline).alias("baseline"),
            F.lit(test.n_rows).cast("long").alias("n_test"),
            total("right").alias("n_correct"),
        )

    scores = reduce(
        DataFrame.union, (score_baseline(*spec) for spec in BASELINES.items())
    )
    return scores.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def naive_bayes_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 4
) -> DataFrame:
    """Cross-validate naive Bayes with three smoothing values, reporting accuracy per fold and value."""
    tally = Tally.of(
        read_coded_offers(spark, data_dir), part=assign_fold(F.col("lot"), folds)
    )
    counts = SlotCounts.per_part(tally)
    param_grid = list(product(range(folds), SMOOTHINGS))
    models = [
        SlotCounts.sum_of(
            (counts[part] for part in counts if part != fold), tally.layout
        ).fit(smoothing)
        for fold, smoothing in param_grid
    ]
    model_offset = F.col("part") * len(SMOOTHINGS)
    correct_counts = count_correct(
        tally.frame,
        models,
        F.sequence(model_offset, model_offset + len(SMOOTHINGS) - 1),
    )

    fold_sizes = [tally.only([fold]).n_rows for fold in range(folds)]
    rows = (
        (
            smoothing,
            fold,
            fold_sizes[fold],
            n_correct,
            accuracy(n_correct, fold_sizes[fold]),
        )
        for (fold, smoothing), n_correct in zip(param_grid, correct_counts)
    )
    return create_dataframe(
        spark,
        rows,
        "smoothing double, fold int, n_test bigint, n_correct bigint, accuracy double",
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward feature selection for naive Bayes, reporting accuracy after each added feature."""
    holdout = HoldOut.of(read_coded_offers(spark, data_dir), [TRAIN_FRACTION])
    counts = SlotCounts.of(holdout.train(TRAIN_FRACTION))
    test = holdout.test(TRAIN_FRACTION)
    selected, rows = [], []
    while candidates := [
        column for column in FEATURE_COLUMNS if column not in selected
    ]:
        models = [
            counts.fit(columns=[*selected, candidate]) for candidate in candidates
        ]
        correct_counts = count_correct(test.frame, models)
        selected.append(candidates[correct_counts.index(max(correct_counts))])
        rows.append(
            (
                len(selected),
                selected[-1],
                max(correct_counts),
                accuracy(max(correct_counts), test.n_rows),
            )
        )
    return create_dataframe(
        spark,
        rows,
        "round_no int, column_name string, n_correct bigint, accuracy double",
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest naive Bayes with an expanding window, predicting each month's offers from all earlier months.

    The saved categories and bands are used, each with its own feature index, so no data from a later
    month leaks into an earlier model.
    """
    saved_encoding = Encoding.load(spark, data_dir)
    encoding = Encoding(saved_encoding.codes.renumbered(), saved_encoding.cuts)
    layout = SlotLayout.for_all_codes(encoding)
    offers = read_offers(spark, data_dir).filter(
        is_priced() & is_finite("duration") & is_filled("insert_date")
    )
    tally = Tally.of(
        encoding.apply(offers),
        F.unix_date(F.trunc(utc_date("insert_date"), "month")),
        layout,
    )

    counts = SlotCounts.per_part(tally)
    months = tally.parts
    splits = {month: months[:index] for index, month in enumerate(months) if index}
    models = [
        SlotCounts.sum_of(map(counts.get, train_months), layout).fit()
        for train_months in splits.values()
    ]
    model_index = (
        F.array_position(array_literal(list(splits), "array<int>"), F.col("part")).cast(
            "int"
        )
        - 1
    )
    correct_counts = count_correct(
        tally.only(splits).frame, models, F.array(model_index)
    )

    month_sizes = {month: tally.only([month]).n_rows for month in months}
    rows = (
        (
            month,
            sum(map(month_sizes.get, train_months)),
            month_sizes[month],
            accuracy(n_correct, month_sizes[month]),
        )
        for (month, train_months), n_correct in zip(splits.items(), correct_counts)
    )
    scores = create_dataframe(
        spark, rows, "test_month int, n_train bigint, n_test bigint, accuracy double"
    )
    return scores.withColumn("test_month", F.date_from_unix_date("test_month"))


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision tree train and test accuracy at increasing depths. Only the deepest tree is fitted."""
    holdout = HoldOut.of(read_coded_offers(spark, data_dir), [TREE_TRAIN_FRACTION])
    train = holdout.train(TREE_TRAIN_FRACTION)
    test = holdout.test(TREE_TRAIN_FRACTION)
    predictions_df = predict_by_depth(
        fit_decision_tree(train, max(TREE_DEPTHS)), holdout.tally.frame, TREE_DEPTHS
    )

    def compute_accuracy(split: Tally, depth_index: int) -> Column:
        is_correct = F.col("part").isin(split.parts) & (
            F.col("predictions")[depth_index] == F.col("label")
        )
        return F.try_divide(total(F.when(is_correct, F.col("n"))), F.lit(split.n_rows))

    scores = (
        F.struct(
            F.lit(depth).alias("max_depth"),
            F.lit(train.n_rows).cast("long").alias("n_train"),
            F.lit(test.n_rows).cast("long").alias("n_test"),
            compute_accuracy(train, depth_index).alias("train_accuracy"),
            compute_accuracy(test, depth_index).alias("test_accuracy"),
        )
        for depth_index, depth in enumerate(TREE_DEPTHS)
    )
    return predictions_df.agg(F.array(*scores).alias("depths")).select(
        F.inline("depths")
    )


def sample_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on nested samples of the training rows, to see what sampling costs in accuracy.

    ``coverage`` is the share of test rows whose five codes occur together in the sample. Trees learn
    such combinations one by one, so they need a sample that brings it close to 1.
    """
    test_part = len(SAMPLE_SHARES)
    first_sample = count_fractions_exceeded(
        hash_bucket("row_id", draw=1), SAMPLE_SHARES
    )
    part = F.when(
        is_within_fraction(F.col("lot"), TRAIN_FRACTION), first_sample
    ).otherwise(test_part)
    tally = Tally.of(read_coded_offers(spark, data_dir), part)
    counts = SlotCounts.per_part(tally)
    test = tally.only([test_part])

    samples = [tally.only(range(index + 1)) for index in range(test_part)]
    models = [
        SlotCounts.sum_of(map(counts.get, sample.parts), tally.layout).fit()
        for sample in samples
    ]
    correct_counts = count_correct(test.frame, models)

    combinations = tally.frame.groupBy(*FEATURE_COLUMNS).agg(
        F.min("part").alias("first_sample"),
        F.sum(F.when(F.col("part") == test_part, F.col("n"))).alias("tested"),
    )
    coverage_exprs = (
        F.when(F.col("first_sample") <= index, F.col("tested"))
        for index in range(test_part)
    )
    covered_counts = combinations.agg(*map(total, coverage_exprs)).first()
    rows = (
        (
            fraction,
            sample.n_rows,
            test.n_rows,
            accuracy(n_correct, test.n_rows),
            accuracy(n_covered, test.n_rows),
        )
        for fraction, sample, n_correct, n_covered in zip(
            SAMPLE_SHARES, samples, correct_counts, covered_counts
        )
    )
    return create_dataframe(
        spark,
        rows,
        "share double, n_train bigint, n_test bigint, accuracy double, coverage double",
    )


JOBS = (
    baseline_accuracy,
    naive_bayes_cross_validation,
    forward_feature_selection,
    monthly_backtest,
    tree_depth_sweep,
    sample_size_sweep,
)
