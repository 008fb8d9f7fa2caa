"""Unregularized logistic regression, either multinomial or one-vs-rest."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import functions as F

from fareband.models.linear import LinearModel
from fareband.models.tally import Tally
from fareband.session import map_concurrently

LOGISTIC_ITERATIONS = 100
ONE_VS_REST_ITERATIONS = 10
TOLERANCE = 1e-6

_COLUMN_PARAMS = {"labelCol": "label_index", "weightCol": "n"}


def fit_logistic(train: Tally) -> LinearModel:
    return fit_logistic_with_losses(train)[0]


def fit_logistic_with_losses(train: Tally) -> tuple[LinearModel, list[float]]:
    """Fit a multinomial model and return it with the mean training log loss at the start and after each iteration."""
    if _is_degenerate(train):
        return LinearModel.from_label_shares(train), []
    estimator = LogisticRegression(
        family="multinomial",
        maxIter=LOGISTIC_ITERATIONS,
        tol=TOLERANCE,
        **_COLUMN_PARAMS
    )
    model = estimator.fit(train.for_mllib())
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray()
    return LinearModel(train.layout, train.labels, intercepts, weights), list(
        model.summary.objectiveHistory
    )


def fit_one_vs_rest(train: Tally) -> LinearModel:
    """Fit one binary classifier per label and combine them into a single model.

    MLlib's ``OneVsRest`` would predict through Python UDFs. Its threads also share one set of Spark local
    properties, so a fit fails intermittently when another thread clears its query execution ID.
    """
    if _is_degenerate(train):
        return LinearModel.from_label_shares(train)
    train_df = train.for_mllib()

    def fit_binary_model(label_index: int) -> LogisticRegressionModel:
        binary_df = train_df.withColumn(
            "label_index", (F.col("label_index") == label_index).cast("double")
        )
        return LogisticRegression(
            maxIter=ONE_VS_REST_ITERATIONS, tol=TOLERANCE, **_COLUMN_PARAMS
        ).fit(binary_df)

    models = map_concurrently(
        train_df.sparkSession, fit_binary_model, range(len(train.labels))
    )
    intercepts = np.array([model.intercept for model in models])
    weights = np.array([model.coefficients.toArray() for model in models])
    return LinearModel(train.layout, train.labels, intercepts, weights)


def _is_degenerate(train: Tally) -> bool:
    return len(train.labels) < 2 or train.layout.size == 0
