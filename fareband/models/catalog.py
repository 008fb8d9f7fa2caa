"""Registry of the five classifiers that the jobs compare, and a loader for saved models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from fareband.functions.lots import TRAIN_FRACTION, TREE_TRAIN_FRACTION
from fareband.models.linear import LINEAR_MODEL_FILE, LinearModel
from fareband.models.logistic import fit_logistic, fit_one_vs_rest
from fareband.models.tally import Tally
from fareband.models.trees import (
    TREE_MODEL_FILE,
    TreeModel,
    fit_decision_tree,
    fit_random_forest,
)
from fareband.models.wide_bayes import (
    WIDE_BAYES_FILE,
    WideBayes,
    fit_bayes_of_any_width,
)
from fareband.sources.files import FileStore

Model = LinearModel | TreeModel | WideBayes

_MODEL_FILES = {
    LINEAR_MODEL_FILE: LinearModel,
    TREE_MODEL_FILE: TreeModel,
    WIDE_BAYES_FILE: WideBayes,
}


@dataclass(frozen=True)
class Classifier:
    """Classifier configuration: the fit function, training fraction and output columns to keep."""

    name: str
    fit: Callable[[Tally], Model]
    train_share: float
    outputs: tuple[str, ...] = ("prediction",)


NAIVE_BAYES = Classifier(
    "naive_bayes", fit_bayes_of_any_width, TRAIN_FRACTION, ("prediction", "confidence")
)
DECISION_TREE = Classifier("decision_tree", fit_decision_tree, TREE_TRAIN_FRACTION)
LOGISTIC_REGRESSION = Classifier(
    "logistic_regression", fit_logistic, TRAIN_FRACTION, ("prediction", "probability")
)
ONE_VS_REST = Classifier("one_vs_rest", fit_one_vs_rest, TRAIN_FRACTION)
RANDOM_FOREST = Classifier("random_forest", fit_random_forest, TREE_TRAIN_FRACTION)

CLASSIFIERS = (
    NAIVE_BAYES,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    ONE_VS_REST,
    RANDOM_FOREST,
)


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model written by its ``save`` method, inferring the type from the file name."""
    for name in FileStore(spark, model_dir).names_in(model_dir):
        if name in _MODEL_FILES:
            return _MODEL_FILES[name].load(spark, model_dir)
    raise FileNotFoundError(f"{model_dir} holds no saved model.")
