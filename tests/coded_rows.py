"""pandas and NumPy helpers for encoded offers, used to validate the models independently of Spark."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

from fareband.schemas import FEATURE_COLUMNS

FEATURES = list(FEATURE_COLUMNS)


def coded_offer(row_id: int, label: int, origin_id: int = 0) -> dict:
    return dict.fromkeys(FEATURES, 0) | {
        "row_id": row_id,
        "label": label,
        "origin_id": origin_id,
    }


def md5_hex(values: pd.Series) -> pd.Series:
    return values.map(lambda value: hashlib.md5(str(value).encode()).hexdigest())


def commonest(labels: pd.Series) -> int:
    return labels.mode().min()


@dataclass
class Split:
    """A train/test split, with the (column, code) pair of each one-hot feature slot."""

    train: pd.DataFrame
    test: pd.DataFrame
    slots: list[tuple[str, int]]

    @classmethod
    def of(cls, data_dir: str, first_test_hash: str) -> "Split":
        df = pd.read_parquet(f"{data_dir}/coded_offers.parquet")
        is_test = md5_hex(df.row_id) >= first_test_hash
        slots = [
            (column, code) for column in FEATURES for code in range(df[column].max())
        ]
        return cls(df[~is_test], df[is_test], slots)

    def indicators(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [df[column] == code for column, code in self.slots]
        ).astype(float)

    def lookup_accuracy(self) -> float:
        """Return the test accuracy of predicting the most frequent training label per feature combination."""
        majority_labels = (
            self.train.groupby(FEATURES).label.agg(commonest).rename("guess")
        )
        predictions = self.test.join(majority_labels, on=FEATURES).guess.fillna(
            commonest(self.train.label)
        )
        return (predictions == self.test.label).mean()
