"""Task-local TF-IDF vectorisation of hashed character n-grams and follow-the-regularised-leader (FTRL) updates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareband.llm.arrays import lengths_to_offsets, find_runs

_FEATURE_BITS = 18
N_FEATURES = 1 << _FEATURE_BITS
# The intercept feature has the same value in every text, even if n-gram hashes collide with it.
_INTERCEPT, _INTERCEPT_VALUE = 0, 0.2
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_NO_FEATURE = np.iinfo(np.uint32).max


class SparseRows(NamedTuple):
    """CSR matrix with no empty rows. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``weights.T``, giving one column per row of ``weights``."""
        products = [
            np.add.reduceat(row.take(self.features) * self.values, self.offsets[:-1])
            for row in weights
        ]
        return np.stack(products, axis=1).astype(float)


@dataclass(frozen=True)
class CharGrams:
    """Hashing vectoriser for character n-grams. Each text is padded with a space at both ends."""

    orders: tuple[int, ...] = (1, 2, 3)
    fold_case: bool = True

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count features per text, without truncation. Requires fewer than 2^14 texts; null is treated as empty."""
        encoded = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        padded = [f" {text.decode(errors='replace')} " for text in encoded]
        if self.fold_case:
            padded = [text.lower() for text in padded]
        lengths = [len(text) for text in padded]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_keys = np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS
        char_row_keys = np.repeat(row_keys, lengths)
        ends = lengths_to_offsets(lengths)[1:]

        keys = [row_keys | _INTERCEPT]
        hashes = code_points * _GOLDEN_RATIO
        for order in range(1, max(self.orders) + 1):
            if order > 1:
                hashes = (
                    (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[order - 1 :]
                ) * _GOLDEN_RATIO
            if order in self.orders:
                keys.append(
                    hashes >> (32 - _FEATURE_BITS) | char_row_keys[: len(hashes)]
                )
                cross_boundary = (ends[:, None] - np.arange(1, order)).ravel()
                keys[-1][
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(hashes))
                    ]
                ] = _NO_FEATURE
        keys = np.sort(np.concatenate(keys))
        starts, counts = find_runs(
            keys[: np.searchsorted(keys, np.uint32(_NO_FEATURE))]
        )
        keys = keys[starts]
        offsets = np.append(np.searchsorted(keys, row_keys), len(keys))
        return SparseRows(offsets, (keys & (N_FEATURES - 1)).astype(np.intp), counts)

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseRows:
        """Return L2-normalised TF-IDF vectors using sublinear term frequencies."""
        offsets, features, counts = self.counts(texts)
        values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values * values, offsets[:-1])), np.diff(offsets)
        )
        values[offsets[:-1]] = _INTERCEPT_VALUE
        return SparseRows(offsets, features, values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) for multinomial logistic loss with an elastic-net penalty.

    The optimiser state is two arrays of shape ``(n_labels, n_features)``: ``z``, the accumulated gradients minus
    the proximal term, and ``n``, the accumulated squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.3
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss. The L1 penalty sets most of them to exactly 0."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        n_passes: int,
    ):
        """Update ``z`` and ``n`` in place, taking one step per mini-batch of rows and label indices in each pass."""
        for _ in range(n_passes):
            for rows, labels in batches:
                features = np.flatnonzero(np.bincount(rows.features) > 0)
                col_index = np.zeros(N_FEATURES, np.int32)
                col_index[features] = np.arange(len(features))
                inputs = np.zeros((len(labels), len(features)), np.float32)
                inputs[
                    np.repeat(np.arange(len(labels)), np.diff(rows.offsets)),
                    col_index[rows.features],
                ] = rows.values

                old_n = n[:, features]
                weights = self.weights(z[:, features], old_n)
                errors = softmax(inputs @ weights.T)
                errors[np.arange(len(labels)), labels] -= 1
                gradients = errors.T @ inputs
                n[:, features] = new_n = old_n + gradients**2
                z[:, features] += (
                    gradients - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(log_softmax(logits))
