"""Deterministic hash-based sampling and splitting.

Each key maps to a *hash bucket*: four hex digits of the MD5 of its decimal string. A sample or training
set consists of the keys in the lowest buckets. Unlike a seeded random number, the bucket does not depend
on file layout, cluster size or other rows, so a row stays in the same split as the table grows.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareband.functions.values import array_literal

SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.75
TREE_TRAIN_FRACTION = 0.70

_HEX_DIGITS = 4
_N_HASH_BUCKETS = 16**_HEX_DIGITS

_LARGEST_EXACT_MEAN = 100
_LOG_FACTORIALS = [math.lgamma(k + 1) for k in range(2 * _LARGEST_EXACT_MEAN)]


def hash_bucket(key: str, draw: int = 0) -> Column:
    """Return a key's hash bucket. Each ``draw`` uses the next four hex digits and is independent of the others."""
    return F.substring(
        F.md5(F.col(key).cast("string")), 1 + draw * _HEX_DIGITS, _HEX_DIGITS
    )


def is_within_fraction(bucket: Column, fraction: float) -> Column:
    """Check whether ``bucket`` is in the lowest ``fraction`` of all hash buckets."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    threshold = round(fraction * _N_HASH_BUCKETS)
    return (
        bucket < f"{threshold:0{_HEX_DIGITS}x}"
        if threshold < _N_HASH_BUCKETS
        else bucket.isNotNull()
    )


def count_fractions_exceeded(bucket: Column, fractions: Iterable[float]) -> Column:
    """Count the fractions that exclude ``bucket``. If they ascend, this is the index of the first to include it."""
    return sum(
        (~is_within_fraction(bucket, fraction)).cast("int") for fraction in fractions
    )


def assign_fold(bucket: Column, n_folds: int) -> Column:
    """Return a bucket's zero-based fold index, splitting the hash space into ``n_folds`` equal ranges."""
    return F.floor(
        F.conv(bucket, 16, 10).cast("long") * n_folds / _N_HASH_BUCKETS
    ).cast("int")


def poisson_draws(mean: Column, keys: Column) -> Column:
    """Draw one Poisson count per 64-bit hash in ``keys``, determined only by that hash and the positive ``mean``.

    Small means use exact inverse transform sampling. Large means use a normal approximation with a
    skewness correction, whose probabilities are accurate to about 1e-4.
    """

    def draw_uniform(key: Column, salt: int = 0) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(key, F.lit(salt)), 12) + 0.5) / 2**52

    def extend_cdf(cdf: Column, k: Column) -> Column:
        pmf = F.exp(
            k * F.log(mean) - mean - array_literal(_LOG_FACTORIALS, "array<double>")[k]
        )
        return F.array_append(
            cdf, F.coalesce(F.try_element_at(cdf, F.lit(-1)), F.lit(0.0)) + pmf
        )

    def invert_cdf(cdf: Column) -> Column:
        uniforms = F.transform(keys, lambda key: draw_uniform(key))
        return F.transform(
            uniforms, lambda u: F.size(F.filter(cdf, lambda p: p < u)).cast("long")
        )

    def draw_approximate(key: Column) -> Column:
        normal = F.sqrt(-2 * F.log(draw_uniform(key))) * F.cos(
            math.tau * draw_uniform(key, 1)
        )
        return F.floor(mean + F.sqrt(mean) * normal + (F.pow(normal, 2) + 2) / 6)

    support = F.sequence(F.lit(0), (mean + 8 * F.sqrt(mean) + 8).cast("int"))
    exact_draws = F.aggregate(
        support, F.array().cast("array<double>"), extend_cdf, invert_cdf
    )
    return F.when(mean <= _LARGEST_EXACT_MEAN, exact_draws).otherwise(
        F.transform(keys, draw_approximate)
    )


def split_name(is_training_row: Column) -> Column:
    """Label each row as ``train`` or ``test``."""
    return F.when(is_training_row, "train").otherwise("test")
