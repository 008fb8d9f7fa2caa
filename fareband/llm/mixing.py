"""Resample a corpus to match target domain weights when domain membership is probabilistic.

A classifier gives document ``i`` the probability ``p[i, d]`` of domain ``d``. At sampling rate ``r[i]``, its ``t[i]``
tokens contribute an expected ``r[i] * t[i] * p[i, d]`` tokens to that domain. The rates are fitted so that these sum
to the targets, using accelerated projected gradient descent on the squared residuals, starting from uniform rates.

Each step updates a document's rate by the dot product of its probabilities with one short vector. The rates are
therefore never stored: each pass replays the steps so far on the probabilities and collects one total per domain.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareband.llm.classifier import TextClassifier, fit_classifier
from fareband.llm.ftrl import CharGrams
from fareband.llm.staging import skew_aware_join, checkpoint_frame, materialise
from fareband.llm.words import count_words

# Target token share for each domain of ``quality_domains``. Even good documents have a small probability
# of being toxic, so a target near 0 could only be met by dropping most of them.
QUALITY_TARGETS = {"good": 0.88, "poor": 0.07, "toxic": 0.05}

_MAX_STEPS = 100
# Fitting stops when all domain totals are within this corpus fraction of target, or all change by under a tenth of it.
_TOLERANCE = 1e-4
# Ridge regularisation, so that the residual of a very rare domain does not dominate all the others.
_RIDGE = 0.01


@dataclass(frozen=True)
class Rates:
    """Sampling rates as a function of domain probabilities, stored as an initial rate and its gradient steps."""

    start: float
    highest: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, probs: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(probs), min(self.start, self.highest))
        for iteration, step in enumerate(self.steps):
            lookahead = _nesterov_extrapolate(rates, prev_rates, iteration)
            rates, prev_rates = (
                np.clip(lookahead - probs @ step, 0, self.highest),
                rates,
            )
        return rates


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(text, label)`` for the documents in ``labels``: ``toxic``, else ``good`` or ``poor`` by ``quality``.

    Rows of ``labels`` that are not toxic and have no quality value are ignored, and duplicates count once.
    """
    quality_label = F.when(F.col("quality") == 1, "good").when(
        F.col("quality") == 0, "poor"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").otherwise(quality_label)
    doc_labels = materialise(
        labels.select("doc_id", domain.alias("label")).dropna().distinct()
    )
    return skew_aware_join(docs.select("doc_id", "text"), doc_labels, ["doc_id"]).drop(
        "doc_id"
    )


def fit_domain_model(
    examples: DataFrame, *, rows_per_domain: int = 2500
) -> TextClassifier:
    """Train a character trigram classifier for the domain ``label`` on at most ``rows_per_domain`` texts per domain."""
    trigrams = CharGrams(orders=(3,), fold_case=False)
    return fit_classifier(
        checkpoint_frame(examples),
        trigrams,
        rows_per_label=rows_per_domain,
        restore_priors=True,
    )


def mixing_rates(
    docs: DataFrame,
    model: TextClassifier,
    targets: Mapping[str, float],
    *,
    volume: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``carry`` columns of ``docs`` plus ``n_tokens``, ``domain_chances``, ``rate`` and ``n_copies``.

    ``docs`` needs ``doc_id`` and ``text``; tokens are the words of the full text. The target size is ``volume`` times
    the corpus token count, split across the model's domains in proportion to ``targets``. Domains without a target
    get weight 0, and targets for unknown domains are ignored. Sampling rates lie between 0 and ``max_rate`` and
    match the targets as closely as those bounds allow. ``n_copies`` is the rate stochastically rounded using a hash
    of id, text and ``seed``, so its expected value equals the rate.

    Null or blank texts have no tokens and rate 0. Identical texts get the same rate, and duplicate rows each count.
    ``doc_id`` may be null. If no domain has a target, all rates are ``volume``. Output columns overwrite ``carry``
    columns of the same name, and empty input returns no rows.
    """
    if min([volume, max_rate, *targets.values()]) < 0:
        raise ValueError("Targets, volume and max_rate must not be negative.")
    scored_docs = checkpoint_frame(
        docs.select(
            F.struct(*carry).alias("row"),
            (F.xxhash64("doc_id", "text", F.lit(seed)) / 2.0**64 + 0.5).alias("lot"),
            F.arrow_udf(lambda texts: pa.array(count_words(texts)), "bigint")(
                "text"
            ).alias("n_tokens"),
            model.posterior(F.col("text")).alias("chances"),
        )
    )
    weights = np.array([targets.get(domain, 0.0) for domain in model.labels])
    rates = fit_rates(scored_docs, weights, Rates(float(volume), float(max_rate)))

    rate = F.arrow_udf(lambda probs: pa.array(rates.of(_as_matrix(probs))), "double")(
        "chances"
    )
    docs_with_rates = scored_docs.withColumn(
        "rate", F.when(F.col("n_tokens") > 0, rate).otherwise(0.0)
    )
    domains = F.lit(list(model.labels)).cast("array<string>")
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("domain_chances", F.map_from_arrays(domains, "chances"))
        .withField("rate", F.col("rate"))
        .withField("n_copies", F.floor(F.col("rate") + F.col("lot")).cast("int"))
    )
    return docs_with_rates.select(row.alias("row")).select("row.*")


def replicate_sampled_rows(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row from ``mixing_rates`` ``n_copies`` times, numbering the copies from 1 in ``copy_no``."""
    return docs_with_rates.filter(F.col("n_copies") > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "n_copies"))
    )


def fit_rates(scored_docs: DataFrame, weights: np.ndarray, rates: Rates) -> Rates:
    """Fit sampling rates for ``(n_tokens, chances)`` rows to the domain weights, starting from uniform ``rates``."""
    if not weights.sum():
        return rates
    scored_docs = materialise(
        scored_docs.filter(F.col("n_tokens") > 0).select("n_tokens", "chances")
    )
    if not scored_docs.n_bytes:
        return rates
    moments = _sum_over_batches(
        scored_docs.frame, lambda n_tokens, probs: (probs.T * n_tokens) @ probs
    ).reshape(len(weights), -1)
    total_tokens = moments.sum()
    # Weighting residuals by the inverse second-moment matrix of the probabilities makes a step size of 1 always safe.
    preconditioner = np.linalg.inv(
        moments / total_tokens + _RIDGE * np.eye(len(weights))
    )
    target_shares = rates.start * weights / weights.sum()
    shares = prev_shares = (
        min(rates.start, rates.highest) * moments.sum(axis=0) / total_tokens
    )
    for iteration in range(_MAX_STEPS):
        residuals = (
            _nesterov_extrapolate(shares, prev_shares, iteration) - target_shares
        )
        rates = replace(rates, steps=(*rates.steps, preconditioner @ residuals))
        domain_totals = _sum_over_batches(
            scored_docs.frame,
            lambda n_tokens, probs, rates=rates: (n_tokens * rates.of(probs)) @ probs,
        )
        shares, prev_shares = domain_totals / total_tokens, shares
        max_change = np.abs(
            [shares - prev_shares, shares - target_shares - residuals]
        ).max()
        if (
            np.abs(shares - target_shares).max() < _TOLERANCE
            or max_change < _TOLERANCE / 10
        ):
            break
    return rates


def _nesterov_extrapolate(
    current: np.ndarray, previous: np.ndarray, iteration: int
) -> np.ndarray:
    """Apply Nesterov extrapolation. It is linear, so it works on both rates and their totals."""
    return current + iteration / (iteration + 3) * (current - previous)


def _sum_over_batches(
    scored_docs: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's token counts and probabilities, and return the flattened element-wise sum."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_sums = batch_fn(
                batch["n_tokens"].to_numpy(), _as_matrix(batch["chances"])
            ).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(partial_sums)), "value": partial_sums}
            )

    sums = (
        scored_docs.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())])


def _as_matrix(probs: pa.ListArray) -> np.ndarray:
    values = probs.flatten().to_numpy()
    return values.reshape(len(probs), len(values) // len(probs))
