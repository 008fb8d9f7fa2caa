"""Tests for resampling a corpus to target domain weights."""

import random

import numpy as np
import pytest

from fareband.llm.mixing import (
    QUALITY_TARGETS,
    Rates,
    replicate_sampled_rows,
    fit_domain_model,
    fit_rates,
    mixing_rates,
)
from fareband.llm.queries import source_mixing
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows_of


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (random_text(rng, 30, domain), domain)
        for domain in SYLLABLES
        for _ in range(40)
    ]
    return fit_domain_model(
        create_dataframe(spark, examples, "text string, label string")
    )


def fitted_rates(
    spark,
    token_counts: np.ndarray,
    probs: np.ndarray,
    weights: list[float],
    highest: float,
) -> np.ndarray:
    memberships_df = create_dataframe(
        spark,
        zip(token_counts.tolist(), probs.tolist()),
        "n_tokens bigint, chances array<double>",
    )
    return fit_rates(memberships_df, np.array(weights), Rates(1.0, highest)).of(probs)


def test_soft_assignments_meet_targets_with_minimal_rate_change(spark):
    generator = np.random.default_rng(1)
    token_counts = generator.integers(1, 500, 400)
    probs = generator.dirichlet([0.5, 0.3, 0.2], 400)
    weights = [0.4, 0.3, 0.3]
    residuals = token_counts.sum() * np.array(weights) - token_counts @ probs
    expected_rates = 1 + probs @ np.linalg.solve(
        (probs.T * token_counts) @ probs, residuals
    )
    assert expected_rates.min() > 0
    assert fitted_rates(
        spark, token_counts, probs, weights, highest=4.0
    ) == pytest.approx(expected_rates, abs=0.01)


def test_infeasible_targets_clip_rates_to_bounds(spark):
    probs = np.array([[1.0, 0.0], [0.9, 0.1], [0.0, 1.0]])
    rates = fitted_rates(
        spark, np.array([450, 450, 100]), probs, [0.0, 1.0], highest=9.0
    )
    assert (rates[0], rates[2]) == (0.0, 9.0) and 0 <= rates[1] < 0.3


def test_samples_unseen_documents_in_target_proportions(spark, model, rng):
    domains = rng.choices(list(SYLLABLES), weights=[7, 2, 1], k=3000)
    docs_df = make_docs_df(
        spark,
        (
            (doc_id, random_text(rng, rng.randint(10, 50), domain))
            for doc_id, domain in enumerate(domains)
        ),
    )
    rates_df = mixing_rates(
        docs_df, model, {"south": 2, "east": 1, "north": 1, "unknown": 5}, volume=0.5
    )
    sampled_rows = replicate_sampled_rows(rates_df).collect()
    token_budget = 0.5 * sum(len(row.text.split()) for row in docs_df.collect())
    shares = {
        name: sum(row.n_tokens for row in sampled_rows if domains[row.doc_id] == name)
        / token_budget
        for name in SYLLABLES
    }
    assert shares == pytest.approx(
        {"north": 0.25, "south": 0.5, "east": 0.25}, abs=0.04
    )


def test_expected_token_shares_match_targets_on_sample_data(spark):
    rates_pdf = source_mixing(spark, get_test_data_dir("sf0.01")).toPandas()
    doc_shares = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    shares = {
        name: (doc_shares * rates_pdf[f"p_{name}"]).sum() for name in QUALITY_TARGETS
    }
    assert shares == pytest.approx(QUALITY_TARGETS, abs=0.005)
    assert (
        rates_pdf.doc_id.is_unique
        and rates_pdf.rate.between(0, 4).all()
        and ((rates_pdf.n_copies - rates_pdf.rate).abs() < 1).all()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, rng):
    rows = [
        *enumerate([*BLANK_TEXTS, random_text(rng, 150_000)]),
        *[(None, random_text(rng, 25_000, "east"))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "rate", "lot", "chances"
    )
    rates_df = mixing_rates(docs_df, model, {"north": 1, "east": 1})
    assert rates_df.columns == [
        *docs_df.columns,
        "n_tokens",
        "domain_chances",
        "n_copies",
    ]
    assert rows_of(rates_df.select("doc_id", "n_tokens", "rate")) == [
        *[(None, 25_000, pytest.approx(2, abs=0.1))] * 2,
        *((doc_id, 0, 0.0) for doc_id in range(3)),
        (3, 150_000, pytest.approx(2 / 3, abs=0.05)),
    ]


def test_empty_tables(spark, model):
    docs_df = make_docs_df(spark, [(1, "two words")])
    assert mixing_rates(docs_df.limit(0), model, {"north": 1}).isEmpty()
    untrained_model = fit_domain_model(
        create_dataframe(spark, [], "text string, label string")
    )
    assert rows_of(
        mixing_rates(docs_df, untrained_model, {"north": 1}).select("rate", "n_copies")
    ) == [(1.0, 1)]
