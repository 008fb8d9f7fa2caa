"""Tests that approximate and random sampling jobs stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fareband.plans.banding import approx_price_bands, approx_route_price_cuts
from fareband.plans.cleaning_sql import CLEAN_OFFERS
from fareband.plans.features import random_train_test_split
from fareband.plans.preparation import clean_and_sample_offers
from fareband.plans.profiling import approx_distinct_values, approx_frequent_values
from fareband.plans.shared_sql import IS_ENCODABLE, IS_PRICED
from fareband.schemas import RAW_OFFER
from tests.support import assert_same_rows, offer, rows_of, run_sql, write_tables


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write synthetic offers whose price cardinality far exceeds the capacity of every sketch."""
    rng = np.random.default_rng(3)
    prices = rng.permutation([*rng.lognormal(3, 1, 59_100), *[5.0] * 601, *[6.0] * 299])
    offers = (
        offer(id, price=price, duration=(0.0, -0.0, price)[id % 3])
        for id, price in enumerate(prices)
    )
    return write_tables(tmp_path_factory.mktemp("varied"), ticket_offers=offers)


@pytest.fixture(params=["data_dir", "awkward_dir", "varied_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_binomial(n_sampled: int, n_total: int, fraction: float) -> None:
    assert (
        abs(n_sampled - fraction * n_total)
        <= 5 * math.sqrt(fraction * (1 - fraction) * n_total) + 1
    )


def test_approx_distinct_values_within_error_bounds(spark, tables):
    estimates = approx_distinct_values(spark, tables).collect()
    assert [row.column_name for row in estimates] == RAW_OFFER.names
    for column, n_non_null, n_distinct in estimates:
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM ticket_offers"
        [(exact_non_null, exact_distinct)] = rows_of(run_sql(tables, query))
        assert n_non_null == exact_non_null
        assert abs(n_distinct - exact_distinct) <= 0.05 * exact_distinct


def test_approx_frequent_values_within_error_bounds(spark, tables):
    frequent_values = approx_frequent_values(spark, tables).collect()
    for column in ("price", "duration"):
        query = f"SELECT {column}, count(*) FROM ticket_offers WHERE {IS_PRICED} AND isfinite({column}) GROUP BY 1"
        exact_counts = dict(rows_of(run_sql(tables, query)))
        n_total = sum(exact_counts.values())
        estimates = {
            row.number_value: row.n_estimate
            for row in frequent_values
            if row.column_name == column
        }
        assert {
            value for value, n in exact_counts.items() if n >= 0.01 * n_total
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.005 * n_total
            assert abs(estimate - exact_counts[value]) <= 0.001 * n_total


def test_approx_price_bands_within_error_bounds(spark, tables):
    result_df = approx_price_bands(spark, tables)
    query = f"SELECT id, price, duration FROM ticket_offers WHERE {IS_ENCODABLE}"
    assert_same_rows(
        result_df.select("id", "price", "duration"), run_sql(tables, query)
    )
    pdf = result_df.toPandas()
    tolerance = 0.001 + 2 / max(len(pdf), 1)
    for column, band_column, n_bands in (
        ("price", "label", 15),
        ("duration", "duration_buckets", 10),
    ):
        pct_rank = pdf[column].rank(method="max", pct=True)
        low, high = (
            np.floor(n_bands * (pct_rank + error)).clip(0, n_bands - 1)
            for error in (-tolerance, tolerance)
        )
        assert pdf[band_column].between(low, high).all()
        assert pdf.sort_values([column, band_column], ascending=[True, False])[
            band_column
        ].is_monotonic_increasing


def test_approx_route_price_cuts_within_error_bounds(spark, tables):
    query = f"""
        SELECT origin, destination, list(price ORDER BY price) FROM ticket_offers
        WHERE {IS_PRICED} AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL"""
    route_prices = {
        (origin, destination): prices
        for origin, destination, prices in rows_of(run_sql(tables, query))
    }
    cuts = rows_of(approx_route_price_cuts(spark, tables))
    assert [row[:3] for row in cuts] == [
        (*route, cut_no) for route in route_prices for cut_no in range(1, 15)
    ]
    for origin, destination, cut_no, n, cut in cuts:
        prices, tolerance = route_prices[origin, destination], 0.01 * n + 1
        assert n == len(prices)
        assert (
            prices.index(cut) - tolerance
            <= cut_no * n / 15
            <= prices.index(cut) + prices.count(cut) + tolerance
        )


def test_random_sample_is_uniform_and_reproducible(spark, data_dir):
    sample = rows_of(clean_and_sample_offers(spark, data_dir))
    population = rows_of(run_sql(data_dir, CLEAN_OFFERS))
    row_counts = [
        Counter(tuple(map(str, row)) for row in rows) for rows in (sample, population)
    ]
    assert row_counts[0] <= row_counts[1]
    assert_binomial(len(sample), len(population), 0.05)
    sampled_counts = Counter(origin for origin, *_ in sample)
    for origin, n_total in Counter(origin for origin, *_ in population).most_common(20):
        assert_binomial(sampled_counts[origin], n_total, 0.05)
    assert_same_rows(
        clean_and_sample_offers(spark, data_dir),
        clean_and_sample_offers(spark, data_dir),
    )


def test_random_split_is_proportional_and_reproducible(spark, data_dir):
    split_df = random_train_test_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("side"),
        run_sql(data_dir, "SELECT row_id, label FROM coded_offers"),
    )
    pdf = split_df.toPandas()
    for _, assignments in pdf.groupby("label").side:
        assert_binomial((assignments == "train").sum(), len(assignments), 0.75)

    recombined = pd.concat(
        split_df.where(split_df.side == subset).toPandas()
        for subset in ("train", "test")
    )
    assert sorted(recombined.itertuples(index=False)) == sorted(
        pdf.itertuples(index=False)
    )
    assert rows_of(random_train_test_split(spark, data_dir)) == rows_of(split_df)
    assert rows_of(random_train_test_split(spark, data_dir, seed=2)) != rows_of(
        split_df
    )
