"""Tests for the core operators on edge cases and skewed data."""

import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from fareband.functions.lots import hash_bucket, is_within_fraction
from fareband.functions.values import assign_band
from fareband.operators.bands import make_cuts_unique
from fareband.operators.codes import index_by_frequency
from fareband.operators.counts import value_counts
from fareband.operators.encoding import OfferProfile
from fareband.operators.lookups import join_lookup
from fareband.operators.ordering import running_totals, with_sort_position
from fareband.operators.quantiles import column_quantiles
from fareband.operators.sizing import (
    PARAMETERS_SETTING,
    collect_parameters,
    materialize,
    measure,
)
from fareband.plans.features import indicator_correlation_matrix
from fareband.sources.tables import create_dataframe
from tests.coded_rows import Split
from tests.support import rows_of, session_settings


def max_partition_rows(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def test_band_is_the_number_of_cuts_at_or_below(spark):
    values = [0.5, 1.0, 1.5, 2.0, 3.0, 9.0, None, math.nan, math.inf, -math.inf]
    bands = create_dataframe(spark, zip(values), "x double").select(
        assign_band("x", [3.0, 1.0, math.nan, 2.0, 2.0])
    )
    assert [band for (band,) in bands.collect()] == [
        0,
        1,
        1,
        3,
        4,
        4,
        None,
        None,
        None,
        None,
    ]


def test_duplicate_price_cuts_are_made_unique():
    assert make_cuts_unique([5.0, 5.0, 5.0, 5.00005, 7.0]) == pytest.approx(
        [5.0, 5.0001, 5.0002, 5.00005, 7.0]
    )
    assert len(set(make_cuts_unique([1e300] * 14))) == 14


@pytest.mark.parametrize("size", [1, 2, 14, 15, 16, 30, 1_001])
def test_quantiles_match_nearest_rank_values(spark, size):
    values = np.random.default_rng(size).integers(-40, 40, size).astype(float)
    counts = materialize(
        value_counts(create_dataframe(spark, zip(values), "x double"), ["x"])
    )
    expected = [sorted(values)[-(-cut_no * size // 15) - 1] for cut_no in range(1, 15)]
    assert column_quantiles(counts, {"x": 15}) == {"x": expected}


def test_histogram_is_centred_on_constant_price(spark):
    bins = rows_of(
        OfferProfile.of(
            create_dataframe(spark, [(4.0,)] * 3, "price double"), ("price",)
        ).price_histogram()
    )
    assert (len(bins), bins[0][1], bins[-1][2]) == (50, 3.5, 4.5)
    assert [row for row in bins if row[3] or row[4]] == [(25, 4.0, 4.02, 3, 14)]


def test_category_codes_match_string_indexer(spark):
    df = create_dataframe(
        spark, zip(["b", "a", "c", "c", "B", "é", "", None]), "k string"
    )
    codes = index_by_frequency(materialize(value_counts(df, ["k"]))).orderBy("code")
    assert [row.category for row in codes.collect()] == StringIndexer(inputCol="k").fit(
        df
    ).labels


@pytest.mark.usefixtures("nothing_is_small")
def test_running_totals_split_large_group_across_partitions(spark):
    counts = spark.range(4_000).select(
        F.lit(None).cast("string").alias("key"), "id", (F.col("id") % 7).alias("n")
    )
    totals = running_totals(materialize(counts), ["key"], ["id"])
    *prefix_sums, total = accumulate((id % 7 for id in range(4_000)), initial=0)
    assert rows_of(totals.select("id", "n_before", "n_total")) == [
        (id, n, total) for id, n in enumerate(prefix_sums)
    ]
    assert max_partition_rows(totals.filter("n_before >= 0")) < 4_000


@pytest.mark.usefixtures("nothing_is_small")
def test_sort_distributes_identical_rows_across_partitions(spark):
    numbered = with_sort_position(
        spark.range(4_000).select(F.lit(1.5).alias("price")), ["price"], "place"
    )
    assert rows_of(numbered) == [(position, 1.5) for position in range(4_000)]
    assert (
        max(n for _, n in numbered.groupBy(F.input_file_name()).count().collect())
        < 1_500
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(4_000, numPartitions=16).select(
        F.when(F.col("id") > 0, 7).alias("key")
    )
    lookup = measure(
        create_dataframe(spark, [(7, "hot"), (8, "unused")], "key int, name string")
    )
    joined = join_lookup(skewed_df, lookup, ["key"])
    assert dict(joined.groupBy("name").count().collect()) == {"hot": 3_999, None: 1}
    assert max_partition_rows(joined) <= 2_000


def test_table_size_accounts_for_string_length(spark):
    assert measure(
        spark.range(40).select(F.repeat(F.lit("x"), 10).alias("text"))
    ).is_small
    assert not measure(
        spark.range(40).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    ).is_small


def test_collect_parameters_raises_instead_of_truncating(spark):
    with session_settings(spark, {PARAMETERS_SETTING: "4"}):
        assert len(collect_parameters(spark.range(4), "numbers")) == 4
        with pytest.raises(ValueError, match="more than 4 numbers"):
            collect_parameters(spark.range(5), "numbers")


def test_sampling_fraction_bounds(spark):
    counts = [
        spark.range(500).filter(is_within_fraction(hash_bucket("id"), fraction)).count()
        for fraction in (0, 1)
    ]
    assert counts == [0, 500]
    with pytest.raises(ValueError, match="between 0 and 1"):
        is_within_fraction(hash_bucket("id"), 5)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_indicator_correlations_match_dense_matrix(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    all_rows = Split.of(input_dir, first_test_hash="0000")
    names = [f"{column}={code}" for column, code in all_rows.slots] + ["label"]
    with np.errstate(invalid="ignore", divide="ignore"):
        dense = np.corrcoef(all_rows.indicators(all_rows.test).T, all_rows.test.label)
    expected = {
        (names[a], names[b]): dense[a, b]
        for a, b in zip(*np.triu_indices(len(names), 1))
    }
    actual = {
        (a, b): math.nan if r is None else r
        for a, b, r in indicator_correlation_matrix(spark, input_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-9, nan_ok=True)
