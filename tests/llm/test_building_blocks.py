"""Test tokenisation, suffix arrays, prefix trees, salted joins and connected components against naive versions."""

import gc
import re
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareband.llm.components import connected_components
from fareband.llm.prefix_tree import TokenSets, similar_sets
from fareband.llm.staging import _trim_native_heap, skew_aware_join, materialise
from fareband.llm.suffix_array import SuffixArray
from fareband.llm.words import Words, count_words
from fareband.operators.sizing import measure
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import groups_of
from tests.support import rows_of

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(
    st.lists(st.none() | st.text("ab \t\n\x0b\x1c\xa0é\0"), min_size=1),
    st.integers(1, 7),
)
def test_tokenisation_and_ngram_hashes(texts, width):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    words = Words.of(column)
    assert words.spelled(np.arange(len(words.ids)), words.counts).to_pylist() == list(
        map(" ".join, expected)
    )
    assert count_words(column).tolist() == list(map(len, expected))

    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in expected
        for start in range(len(tokens) - width + 1)
    ]
    hashes = words.windows(width)[1].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@no_deadline
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(-1, 2), max_size=12)
)
def test_suffix_array_finds_every_occurrence_of_every_suffix(text, query):
    text, query = [*text, 3], [*query, -1]
    suffix_array = SuffixArray(np.array(text))
    assert suffix_array.positions.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    matches = {
        (suffix, length, position)
        for length, *ranges in suffix_array.search(np.array(query))
        for suffix, low, high in zip(*ranges)
        for position in suffix_array.positions[low:high]
    }
    assert matches == {
        (suffix, length, position)
        for suffix in range(len(query))
        for length in range(1, len(query) - suffix)
        for position in range(len(text))
        if text[position : position + length] == query[suffix : suffix + length]
    }


@no_deadline
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 5), min_size=1), st.integers(0, 3)),
        min_size=1,
        max_size=20,
    ),
    st.lists(st.tuples(st.integers(1, 9), st.booleans()), min_size=6, max_size=6),
    st.integers(1, 100),
)
def test_prefix_tree_finds_all_similar_pairs(rows, token_specs, threshold_pct):
    weights, is_owned = map(np.array, zip(*token_specs))
    sizes = np.array(
        [weights[list(tokens)].sum() + n_unshared for tokens, n_unshared in rows]
    )
    sets = TokenSets([np.array(sorted(tokens)) for tokens, _ in rows], sizes)
    pairs = {
        (i, j)
        for i, matches in similar_sets(sets, sets, weights, is_owned, threshold_pct)
        for j in matches
    }
    assert pairs == {
        (i, j)
        for i in range(len(rows))
        for j in range(len(rows))
        if (common := sorted(rows[i][0] & rows[j][0]))
        and is_owned[common[0]]
        and 100 * weights[common].sum()
        >= threshold_pct * (sizes[i] + sizes[j] - weights[common].sum())
    }


@pytest.mark.usefixtures("as_if_huge")
def test_skew_aware_join_salts_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(0, 90, 1, 6).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew_aware_join(skewed_df, materialise(lookup_df), ["key"], "left")
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", "left"))
    rows_with_partition_id = joined_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.key == 0}) > 1


def test_size_estimates_do_not_grow_across_materialised_joins(spark):
    df, estimates = spark.range(3), []
    for _ in range(3):
        df = materialise(df.join(df, "id")).frame
        estimates.append(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert len(set(estimates)) == 1


@pytest.mark.parametrize("n_rows", [0, 50])
def test_materialise_measures_size_without_extra_job(spark, n_rows):
    sc = spark.sparkContext
    job_group = f"storing {n_rows} rows"
    df = (
        spark.range(100)
        .filter(F.col("id") < n_rows)
        .select("id", F.lit("abc").alias("text"))
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        materialised = materialise(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert materialised.n_bytes == measure(df).n_bytes == 27 * n_rows
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_materialise_small_table_triggers_gc_under_heap_pressure(spark, monkeypatch):
    monkeypatch.setattr("fareband.llm.staging._used_heap_share", lambda _: 0.9)
    jvm_object = spark._jvm.Object()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    spark._jvm.System.gc()
    spark.sparkContext._gateway.detach(jvm_object)
    materialise(spark.range(3))
    assert weak_ref.get() is None


def test_materialise_frees_plans_unreachable_from_python(spark, monkeypatch):
    monkeypatch.setattr("fareband.llm.staging._used_heap_share", lambda _: 0.9)
    gc.disable()
    try:
        joined_df = spark.range(3).join(F.broadcast(spark.range(3)), "id")
        assert joined_df.count() == 3
        weak_ref = spark._jvm.java.lang.ref.WeakReference(joined_df._jdf)
        deadline = time.monotonic() + 30
        del joined_df
        while not weak_ref.refersTo(None) and time.monotonic() < deadline:
            materialise(spark.range(3))
        assert weak_ref.refersTo(None)
    finally:
        gc.enable()


def test_materialise_trims_native_heap(spark, monkeypatch):
    reports = []
    monkeypatch.setattr("fareband.llm.staging._used_heap_share", lambda _: 0.9)
    monkeypatch.setattr(
        "fareband.llm.staging._trim_native_heap",
        lambda _: reports.append(_trim_native_heap(spark)),
    )
    materialise(spark.range(3))
    assert len(reports) == 1 and reports[0].startswith("Trim native heap")


def test_connected_components_on_chain_star_and_loops(spark):
    edges = [
        *pairwise(range(60)),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 901),
        (901, 900),
        (7, 7),
        (-1, -1),
    ]
    labels = dict(
        connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    components = groups_of({node for edge in edges for node in edge}, edges)
    assert labels.keys() == components.keys() - {-1}
    assert len(set(labels.values())) == 3 and all(
        label in components[node] for node, label in labels.items()
    )
