"""Tests for exact top-k search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fareband.llm.top_k import _Block, _prune_candidates, top_k_inner_products
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows_of


def brute_force(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = enumerate(vectors @ vectors[query_id])
        candidates = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(candidates[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize("largest", [1, 1000, 2**28])
def test_integer_scores_and_ties_are_exact_across_blocks(spark, largest):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (600, 70))
    vectors[::3] = vectors[0]
    vectors_df = create_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<bigint>"
    )
    top_k_df = top_k_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=7, block_rows=200
    )
    assert rows_of(top_k_df) == brute_force(vectors, range(0, 600, 2), k=7)


def test_score_bounds_prune_candidates():
    vectors = np.random.default_rng(2).normal(size=(2000, 64))
    block = _Block.of(pa.table({"id": range(2000), "vector": vectors.tolist()}))
    assert (
        sorted(np.argsort(vectors @ vectors[0])[-10:])
        == _prune_candidates(vectors[0], block, 10).tolist()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [9.0]),
        (3, []),
        (4, [0.0, 1.0, 5.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [7.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id int, embedding array<float>"),
        "id",
        "score",
        "rank",
    )
    query_df = vectors_df.filter("vec_id = 1")
    assert rows_of(top_k_inner_products(query_df, vectors_df)) == [
        (1, 1, 2, 3.0),
        (1, 2, 4, 2.0),
        (1, 3, 3, 0.0),
    ]
    assert rows_of(
        top_k_inner_products(query_df, vectors_df, k=1, skip_own_id=False)
    ) == [(1, 1, 1, 5.0)]
    assert top_k_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
