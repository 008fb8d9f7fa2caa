"""Check that corpus jobs with exact results match their DuckDB reference queries."""

import math
import random

import pytest

from fareband.llm import queries, queries_sql
from tests.llm.corpus import (
    BLANK_TEXTS,
    apply_random_edits,
    random_text,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_same_rows, get_test_data_dir

every_exact_job = pytest.mark.parametrize(
    "job",
    [job for job in queries.JOBS if hasattr(queries_sql, job.__name__.upper())],
    ids=lambda job: job.__name__,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(3)
    item = random_text(rng, 14)
    passage = random_text(rng, 60)
    texts = [
        *BLANK_TEXTS,
        *("Ä b", "ä B", "Ä\tB", "a\xa0b c\x1fd e\0f"),
        *(
            passage,
            passage.upper(),
            apply_random_edits(rng, passage, 1),
            f"{random_text(rng, 80)}\n{passage}",
        ),
        *(
            item.replace(" ", ", ").title(),
            f"{item} {item}",
            "so: YES, two!",
            "ho " * 36,
            "ha " * 35,
        ),
    ]
    vectors = [
        None,
        [],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 0.0],
        [-0.0001],
        *[[0.5, 0.25]] * 12,
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[(i - 3, text, None, None, None) for i, text in enumerate(texts)],
        benchmark=[(2, item), (10, item), (3, "Yes two"), (4, None), (5, "?")],
        embeddings=[
            (50 * i - 300, vector) for i, vector in enumerate(vectors + vectors[1:])
        ],
    )


@every_exact_job
def test_matches_sql_on_sample_data(spark, job):
    data_dir = get_test_data_dir("sf0.01")
    assert_same_rows(
        job(spark, data_dir),
        run_corpus_sql(data_dir, getattr(queries_sql, job.__name__.upper())),
    )


@every_exact_job
def test_matches_sql_on_edge_cases(spark, odd_corpus, job):
    assert_same_rows(
        job(spark, odd_corpus),
        run_corpus_sql(odd_corpus, getattr(queries_sql, job.__name__.upper())),
    )
