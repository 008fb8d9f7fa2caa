"""Test benchmark contamination detection against brute-force n-gram matching."""

import pytest

from fareband.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import make_docs_df, random_text, with_conflicting_columns
from tests.support import rows_of


def make_benchmark_df(spark, rows):
    return create_dataframe(spark, rows, "item_id bigint, text string")


def common_prefix_length(left: list[str], right: list[str]) -> int:
    return next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


@pytest.fixture
def small_alphabet(spark, rng):
    """Return documents and benchmark items over a three-word vocabulary, as token lists and DataFrames."""
    docs, items = (
        [rng.choices("abc", k=rng.randint(min_len, 25)) for _ in range(n)]
        for min_len, n in ((0, 40), (4, 9))
    )
    tables = make_docs_df(spark, enumerate(map(" ".join, docs))), make_benchmark_df(
        spark, enumerate(map("-".join, items))
    )
    return docs, items, tables


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_contamination_matches_brute_force_regardless_of_block_size(
    small_alphabet, block_bytes
):
    docs, items, tables = small_alphabet
    expected = []
    for doc_id, doc in enumerate(docs):
        hits = {
            (item_id, pos + offset)
            for item_id, item in enumerate(items)
            for width in [min(6, len(item))]
            for start in range(len(item) - width + 1)
            for pos in range(len(doc))
            if doc[pos : pos + width] == item[start : start + width]
            for offset in range(width)
        }
        expected.append(
            (
                doc_id,
                len(doc),
                len({pos for _, pos in hits}),
                sorted({item_id for item_id, _ in hits}),
            )
        )
    assert (
        rows_of(
            find_contamination(*tables, window=6, block_bytes=block_bytes).drop(
                "matches"
            )
        )
        == expected
    )


def test_finds_longest_match_and_position_for_every_suffix(small_alphabet):
    docs, items, tables = small_alphabet
    locations = [
        (doc_id, pos) for doc_id, doc in enumerate(docs) for pos in range(len(doc))
    ]
    expected = []
    for item_id, item in enumerate(items):
        for start in range(len(item)):
            neg_length, *location = min(
                (-common_prefix_length(item[start:], docs[doc_id][pos:]), doc_id, pos)
                for doc_id, pos in locations
            )
            expected.append((item_id, start, -neg_length, *location))
    assert rows_of(longest_matches(*tables, block_bytes=300)) == expected


def test_edge_case_rows_and_conflicting_columns(spark, rng):
    item = random_text(rng, 30, "south")
    long_text = random_text(rng, 300_000)
    rows = [
        (1, f"{long_text} {item}"),
        (2, long_text),
        *[(3, "It is UNNAMED.")] * 2,
        (4, None),
        (5, "..."),
        (None, item),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "findings", "n_hit")
    benchmark_df = make_benchmark_df(
        spark, [(7, item), (7, item), (8, None), (9, ""), (None, "unnamed")]
    )
    contamination_df = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df, "doc_id")
    )
    assert rows_of(
        contamination_df.select(
            "doc_id", "n_hit", "item_ids", "matches.first_word", "matches.n_words"
        )
    ) == [
        (None, 30, [7], [0], [30]),
        (1, 30, [7], [300_000], [30]),
        (2, 0, [], [], []),
        *[(3, 1, [], [2], [1])] * 2,
        (4, 0, [], [], []),
        (5, 0, [], [], []),
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df.select("doc_id", "n_hit")) == [
        (2, "mine"),
        (4, "mine"),
        (5, "mine"),
    ]


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, "some words")])
    benchmark_df = make_benchmark_df(spark, [(1, "some words")])
    assert rows_of(find_contamination(docs_df, benchmark_df.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
