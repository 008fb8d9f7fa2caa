"""Tests for the Jaccard join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from fareband.llm import jaccard, shingle_profiles
from fareband.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_docs_df,
    apply_random_edits,
    groups_of,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of


def brute_force(texts: list[str | None], n_words: int, percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + n_words])
                for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
            }
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = groups_of(range(len(shingle_sets)), edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (doc_id, len(shingles), min(components[doc_id]), degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture
def texts(rng) -> list[str | None]:
    """Mix near-duplicates around the threshold (a third), exact duplicates, an edit chain, templates and boilerplate."""
    base = random_text(rng, 120)
    template = random_text(rng, 40)
    footer = random_text(rng, 15)
    chain = [random_text(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(90)),
        *[random_text(rng, 30)] * 20,
        *chain,
        *(
            f"{template} {random_text(rng, rng.choice([2, 6, 7, 12, 13]))}"
            for _ in range(50)
        ),
        *(f"{random_text(rng, rng.randint(1, 60))} {footer}" for _ in range(60)),
        *(random_text(rng, rng.randint(1, 6)) for _ in range(20)),
        *BLANK_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_edges_and_components_match_brute_force(spark, texts):
    assert rows_of(jaccard_join(make_docs_df(spark, enumerate(texts)))) == brute_force(
        texts, 5, 75
    )


def test_multi_pass_shingle_shuffle_preserves_edges(spark, texts, monkeypatch):
    original_fn = shingle_profiles._tokens_of_turn
    passes = []

    def record_pass(*args):
        passes.append(args[-2:])
        return original_fn(*args)

    monkeypatch.setattr(shingle_profiles, "_SHINGLES_PER_TURN", 1_000)
    monkeypatch.setattr(shingle_profiles, "_tokens_of_turn", record_pass)
    assert rows_of(jaccard_join(make_docs_df(spark, enumerate(texts)))) == brute_force(
        texts, 5, 75
    )
    assert passes == [(0, 3), (1, 3), (2, 3)]


@pytest.mark.usefixtures("as_if_huge")
def test_splitting_groups_into_blocks_preserves_edges(spark, texts):
    joined_df = jaccard_join(
        make_docs_df(spark, enumerate(texts)), n_words=3, percent=80, block_size=25
    )
    assert rows_of(joined_df) == brute_force(texts, 3, 80)


@pytest.mark.parametrize("count_links", [True, False])
def test_large_cluster_avoids_all_pairs_comparison(
    spark, rng, monkeypatch, count_links
):
    base = words(rng, 300)
    n_edits = 2 if count_links else 4
    texts = [" ".join(base[:100])]
    for _ in range(400):
        edit_positions = rng.sample(
            range(len(base)), n_edits + (len(texts) % 80 == 0) * 5
        )
        texts.append(
            " ".join(
                random_text(rng, 1) if pos in edit_positions else word
                for pos, word in enumerate(base)
            )
        )
    join_blocks = jaccard._join_blocks
    shuffled_row_counts = []

    def record_row_count(paired_df, *args):
        shuffled_row_counts.append(paired_df.count())
        return join_blocks(paired_df, *args)

    monkeypatch.setattr(jaccard, "_join_blocks", record_row_count)
    joined_df = jaccard_join(
        make_docs_df(spark, enumerate(texts)), count_links=count_links, block_size=32
    )
    assert rows_of(joined_df) == [
        row[: len(joined_df.columns)] for row in brute_force(texts, 5, 75)
    ]
    # An all-pairs join of the cluster's 25 blocks would shuffle each text 25 times per group.
    assert sum(shuffled_row_counts) < 10 * len(texts)


def test_handles_exact_threshold_long_texts_and_null_or_duplicate_ids(spark, rng):
    long_text = random_text(rng, 200_000)
    seven_words = "a b c d e f g"
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 50)),
        (3, seven_words),
        (4, f"{seven_words} h"),
        (5, f"x y {seven_words}"),
    ]
    rows += [(6, "Two words"), (6, "Two words"), (None, "two\nWORDS"), (None, "alone")]
    joined_df = jaccard_join(
        with_conflicting_columns(make_docs_df(spark, rows), "n_shingles", "set_key")
    ).drop("n_shingles")
    expected = [
        (None, None, 0),
        (None, 6, 2),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 1),
        (4, 3, 1),
        (5, 5, 0),
        *[(6, 6, 2)] * 2,
    ]
    assert rows_of(joined_df) == expected


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (3, "same text"),
        (1, "same text"),
        (1, "same text"),
        (None, "same text"),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "component_id", "leads"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows_of(deduplicated_df)] == [None, 1, 1, 4, 5]


def test_empty_table(spark):
    assert jaccard_join(make_docs_df(spark, [])).isEmpty()
