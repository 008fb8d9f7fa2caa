"""Tests for substring deduplication against a brute-force count of every sliding window."""

from collections import Counter

import pytest

from fareband.llm.substrings import recurring_passages, remove_repeated_substrings
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_docs_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    docs = [(text or "").split() for text in texts]
    ngrams_by_doc = [
        [tuple(doc[start : start + window]) for start in range(len(doc) - window + 1)]
        for doc in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = []
    for doc_id, (doc, ngrams) in enumerate(zip(docs, ngrams_by_doc)):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(doc) if pos not in removed_positions
        )
        rows.append((doc_id, len(doc), len(removed_positions), kept_text))
    return rows


def test_removes_overlapping_excerpts_across_shards(spark, rng):
    source = words(rng, 900)
    frequent_text = random_text(rng, 70)
    excerpts = (
        " ".join(source[start : start + rng.randint(30, 120)])
        for start in rng.choices(range(850), k=25)
    )
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 40))} {excerpt}\n{random_text(rng, rng.randint(0, 40))}"
            for excerpt in excerpts
        ),
        *(apply_random_edits(rng, frequent_text, rng.randint(0, 2)) for _ in range(30)),
        *(random_text(rng, 50) for _ in range(10)),
        *("la " * 200, "tick tock " * 18, "ding dong " * 19, *BLANK_TEXTS),
    ]
    deduplicated_df = remove_repeated_substrings(
        make_docs_df(spark, enumerate(texts)), shard_bytes=4000
    )
    assert rows_of(deduplicated_df.drop("removed")) == brute_force(texts, 35)


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_on_two_word_vocabulary(spark, rng):
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)]
    deduplicated_df = remove_repeated_substrings(
        make_docs_df(spark, enumerate(texts)), window=13, shard_bytes=300
    )
    assert rows_of(deduplicated_df.drop("removed")) == brute_force(texts, 13)


def test_passages_do_not_cross_text_boundaries(spark):
    docs_df = make_docs_df(
        spark, enumerate(["a b c", "a b c", "x a", "b c y"]), n_partitions=1
    )
    assert rows_of(
        remove_repeated_substrings(docs_df, window=3).select("n_removed")
    ) == [(0,), (0,), (3,), (3,)]
    assert rows_of(recurring_passages(docs_df, window=3)) == [("a b c", 2)]


def test_handles_long_texts_null_or_duplicate_ids_and_conflicting_columns(spark, rng):
    long_text = random_text(rng, 400_000)
    long_word = "w" * 1_000_000
    rows = [
        (1, f"start {long_text}"),
        (2, f"{long_text} the end"),
        *[(3, f"{long_word} {random_text(rng, 34)}")] * 2,
        (None, None),
    ]
    deduplicated_df = remove_repeated_substrings(
        with_conflicting_columns(make_docs_df(spark, rows), "n_words", "shard")
    )
    assert rows_of(
        deduplicated_df.select(
            "doc_id", "kept_text", "removed.first_word", "removed.n_words"
        )
    ) == [
        (None, "", [], []),
        (1, "start", [1], [400_000]),
        (2, "the end", [0], [400_000]),
        *[(3, "", [0], [35])] * 2,
    ]


def test_empty_table(spark):
    assert remove_repeated_substrings(make_docs_df(spark, [])).isEmpty()
