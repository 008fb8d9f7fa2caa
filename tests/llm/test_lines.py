"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fareband.llm.lines import (
    LineSimilarity,
    dedup_lines,
    drop_repeated_lines,
    normalised_words,
)
from fareband.llm.word_edits import is_edit_similar
from tests.llm.corpus import (
    make_docs_df,
    apply_random_edits,
    groups_of,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force(
    texts: list[str], similarity: LineSimilarity
) -> tuple[list[tuple], int]:
    """Return the documents with duplicate lines removed, and the number of similar pairs of distinct lines."""
    docs = [
        [
            (line, tuple(re.sub("[.,!]", "", line.lower()).split()))
            for line in text.split("\n")
        ]
        for text in texts
    ]
    distinct_lines = {tokens for doc in docs for _, tokens in doc if tokens}

    def is_similar(left: tuple, right: tuple) -> bool:
        return (
            edit_distance(left, right)
            <= (100 - similarity.percent) * max(len(left), len(right)) // 100
        )

    edges = [pair for pair in combinations(distinct_lines, 2) if is_similar(*pair)]
    components = groups_of(distinct_lines, edges)
    seen = set()
    results = []
    for doc_id, doc in enumerate(docs):
        retained_lines = []
        for line, tokens in doc:
            retained_lines += [] if tokens in seen else [line]
            seen |= components.get(tokens, set())
        results.append((doc_id, "\n".join(retained_lines)))
    return results, len(edges)


@pytest.fixture
def texts(rng) -> list[str]:
    """Generate documents with a frequent line, near-duplicates, reordered lines that only hash alike, and unique lines."""
    footer = random_text(rng, 8)
    bases = [random_text(rng, length) for length in (12, 25, 40, 40)]
    reordered = " ".join(sorted(bases[1].split()))

    def generate_line() -> str:
        variants = [
            footer,
            f" {footer.upper()}!\r",
            "",
            "...",
            random_text(rng, 10),
            apply_random_edits(rng, reordered, rng.randint(0, 1)),
        ]
        return rng.choice(
            variants
            + [apply_random_edits(rng, base, rng.randint(0, 3)) for base in bases]
        )

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 7))) for _ in range(120)
    ]


@pytest.fixture
def small_crowds(monkeypatch):
    """Make buckets of only a few lines use the hot-bucket code path."""
    monkeypatch.setattr("fareband.llm.lines._COUNT_KEYS_IN_EVERY", 1)


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return an accumulator that counts word-level comparisons between lines."""
    n_comparisons = spark.sparkContext.accumulator(0)

    def count_comparison():
        n_comparisons.add(1)
        return True

    count_udf = F.udf(count_comparison, "boolean").asNondeterministic()
    monkeypatch.setattr(
        "fareband.llm.lines.is_edit_similar",
        lambda *args: count_udf() & is_edit_similar(*args),
    )
    return n_comparisons


def test_keeps_one_line_per_component(spark, texts):
    expected, n_edges = brute_force(texts, LineSimilarity())
    assert n_edges > 50
    assert (
        rows_of(
            dedup_lines(make_docs_df(spark, enumerate(texts))).select("doc_id", "text")
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_huge", "small_crowds")
def test_hot_buckets_preserve_edges_without_broadcasts(spark, texts):
    similarity = LineSimilarity(percent=90)
    deduplicated_df = dedup_lines(make_docs_df(spark, enumerate(texts)), similarity)
    assert (
        rows_of(deduplicated_df.select("doc_id", "text"))
        == brute_force(texts, similarity)[0]
    )


@pytest.mark.usefixtures("small_crowds")
def test_splitting_hot_bucket_of_hash_collisions_preserves_edges(spark, rng):
    texts = [
        f"{'order' * 9} {rng.randrange(400)} left on day {rng.randrange(400, 800)}"
        for _ in range(300)
    ]
    expected, n_edges = brute_force(texts, LineSimilarity())
    assert 100 < n_edges < 400
    assert (
        rows_of(
            dedup_lines(make_docs_df(spark, enumerate(texts))).select("doc_id", "text")
        )
        == expected
    )


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize(
    ("pattern", "n_lines"), [("the {} {} it", 300), ("{} all rights reserved {}", 15)]
)
def test_common_prefixes_suffixes_and_boilerplate_do_not_create_hot_buckets(
    spark, rng, monkeypatch, pattern, n_lines
):
    monkeypatch.setattr("fareband.llm.lines._COUNT_WORDS_IN_EVERY", 1)
    monkeypatch.setattr(
        "fareband.llm.lines._findings_in_crowds",
        lambda *_: pytest.fail("Unlike lines made a crowd."),
    )
    vocabulary = words(rng, 300)
    line_halves = [
        [" ".join(rng.choices(vocabulary, k=15)) for _ in range(2)] for _ in range(300)
    ]
    texts = [
        (pattern if i < n_lines else "{} {}").format(*halves)
        for i, halves in enumerate(line_halves)
    ]
    assert rows_of(drop_repeated_lines(make_docs_df(spark, enumerate(texts)))) == list(
        enumerate(texts)
    )


def test_near_duplicates_avoid_all_pairs_comparison(spark, rng, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)

    def count_comparison():
        n_comparisons.add(1)
        return True

    count_udf = F.udf(count_comparison, "boolean").asNondeterministic()
    monkeypatch.setattr(
        "fareband.llm.lines.is_edit_similar",
        lambda *args: count_udf() & is_edit_similar(*args),
    )
    line = words(rng, 40)
    texts = [
        " ".join([*line[:pos], "changed", *line[pos + 1 :]]) for pos in range(len(line))
    ]
    assert rows_of(drop_repeated_lines(make_docs_df(spark, enumerate(texts)))) == [
        (0, texts[0])
    ]
    assert len(texts) - 1 <= n_comparisons.value <= 2 * len(texts)


@pytest.mark.usefixtures("small_crowds")
def test_small_vocabulary_does_not_create_hot_buckets(spark, rng, monkeypatch):
    monkeypatch.setattr(
        "fareband.llm.lines._findings_in_crowds",
        lambda *_: pytest.fail("Unlike lines made a crowd."),
    )
    texts = [
        " ".join(f"word{rng.randrange(30)}" for _ in range(20)) for _ in range(300)
    ]
    assert rows_of(drop_repeated_lines(make_docs_df(spark, enumerate(texts)))) == list(
        enumerate(texts)
    )


@pytest.mark.usefixtures("small_crowds")
def test_lines_with_shared_passage_avoid_all_pairs_comparison(spark, rng, comparisons):
    passage = [f"common{pos}" for pos in range(60)]
    prefixes = [
        [*(f"own{i}x{pos}" for pos in range(16)), *rng.sample(passage, 6)]
        for i in range(100)
    ]
    texts = [" ".join(prefix + passage) for prefix in prefixes]
    borderline_match = " ".join(
        [*(f"new{pos}" for pos in range(16)), *texts[0].split()[16:]]
    )
    assert rows_of(
        drop_repeated_lines(make_docs_df(spark, enumerate([*texts, borderline_match])))
    ) == list(enumerate(texts))
    assert comparisons.value <= 15 * len(texts)


@pytest.mark.usefixtures("small_crowds")
def test_lines_of_increasing_length_avoid_all_pairs_comparison(spark, comparisons):
    texts = [" ".join(["la"] * n_words) for n_words in range(20, 320)]
    assert rows_of(drop_repeated_lines(make_docs_df(spark, enumerate(texts)))) == [
        (0, texts[0])
    ]
    assert comparisons.value <= 5 * len(texts)


def test_single_word_edit_matches_lines_of_at_least_five_words(spark, rng):
    lines = [
        words(rng, n_words)
        for n_words in (3, 4, 5, 6, 8, 12, 30, 300)
        for _ in range(20)
    ]
    texts = [
        f"{' '.join(line)}\n{' '.join([*line[:2], f'{line[2]}x', *line[3:]])}"
        for line in lines
    ]
    removed_df = dedup_lines(make_docs_df(spark, enumerate(texts))).select(
        "doc_id", "removed_lines"
    )
    assert rows_of(removed_df) == [
        (doc_id, [1] if len(line) >= 5 else []) for doc_id, line in enumerate(lines)
    ]


@pytest.mark.parametrize("percent", [80, 50, 30])
def test_removes_exactly_the_lines_within_max_edit_distance(spark, rng, percent):
    texts = []
    for i, n_words in enumerate([*range(1, 41), 64, 100] * 8):
        line = rng.choices(words(rng, rng.choice([2, 200])), k=n_words)
        edited_line = apply_random_edits(
            rng,
            " ".join(line),
            max(1, n_words * (100 - percent) // 100 + rng.randint(-1, 1)),
        ).split()
        texts.append(
            "\n".join(
                " ".join(f"{word}{i}" for word in tokens)
                for tokens in (line, edited_line)
            )
        )
    similarity = LineSimilarity(percent=percent)
    expected = [
        (doc_id, brute_force([text], similarity)[0][0][1])
        for doc_id, text in enumerate(texts)
    ]
    assert 150 < sum("\n" not in text for _, text in expected) < len(texts)
    assert (
        rows_of(
            dedup_lines(make_docs_df(spark, enumerate(texts)), similarity).select(
                "doc_id", "text"
            )
        )
        == expected
    )


def test_detects_near_duplicates_with_worst_case_bigram_overlap(spark):
    texts = []
    for n_words in (*range(5, 80), 3000):
        line = [f"w{n_words}n{pos}" for pos in range(n_words)]
        edited_line = [
            f"{word}x" if pos % 5 == 4 else word for pos, word in enumerate(line)
        ]
        texts.append(f"{' '.join(line)}\n{' '.join(edited_line)}")
    texts.append(f"{'la ' * 5000}\n{'la la la la lu ' * 1000}")
    assert rows_of(
        dedup_lines(make_docs_df(spark, enumerate(texts))).select("removed_lines")
    ) == [([1],)] * len(texts)


def test_compares_multi_megabyte_lines_by_edit_distance(spark, rng):
    huge_line = words(rng, 270_000)
    long_line = words(rng, 3000)
    assert len(" ".join(huge_line)) > 2 * 1024**2
    lines = [huge_line, [*huge_line[:100_000], "changed", *huge_line[100_001:]]]
    lines += [
        long_line,
        ["first", *long_line[1:-1], "last"],
        [*words(rng, 500), *long_line[:-1], "end"],
        long_line[2000:] + long_line[:2000],
    ]
    docs_df = make_docs_df(spark, enumerate(map(" ".join, lines)))
    assert rows_of(drop_repeated_lines(docs_df).select("doc_id")) == [(0,), (2,), (5,)]


def test_splits_words_on_any_whitespace(spark):
    lines = [f"{space}Voilà,{space}it's {space}ONE" for space in " \t\v\f\r\xa0"]
    normalised_df = make_docs_df(spark, enumerate(lines)).select(
        normalised_words(F.col("text"))
    )
    assert rows_of(normalised_df) == [(["voilà", "its", "one"],)] * len(lines)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    huge_line = "x" * (4 * 1024**2 + 7)
    rows = [
        (1, "Héllo, world\n\n—\nHÉLLO  world!\n"),
        (2, "twice"),
        (2, "twice"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, f"{huge_line}\n{huge_line}."), (6, "«Twice»"), (None, "twice\nlast")]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "n_lines", "doc", "lines"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert rows_of(result_df.select("doc_id", "text", "n_lines", "removed_lines")) == [
        (None, "last", 2, [0]),
        (1, "Héllo, world\n\n—\n", 5, [3]),
        *[(2, "twice", 1, [])] * 2,
        (3, None, 0, []),
        (4, "", 1, []),
        (5, huge_line, 2, [1]),
        (6, "", 1, [0]),
    ]


def test_drops_documents_left_blank_by_deduplication(spark):
    docs_df = make_docs_df(
        spark,
        [(1, "one\ntwo"), (2, "two\n\none"), (3, "one\nthree"), (4, ""), (5, None)],
    )
    assert rows_of(drop_repeated_lines(docs_df)) == [
        (1, "one\ntwo"),
        (3, "three"),
        (4, ""),
        (5, None),
    ]


def test_empty_table(spark):
    assert dedup_lines(make_docs_df(spark, [])).isEmpty()
