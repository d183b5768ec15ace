"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from repotide.llm import queries, sql
from repotide.llm.substrings import remove_repeated_passages
from tests.helpers import assert_results_equal, sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window_size]), doc_id)
    results = []
    for doc_id, words in docs:
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + window_size])] < doc_id
            ):
                removed.update(range(start, start + window_size))
        remaining_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), remaining_text))
    return sort_rows(results)


def corpus() -> list[tuple]:
    passage = generate_words(1, 120)
    long_doc = generate_words(2, 20_000)
    rng = random.Random(0)
    texts = [
        long_doc,
        long_doc[5_000:9_000] + generate_words(3, 9),
        passage * 3,
        ["echo"] * 700,
        ["echo"] * 50,
    ]
    texts += [
        generate_words(4, 70) + long_doc[:size] + generate_words(5 + size, 30)
        for size in (49, 50, 51)
    ]
    texts += [
        generate_words(100 + n, n)
        + passage[n % 9 : 120 - n % 7]
        + generate_words(200 + n, 45)
        for n in range(60)
    ]
    texts += [rng.choices("ab", k=150) for _ in range(20)] + [
        [word.upper() for word in passage]
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = [(index * 7_919 % 1_000 - 500, text) for index, text in enumerate(texts)]
    return [*rows, *rows[8:11], (None, texts[2]), (rows[20][0], texts[1])]


@pytest.mark.parametrize(
    ("window", "runs_per_bucket"), [(50, 4_096), (50, 1), (11, 4), (1, 4_096)]
)
def test_removes_exactly_the_duplicate_windows(spark, window, runs_per_bucket):
    output_rows = remove_repeated_passages(
        documents(spark, corpus()), window, runs_per_bucket
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in output_rows
    ]
    assert sort_rows(actual) == brute_force_substring_dedup(corpus(), window)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    rows = [(1, "a b c d"), (2, " é\n\na  b c\ty\nz b c d\n"), (3, "a b c"), (4, None)]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window=3
    )
    assert rows_of(deduplicated_df, "doc_id", "text", "removed", "spans") == [
        (1, "a b c d", [], "mine"),
        (2, " é\n\ny\nz ", [{"start": 1, "end": 4}, {"start": 6, "end": 9}], "mine"),
        (3, "", [{"start": 0, "end": 3}], "mine"),
        (4, None, [], "mine"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample(spark, sample):
    assert_results_equal(
        queries.substring_dedup(spark, sample),
        run_reference_sql(sample, sql.SUBSTRING_DEDUP),
    )
