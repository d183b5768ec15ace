"""Test near-duplicate detection against brute-force pairwise comparison of shingle sets."""

from itertools import combinations

import numpy as np
import pytest

from repotide.llm import minhash, queries, sql
from repotide.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import assert_results_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (doc, len(shingles[doc]), root, root == doc) for doc, root in components.items()
    )


def corpus() -> dict[int, str]:
    long_doc = generate_words(1, 20_000)
    chain_words = generate_words(2, 400)
    threshold_doc = [f"w{n}" for n in range(104)]
    texts = [long_doc, long_doc[100:], [word.upper() for word in long_doc]]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [threshold_doc, threshold_doc[:79], threshold_doc[26:]]
    # A large near-duplicate cluster, with borderline documents on both sides of the threshold.
    texts += [
        generate_words(3, 100) + generate_words(100 + n, 1 + n % 40) for n in range(240)
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ärger ärger ärger İ ß",
    ]
    return {index * 7_919 % 1_000 - 500: text for index, text in enumerate(texts)}


@pytest.mark.parametrize("slice_size", [512, 16])
def test_components_match_brute_force_regardless_of_slice_size(
    spark, monkeypatch, slice_size
):
    monkeypatch.setattr(minhash, "_SKETCHES_PER_SLICE", slice_size)
    monkeypatch.setattr(minhash, "_TEXTS_PER_SLICE", slice_size)
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, corpus().items()))
    )
    assert rows_of(result_df) == brute_force_near_duplicates(corpus())


def test_odd_sketches_accept_similar_sets_and_reject_dissimilar_sets():
    config = MinHashConfig()
    rng = np.random.default_rng(0)

    def sample_hamming_distance(n_shared: int) -> int:
        shingles = rng.integers(1 << 63, size=200).astype(np.uint64)
        n_exclusive = (200 - n_shared) // 2
        _, (left, right) = config.summarise(
            [shingles[n_exclusive:], shingles[:-n_exclusive]]
        )
        return np.bitwise_count(left ^ right).sum()

    similar, dissimilar = (
        [sample_hamming_distance(n_shared) for _ in range(200)]
        for n_shared in (150, 100)
    )
    assert max(similar) <= config.allowed_difference(0.75) < min(dissimilar)
    assert np.mean(similar) == pytest.approx(
        MinHashConfig(margin=0).allowed_difference(0.75), rel=0.02
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    words = generate_words(0, 60)
    rows = [
        (1, words),
        (1, words),
        (2, words[:-1]),
        (3, None),
        (4, None),
        (None, words),
        (None, words),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, None, 1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample(spark, sample):
    assert_results_equal(
        queries.minhash_dedup(spark, sample),
        run_reference_sql(sample, sql.MINHASH_DEDUP),
    )
