"""Test the attention model's probabilities and gradients, and document scoring in Spark."""

import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from repotide.llm import attention, language_model, queries
from repotide.llm.attention import Architecture, AttentionModel
from repotide.llm.language_model import score_documents
from tests.helpers import sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)

SMALL_ARCHITECTURE = Architecture(context=8, overlap=3, width=8, hidden=24, branches=4)


@pytest.fixture
def model():
    """Return a model with a 22-token vocabulary and random float64 weights."""
    network = AttentionModel(np.arange(22.0) ** 2, SMALL_ARCHITECTURE)
    network.state = network.state + np.random.default_rng(0).normal(
        0, 0.2, len(network.state)
    )
    return network


@pytest.mark.parametrize("sharpness", [1, 1_000])
def test_probabilities_sum_to_one_and_ignore_future_tokens(model, sharpness):
    model.weights["query"][:] *= sharpness
    model.weights["output"][:, 0] += sharpness
    windows = np.tile(np.arange(9), (22, 1))
    windows[:, 6] = np.arange(22)
    log_probs = model.forward(windows, np.ones((22, 8), bool))[0]()
    assert np.exp2(log_probs[:, 5]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :5], log_probs[0, :5]) and not np.allclose(
        log_probs[:, 7], log_probs[0, 7]
    )


@pytest.mark.parametrize("sharpness", [1, 1_000])
def test_float32_probabilities_are_close_to_float64(model, sharpness):
    model.weights["query"][:] *= sharpness
    model.weights["output"][:, 0] += sharpness
    windows = np.tile(np.arange(9), (22, 1))
    windows[:, 6] = np.arange(22)
    reference_log_probs = model.forward(windows, np.ones((22, 8), bool))[0]()
    model.state = model.state.astype(np.float32)
    log_probs = model.forward(windows, np.ones((22, 8), bool))[0]()
    assert np.exp2(log_probs[:, 5]).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(log_probs[:, :5], log_probs[0, :5], atol=1e-3)
    kl_divergence = (
        np.exp2(reference_log_probs[:, 5]) @ (reference_log_probs - log_probs)[:, 5]
    )
    assert 0 <= kl_divergence < 0.002


def test_windows_score_each_token_once_and_respect_document_boundaries(model):
    ids = np.random.default_rng(0).integers(21, size=60)
    offsets = np.array([0, 1, 6, 12, 60])
    windows, score_mask, _ = model.windows(ids, offsets, overlap=3)
    assert windows[:, -5:][score_mask].tolist() == model.tree.leaf_of_id[ids].tolist()
    per_doc_scores = [
        model.score(ids[a:b], np.array([0, b - a]))[0]
        for a, b in zip(offsets, offsets[1:])
    ]
    assert model.score(ids, offsets) == pytest.approx(per_doc_scores)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    windows, score_mask, _ = model.windows(
        rng.integers(21, size=50), np.array([0, 13, 50]), 3
    )
    gradients = model.forward(windows, score_mask, deep=True)[1]()
    assert gradients.keys() == model.weights.keys()
    for name, (rows, gradient) in gradients.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        for delta in (step, -2 * step, step):
            model.weights[name][rows] += delta
            losses.append(-model.forward(windows, score_mask)[0]().sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_softmax_chunk_size_is_bounded_and_does_not_affect_scores(monkeypatch):
    ids = np.random.default_rng(2).integers(500, size=20_000)
    offsets = np.array([0, 7, 20_000])
    original_exp2 = attention._powers_of_two
    chunk_sizes = []

    def exp2_spy(exponents: np.ndarray) -> np.ndarray:
        chunk_sizes.append(math.prod(exponents.shape[:-1]))
        return original_exp2(exponents)

    def train_and_score() -> np.ndarray:
        network = AttentionModel(np.ones(501), SMALL_ARCHITECTURE)
        network.learn(ids, offsets)
        return network.score(ids, offsets)

    monkeypatch.setattr(attention, "_powers_of_two", exp2_spy)
    expected = train_and_score()
    assert max(chunk_sizes) <= 4_096
    monkeypatch.setattr(attention, "_CHOICES_PER_STRETCH", 37)
    assert train_and_score() == pytest.approx(expected, rel=1e-9)


def test_token_ids_and_words_are_counted_in_one_pass(spark, monkeypatch):
    words = generate_words(1, 20_000)
    corpus = language_model._Corpus(
        documents(spark, [(1, " ".join(words))]), lit(False), None
    )
    map_partitions_spy = Mock(wraps=language_model.map_partitions)
    monkeypatch.setattr(language_model, "map_partitions", map_partitions_spy)
    id_counts = corpus.id_counts()
    word_counts = corpus.word_counts()
    assert map_partitions_spy.call_count == 1 and id_counts[corpus.reader.end_id] == 1
    expected = Counter([*split_words(" ".join(words), lower=True), None])
    assert word_counts[1:] == (expected.total(), len(expected))
    assert rows_of(word_counts[0], "count") == sort_rows(zip(expected.values()))


def test_learns_copy_task_that_requires_attention():
    def make_copy_task(seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate documents of three random token IDs followed by the same three."""
        ids = np.random.default_rng(seed).integers(6, size=(4_000, 3))
        return np.tile(ids, 2).ravel(), np.arange(4_001) * 6

    network = AttentionModel(np.ones(7), SMALL_ARCHITECTURE)
    for seed in range(100):
        network.learn(*make_copy_task(seed))
    assert network.score(*make_copy_task(100)).mean() > 4.5 * math.log10(1 / 6)


def test_baseline_is_exact_and_held_out_rows_are_excluded_from_training(spark):
    rows = [(10 + n, " ".join(generate_words(n, 50))) for n in [*range(40), 1]] + [
        *enumerate(EDGE_CASE_TEXTS, 1)
    ]
    held_out = [
        (100, " ".join(generate_words(99, 20_000)).upper()),
        (110, "Never seen"),
        (None, "ka lo"),
    ]
    tokens = {
        text: [*split_words(text, lower=True), None] for _, text in rows + held_out
    }
    counts = Counter(
        token for doc_id, text in rows if doc_id % 10 for token in tokens[text]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            not (doc_id or 0) % 10,
            len(tokens[text]),
            sum(token in counts for token in tokens[text]),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokens[text]
            ),
        )
        for doc_id, text in rows + held_out
    )

    def collect_scores(df) -> list[tuple]:
        is_held_out = col("doc_id") % 10 == 0
        return rows_of(
            score_documents(df, is_held_out, common_words=200, ids_per_shard=1_500)
        )

    actual = collect_scores(with_conflicting_columns(documents(spark, rows + held_out)))
    assert [row[:6] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row[6] < 0 for row in actual)
    without_held_out = collect_scores(documents(spark, rows[::-1], partitions=1))
    assert [row[6] for row in without_held_out] == pytest.approx(
        [row[6] for row in actual[1:-2]], rel=1e-5
    )


def test_training_updates_embedding_of_every_subword_in_later_shards(spark):
    rows = [(n, " ".join([str(n), *generate_words(n, 100)])) for n in range(500)]
    corpus = language_model._Corpus(documents(spark, rows), lit(False), None)
    counts = corpus.id_counts()
    trained = language_model._train(
        corpus, SMALL_ARCHITECTURE, int(counts.sum()) // 3, max_shards=2
    )
    is_updated = (
        trained.weights["embedding"]
        != AttentionModel(counts, SMALL_ARCHITECTURE).weights["embedding"]
    )
    # Output weights are initialized to 0, so no gradient reaches the embeddings on the first step.
    later_shard_ids = b"".join(
        row.ids for row in corpus.training.filter("turn >= 1 / 3").collect()
    )
    leaves = trained.tree.leaf_of_id[
        np.unique(np.frombuffer(later_shard_ids, corpus.reader.id_type))
    ]
    assert np.count_nonzero(is_updated[leaves].any(axis=1)) == len(leaves) > 0


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
    (row,) = score_documents(documents(spark, [(1, "the")]), lit(True)).collect()
    assert row[2:6] == (2, 0, 0, 0.0)
    assert row.score == pytest.approx(2 * math.log10(1 / 50_258), rel=1e-3)


def test_model_beats_baseline_on_held_out_documents(spark, sample):
    held_out = queries.language_model_scores(spark, sample).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
