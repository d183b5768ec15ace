"""Test the quality classifier on held-out labels and on null or empty documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repotide.llm import queries
from repotide.llm.quality import fit_quality_model, score_quality, term_counts
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)


def text(doc_id: int, count: int = 80) -> list[str]:
    """Generate clean text for even IDs and low-quality (all-caps or repetitive) text for odd IDs."""
    words = generate_words(doc_id, count)
    return [words, [f"{word.upper()}!!" for word in words], words, words[:1] * count][
        doc_id % 4
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text(doc_id)) for doc_id in [*range(60), 0, 0]] + [
        (60, None),
        (61, ""),
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in [*range(62), 2, 999]] + [
        (4, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return fit_quality_model(
        docs_df, with_conflicting_columns(labels(spark, label_rows)), max_examples=50
    )


def test_training_set_is_capped_at_max_examples(model):
    assert 48 <= len(model.examples) <= 50


def test_scores_unseen_and_edge_case_texts(spark, model):
    rows = [(doc_id, text(doc_id)) for doc_id in [*range(100, 120), 100]]
    # The model must read the full document to detect low-quality text after this clean prefix.
    rows += [
        (201, text(200, 300) + text(201, 40_000)),
        (None, text(100)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        row.label == "mine" for row in scored_rows
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 2 == 0)
        for doc_id in [*range(100, 120), 201]
    )
    assert scores[None] == scores[100] and [scores[doc_id] for doc_id in range(3)] == [
        0,
        0,
        0,
    ]
    assert all(0 <= score <= 1 for score in scores.values())


def test_term_counts_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a b a b a", "a b a b a"]
    per_text_counts = [term_counts(pa.array([text], pa.string())) for text in texts]
    assert np.array_equal(term_counts(pa.array(texts)), np.vstack(per_text_counts))


def test_identical_texts_with_conflicting_labels_score_as_mean_label(spark):
    docs_df = documents(spark, [(doc_id, "just the same") for doc_id in range(4)])
    model = fit_quality_model(docs_df, labels(spark, [(0, 1), (1, 1), (2, 1), (3, 0)]))
    assert rows_of(score_quality(docs_df, model), "score") == [(0.75,)] * 4


def test_handles_empty_inputs(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    scored_df = score_quality(documents(spark, [(1, "words"), (2, None)]), model)
    assert rows_of(scored_df, "doc_id", "score") == [(1, 1.0), (2, 0.0)]


def test_held_out_accuracy_on_sample(spark, sample):
    true_labels = dict(
        rows_of(pq.read_table(f"{sample}/labels.parquet"), "doc_id", "quality")
    )
    scored_rows = queries.quality_scores(spark, sample).filter("held_out").collect()
    for label in (0, 1):
        predicted = [
            row.predicted for row in scored_rows if true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0
