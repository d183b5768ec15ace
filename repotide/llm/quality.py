"""A k-nearest-neighbour document quality classifier in a latent semantic (LSA) space."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from repotide.llm.batches import (
    Columns,
    lengths_to_offsets,
    compute_batched_column,
    flatten_binary_array,
    map_batches,
    map_partitions,
    offsets_to_segment_ids,
    rows_to_binary_array,
)
from repotide.llm.words import WordBatch

# Character classes for the text shape features; any other ASCII character counts as a symbol.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_WORD_TERMS = 512
_SHAPE_TERMS = 8**3
_REPEAT_TERMS = 12
_TERM_FAMILY_OFFSETS = lengths_to_offsets(
    [_WORD_TERMS, _SHAPE_TERMS, _REPEAT_TERMS, _REPEAT_TERMS]
)
_DOCUMENTS_PER_BLOCK = 128


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, LSA components, and the labelled examples as unit vectors in the LSA space."""

    rarity: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int, sharpness: float) -> np.ndarray:
        """Average the labels of each text's nearest examples, weighted by cosine ** ``sharpness``."""
        counts = term_counts(texts)
        if not len(self.labels):
            return counts.any(axis=1).astype(float)
        vectors = _l2_normalise(_compute_tfidf(counts, self.rarity) @ self.axes)
        k, scores = min(neighbours, len(self.labels)), []
        for start in range(0, len(vectors), _DOCUMENTS_PER_BLOCK):
            cosines = vectors[start : start + _DOCUMENTS_PER_BLOCK] @ self.examples.T
            kth_cosine = np.partition(cosines, -k, axis=1)[:, -k, None]
            text_idx, example_idx = np.nonzero(
                cosines >= np.maximum(kth_cosine - 1e-12, 1e-6)
            )
            weights = cosines[text_idx, example_idx] ** sharpness
            votes = np.bincount(
                text_idx, weights * self.labels[example_idx], len(cosines)
            )
            scores.append(
                votes / np.maximum(np.bincount(text_idx, weights, len(cosines)), 1e-300)
            )
        # Round off floating-point noise, which depends on a text's position within its block.
        return np.concatenate(scores).round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on ``labels``, which map a ``doc_id`` to a ``quality`` of 0 or 1.

    At most ``max_examples`` labelled documents are used, sampled by the hash of their id. This
    bounds the size of both the training task and the model. The LSA components are the leading
    singular vectors of the examples' TF-IDF matrix.

    Null labels, labels of unknown documents and texts without words are dropped. Documents with
    identical term counts are merged into one example with their mean label.
    """
    sampled_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg((col("quality") == 1).cast("double")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        counts = term_counts(batch["text"])
        has_words = counts.any(axis=1)
        batch = batch.filter(has_words)
        counts = rows_to_binary_array(counts[has_words])
        return {"doc_id": batch["doc_id"], "label": batch["label"], "counts": counts}

    texts = documents.select(col("doc_id").cast("long"), "text")
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    examples = (
        map_batches(
            labelled, extract_features, "doc_id long, label double, counts binary"
        )
        .groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .repartition(1)
        .groupBy("counts")
        .agg(avg("label").alias("label"))
        .sortWithinPartitions("counts")
    )
    fitted = map_partitions(
        examples, partial(_fit_model_arrays, dimensions=dimensions), "values binary"
    )
    buffers = [values for (values,) in fitted.collect()] or [b""] * 4
    idf, components, vectors, example_labels = map(np.frombuffer, buffers)
    components = components.reshape(_TERM_FAMILY_OFFSETS[-1], -1)
    return QualityModel(
        idf,
        components,
        vectors.reshape(len(example_labels), components.shape[1]),
        example_labels,
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 9,
    sharpness: float = 16.0,
) -> DataFrame:
    """Add a ``score`` column from 0 to 1 that depends only on the full ``text`` and the model.

    Every document is compared with every example, in blocks and without a shuffle. Examples tied
    with the last of the nearest ``neighbours`` also vote. Null texts and texts without words score
    0. A model without examples scores all other texts 1. All rows and columns are preserved,
    including duplicate rows; an existing ``score`` column is overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        step = 8 * _DOCUMENTS_PER_BLOCK
        slices = [
            batch["text"][start : start + step] for start in range(0, len(batch), step)
        ]
        scores = [
            broadcast_model.value.scores(texts, neighbours, sharpness)
            for texts in slices
        ]
        return pa.array(np.concatenate(scores))

    scores = compute_batched_column(
        documents.sparkSession, score_batch, "double", text=col("text")
    )
    return documents.withColumn("score", scores)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix for ``texts``.

    The four term families are hashed words, character-class byte trigrams, the distance to a word's
    previous occurrence, and the same distance for word trigrams.
    """
    words = WordBatch(texts)
    classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    ).astype(np.int16)
    shapes = (classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:])[: words.gaps[-1]]
    # Mask the last byte of each text's final shape trigram, as it belongs to the next text.
    shapes[words.gaps[1:] - 1] &= ~7
    trigram_starts, trigram_offsets = words.windows(3)
    trigram_distances = _repeat_distances(
        words.phrases(3)[trigram_starts], trigram_offsets
    )
    families = [
        _count_terms_per_text(
            (words.hashes % _WORD_TERMS).view(np.int64), words.bounds, _WORD_TERMS
        ),
        _count_terms_per_text(shapes, words.gaps, _SHAPE_TERMS),
        _count_terms_per_text(
            _repeat_distances(words.hashes, words.bounds), words.bounds, _REPEAT_TERMS
        ),
        _count_terms_per_text(trigram_distances, trigram_offsets, _REPEAT_TERMS),
    ]
    return np.hstack(families, dtype=np.float32) * (words.counts > 0)[:, None]


def _fit_model_arrays(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[Columns]:
    """Fit the :class:`QualityModel` arrays, materialising the TF-IDF matrix one block at a time."""
    n_terms = _TERM_FAMILY_OFFSETS[-1]
    blocks = []
    labels = []
    for batch in batches:
        blocks.append(
            flatten_binary_array(batch["counts"], np.float32)[0].reshape(-1, n_terms)
        )
        labels += batch["label"].to_pylist()
    doc_freq = sum(
        (np.count_nonzero(counts, axis=0) for counts in blocks), np.zeros(n_terms)
    )
    idf = 1 + np.log((1 + len(labels)) / (1 + doc_freq))
    gram_matrix = np.zeros((n_terms, n_terms))
    for tfidf in (_compute_tfidf(counts, idf) for counts in blocks):
        gram_matrix += tfidf.T @ tfidf
    eigenvalues, components = np.linalg.eigh(gram_matrix)
    components = components[:, np.flatnonzero(eigenvalues > 1e-9)[-dimensions:]]
    vectors = b"".join(
        _l2_normalise(_compute_tfidf(counts, idf) @ components).tobytes()
        for counts in blocks
    )
    yield {
        "values": [
            idf.tobytes(),
            components.tobytes(),
            vectors,
            np.array(labels).tobytes(),
        ]
    }


def _repeat_distances(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to the previous equal hash in the same text, or 0."""
    text_idx = offsets_to_segment_ids(offsets)
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    values = sorted_keys >> index_bits
    positions = (sorted_keys & (1 << index_bits) - 1).view(np.int64)
    repeat_idx = np.flatnonzero(values[1:] == values[:-1])
    previous = positions[repeat_idx]
    current = positions[repeat_idx + 1]
    distances = np.zeros(len(hashes), np.int64)
    distances[current] = np.frexp(current - previous)[1] * (
        text_idx[previous] == text_idx[current]
    )
    return np.minimum(distances, _REPEAT_TERMS - 1)


def _count_terms_per_text(
    terms: np.ndarray, offsets: np.ndarray, n_terms: int
) -> np.ndarray:
    flat_idx = np.repeat(np.arange(len(offsets) - 1) * n_terms, np.diff(offsets))
    flat_idx += terms
    return np.bincount(flat_idx, minlength=(len(offsets) - 1) * n_terms).reshape(
        -1, n_terms
    )


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequency, normalising term families to equal weight."""
    weights = np.sqrt(counts) * idf
    for family in np.split(weights, _TERM_FAMILY_OFFSETS[1:-1], axis=1):
        family[:] = _l2_normalise(family)
    return weights


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
