"""Score documents with an attention model and a unigram baseline, both trained on the corpus.

Texts are tokenized once and materialised as a table. Every token id of every training document is
then counted and used in a gradient step: each task trains a model replica on its shard, and Spark
averages the replicas.
"""

import copy
import math
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    nvl,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from repotide.llm.attention import Architecture, AttentionModel
from repotide.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    column,
    flatten_binary_array,
    map_batches,
    map_groups,
    map_partitions,
    rows_to_binary_array,
    find_run_offsets,
)
from repotide.llm.subwords import Encoder, shared_encoder, load_tokenizer_definition
from repotide.llm.words import WordBatch, sequence_hashes
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table, observe_metrics

_WORDS_PER_TALLY = 1 << 22
# Hashing makes many passes over its arrays, so they must fit in the CPU cache.
_WORDS_PER_HASHING = 1 << 13
_IDS_PER_SHUFFLE = 1 << 19
_VALUES_PER_CHUNK = 1_024
_GROWTH = 8
_MAX_PASSES = 4


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
    smoothing: float = 0.1,
    common_words: int = 1 << 22,
    ids_per_shard: int = 1 << 21,
    max_shards: int = 4_096,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return two log10 probabilities for every row.

    ``n_tokens`` counts a text's ASCII-lowercased words plus an end-of-sequence (EOS) token.
    ``score`` comes from the attention model, over the corresponding ``n_subwords`` token ids.
    ``base_score`` uses each token's smoothed frequency among the ``train_tokens``, and ``n_known``
    counts the tokens seen in training. Counts for at most ``common_words`` words are broadcast;
    the rest are joined. Words are identified by 64-bit hashes. The tokenizer must be byte-level.

    A null or empty text has only the EOS token. Long texts are scored in full, window by window.
    Every row is a separate document, including duplicates, and a null ``held_out`` counts as true.
    Without training rows, all token ids are equally likely and ``base_score`` is 0. Empty input
    returns no rows. Other columns are ignored. The model is independent of input partitioning.
    """
    corpus = _Corpus(documents, held_out, tokenizer_path)
    model = _train(corpus, architecture, ids_per_shard, max_shards)

    word_counts, total_tokens, vocab_size = corpus.word_counts()
    is_common = col("count") > total_tokens // common_words
    common = word_counts.where(is_common).toArrow()
    broadcast_models = documents.sparkSession.sparkContext.broadcast(
        (
            model,
            column(common, "word"),
            np.log10(1 + column(common, "count") / smoothing),
        )
    )
    reader = corpus.reader

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        attention_model, vocab, gains = broadcast_models.value
        vocab = pd.Index(vocab)
        gains = np.append(gains, 0)
        for batch in batches:
            ids, offsets = reader.ids(batch)
            hashes, word_offsets = reader.words(ids, offsets)
            vocab_indices = vocab.get_indexer(hashes)
            rare = np.flatnonzero(vocab_indices < 0)
            yield {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(word_offsets),
                "n_subwords": np.diff(offsets),
                "score": attention_model.score(ids, offsets),
                "gain": np.add.reduceat(gains[vocab_indices], word_offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare, word_offsets), hashes[rare]
                ),
            }

    # A token's gain is its log10 probability ratio to an out-of-vocabulary (OOV) token.
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_subwords long, score double, gain double,"
        " rare array<long>"
    )
    scored = keep_as_table(
        map_partitions(corpus.rows, score_partition, schema).withColumns(
            {
                "row": monotonically_increasing_id(),
                "n_common": expr("n_tokens - size(rare)"),
            }
        )
    )
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_gains = (
        lookup(rare_words, word_counts.where(~is_common), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(smoothing / (total_tokens + smoothing * (vocab_size + 1)))
    base_score = col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
    return scored.join(rare_gains, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "n_subwords",
    )


class _TokenReader:
    """Reads stored token ids on executors. The EOS id follows the tokenizer's last id."""

    def __init__(self, encoder: Encoder):
        self.end_id = encoder.vocabulary_size
        self.id_type = np.min_scalar_type(self.end_id)
        self._opens_word = np.append(encoder.opens_with_space, True)

    def ids(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary_array(batch["ids"], self.id_type)

    def words(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of every word and EOS token, and their offsets by document.

        Token ids identify a word uniquely, so they are hashed directly.
        """
        word_starts = np.append(np.flatnonzero(self._opens_word.take(ids)), len(ids))
        hashes = np.empty(len(word_starts) - 1, np.uint64)
        for start in range(0, len(hashes), _WORDS_PER_HASHING):
            chunk = word_starts[start : start + _WORDS_PER_HASHING + 1]
            chunk_hashes = sequence_hashes(ids[chunk[0] : chunk[-1]], chunk - chunk[0])
            hashes[start : start + len(chunk_hashes)] = chunk_hashes
        return hashes.view(np.int64), np.searchsorted(word_starts, offsets)


class _Corpus:
    """Tokenized documents. ``turn`` is a deterministic pseudorandom sort key in [0, 1)."""

    def __init__(
        self, documents: DataFrame, held_out: Column, tokenizer_path: str | None
    ):
        sc = documents.sparkSession.sparkContext
        definition = sc.broadcast(load_tokenizer_definition(tokenizer_path))
        if not shared_encoder(definition.value).byte_level:
            raise ValueError(
                "scoring needs a byte-level tokenizer, whose ids spell every word"
            )
        self.reader = reader = _TokenReader(shared_encoder(definition.value))

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            words = WordBatch(batch["text"], lower=True)
            content, word_starts = words.spaced
            texts = to_binary_array(content, word_starts[words.bounds])
            ids, offsets = shared_encoder(definition.value).encode(texts, reader.end_id)
            encoded = to_binary_array(ids.astype(reader.id_type), offsets)
            return {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "ids": encoded,
            }

        texts = documents.select(
            col("doc_id").cast("long"),
            nvl(held_out, lit(True)).alias("held_out"),
            "text",
        )
        tokenized = map_batches(
            texts, encode_batch, "doc_id long, held_out boolean, ids binary"
        )
        sort_key = shiftrightunsigned(xxhash64("doc_id", "ids"), 11) / 2.0**53
        self.rows = keep_as_table(tokenized.withColumn("turn", sort_key))
        self.training = self.rows.where("NOT held_out").select("turn", "ids")

    def id_counts(self) -> np.ndarray:
        """Return the count of each token id in the training documents."""
        totals = self._counted[0].where("NOT is_word").toArrow()
        return np.bincount(
            column(totals, "key"), column(totals, "count"), self.reader.end_id + 1
        )

    def word_counts(self) -> tuple[DataFrame, int, int]:
        """Return the training set's counts per ``word``, total word count and vocabulary size."""
        counts, metrics = self._counted
        words = counts.where("is_word").selectExpr("key AS word", "count")
        return words, metrics["tokens"] or 0, metrics["words"]

    @cached_property
    def _counted(self) -> tuple[DataFrame, dict]:
        """Word and token id counts, computed in a single pass over the training documents."""
        reader = self.reader
        vocab_size = self.reader.end_id + 1

        def to_columns(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> Columns:
            return {
                "is_word": np.full(len(keys), is_word),
                "key": keys,
                "count": counts,
            }

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            id_counts = np.zeros(vocab_size, np.int64)

            def count_ids_and_hash_words(batch: pa.RecordBatch) -> np.ndarray:
                ids, offsets = reader.ids(batch)
                id_counts[:] += np.bincount(ids, minlength=vocab_size)
                return reader.words(ids, offsets)[0]

            for chunks in _batch_arrays(
                map(count_ids_and_hash_words, batches), _WORDS_PER_TALLY
            ):
                word_hashes = np.concatenate(chunks)
                word_hashes.sort()
                run_offsets = find_run_offsets(word_hashes)
                yield to_columns(
                    True, word_hashes[run_offsets[:-1]], np.diff(run_offsets)
                )
            yield to_columns(False, np.flatnonzero(id_counts), id_counts[id_counts > 0])

        partial_counts = map_partitions(
            self.training, count_tokens, "is_word boolean, key long, count long"
        )
        counts, observation = observe_metrics(
            partial_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count")),
            tokens=expr("sum(if(is_word, count, 0))"),
            words=expr("count(if(is_word, 1, NULL))"),
        )
        return keep_as_table(counts), observation.get


def _train(
    corpus: _Corpus, architecture: Architecture, ids_per_shard: int, max_shards: int
) -> AttentionModel:
    """Train on all training documents in rounds of geometrically increasing size.

    Replicas can only be averaged once their hidden units are aligned, so the first round uses a
    single shard. A corpus smaller than one shard is trained on for several epochs.
    """
    counts = corpus.id_counts()
    model = AttentionModel(counts, architecture)
    total_ids = int(counts.sum())
    for _ in range(
        min(-(-ids_per_shard // total_ids), _MAX_PASSES) if total_ids else 0
    ):
        start, round_size = 0, ids_per_shard
        while start < total_ids:
            end = min(start + round_size, total_ids)
            rows = corpus.training.where(col("turn") >= start / total_ids)
            rows = rows.where(col("turn") < end / total_ids)
            n_shards = min(-(-(end - start) // ids_per_shard), max_shards)
            model.state += _compute_mean_update(rows, n_shards, model, corpus.reader)
            start, round_size = end, round_size * _GROWTH
    return model


def _compute_mean_update(
    rows: DataFrame, n_shards: int, model: AttentionModel, reader: _TokenReader
) -> np.ndarray:
    """Train a model replica on each shard and return the mean of their state deltas."""
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    state_size = len(model.state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica = copy.copy(broadcast_model.value)
        delta = np.pad(replica.state, (0, -state_size % _VALUES_PER_CHUNK))
        replica.state = delta[:state_size]
        encoded = map(reader.ids, batches)
        sequences = (
            seq for ids, offsets in encoded for seq in np.split(ids, offsets[1:-1])
        )
        for buffer in _batch_arrays(sequences, _IDS_PER_SHUFFLE):
            replica.learn(
                np.concatenate(buffer), lengths_to_offsets([len(seq) for seq in buffer])
            )
        replica.state -= broadcast_model.value.state
        delta = delta.reshape(-1, _VALUES_PER_CHUNK)
        updated_chunks = np.flatnonzero(delta.any(axis=1))
        yield {
            "chunk": updated_chunks,
            "change": rows_to_binary_array(delta[updated_chunks]),
        }

    def average_deltas(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        deltas = flatten_binary_array(batch["change"], np.float32)[0].reshape(
            len(batch), -1
        )
        sums = [
            group.sum(axis=0, dtype=float) for group in np.split(deltas, offsets[1:-1])
        ]
        means = (np.stack(sums) / n_shards).astype(np.float32)
        yield {
            "chunk": batch["chunk"].take(offsets[:-1]),
            "change": rows_to_binary_array(means),
        }

    schema = "chunk long, change binary"
    sharded = rows.repartitionById(n_shards, F.hash("turn")).sortWithinPartitions(
        "turn"
    )
    deltas = map_partitions(sharded, train_shard, schema)
    means = map_groups(deltas, ["chunk"], [], average_deltas, schema).toArrow()
    broadcast_model.destroy()
    delta = np.zeros(
        (-(-state_size // _VALUES_PER_CHUNK), _VALUES_PER_CHUNK), np.float32
    )
    values, _ = flatten_binary_array(means["change"].combine_chunks(), np.float32)
    delta[column(means, "chunk")] = values.reshape(-1, _VALUES_PER_CHUNK)
    return delta.ravel()[:state_size]


def _batch_arrays(
    arrays: Iterable[np.ndarray], size: int
) -> Iterator[list[np.ndarray]]:
    """Group consecutive arrays into lists, flushing each once it has at least ``size`` values."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer
