"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is its lowest-ranked phrase (word n-gram), so identical windows have the same
minimiser. Consecutive windows that share one form a *run*, known as a super-k-mer in k-mer counting
(Deorowicz, Kokot, Grabowski and Debudaj-Grabysz, "KMC 2", 2015). Each run is shuffled to its
minimiser's bucket as a single string, where its windows are sorted and compared word by word.

Four optimisations keep the buckets small without changing the result:

- Frequent phrases rank last, so the text around boilerplate gets its own minimisers.
- A minimiser found in only one document cannot yield a duplicate, so its runs are filtered out.
- Identical runs are deduplicated, so only the text of the first occurrence is shuffled.
- A bucket that is still skewed is split by repartitioning its windows on their own hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from repotide.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    column,
    compute_batched_column,
    map_batches,
    map_groups,
    map_partitions,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from repotide.llm.words import WordBatch
from repotide.operators.joins import lookup
from repotide.scratch import keep_as_table, observe_metrics

_MINIMISER_WORDS = 10
_FREQUENT_PHRASES = 1 << 18
_FREQUENT_IN_BATCH = 3
_FILTER_BITS = 24
_TEXT_BITS = 16
_RUNS_PER_BATCH = 1 << 14
# The checksum distinguishes different texts that share a doc_id.
_TEXT_KEY_COLUMNS = ["doc_id", "checksum"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REWRITTEN_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start int, end int>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, runs_per_bucket: int = 4_096
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, ignoring whitespace differences. The remaining
    ``text`` keeps its formatting. Adds ``n_words``, ``n_removed`` and ``removed`` (the removed
    spans as word indices), overwriting columns with those names and preserving all others.

    Null text stays null and has zero words. Texts shorter than the window and duplicates within one
    id are kept. Rows with a null id are excluded from matching. Every input row is returned.
    """
    keyed_docs = documents.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        F.hash("text").alias("checksum"),
    )
    texts = keyed_docs.select(*_TEXT_KEY_COLUMNS, "row.text").filter(
        "doc_id IS NOT NULL"
    )
    runs = keep_as_table(_find_shared_runs(texts, window))

    unique_runs = runs.groupBy("bucket", "digest", "windows").agg(
        F.min(struct(*_TEXT_KEY_COLUMNS, "start")).alias("first")
    )
    skewed_buckets = (
        unique_runs.groupBy("bucket").count().filter(col("count") > runs_per_bucket)
    )
    run_struct = struct(
        "bucket",
        "digest",
        "first.start",
        "windows",
        isnotnull("count").alias("crowded"),
    )
    runs_by_doc = (
        lookup(unique_runs, skewed_buckets, "bucket", "left")
        .groupBy("first.doc_id", "first.checksum")
        .agg(collect_list(run_struct).alias("runs"))
    )
    # Both document joins are left joins that carry the full row, so they reuse one shuffle.
    docs_with_runs = keyed_docs.join(runs_by_doc, _TEXT_KEY_COLUMNS, "left").select(
        "doc_id", "runs", when(isnotnull("runs"), col("row")).alias("row")
    )
    run_texts = map_partitions(
        docs_with_runs,
        partial(_extract_runs, window=window),
        "bucket long, digest binary, offset int, doc_id long, words binary",
    )
    matches = map_groups(
        run_texts,
        ["bucket"],
        [],
        partial(_find_duplicate_windows, window=window),
        "digest binary, owner long, low int, high int",
    )
    matches = matches.groupBy("digest", "owner").agg(F.min("low"), F.max("high"))

    # The windows of a run overlap, so its duplicate windows form one contiguous span of words.
    span = struct(
        expr("start + if(doc_id > owner, 0, low) AS start"),
        expr(f"start + if(doc_id > owner, windows - 1, high) + {window} AS end"),
    )
    spans = (
        lookup(runs, matches.toDF("digest", "owner", "low", "high"), "digest")
        .filter("doc_id > owner OR low <= high")
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(collect_list(span).alias("spans"))
    )
    inputs = {"text": col("row.text"), "spans": col("spans")}
    rewritten = compute_batched_column(
        documents.sparkSession, _remove_spans, _REWRITTEN_SCHEMA, **inputs
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed", "removed"):
        row = row.withField(name, col("rewritten")[name])
    result = keyed_docs.join(spans, _TEXT_KEY_COLUMNS, "left").withColumn(
        "rewritten", rewritten
    )
    return result.select(row.alias("row")).select("row.*")


def _find_shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the position and digest of each run whose minimiser occurs in multiple documents."""
    phrase = min(_MINIMISER_WORDS, (window + 1) // 2)
    counts = map_batches(
        texts.select("text"),
        partial(_find_frequent_phrases, phrase=phrase),
        "key long, texts long",
    )
    counts = counts.groupBy("key").agg(F.sum("texts").alias("texts"))
    counts, metrics = observe_metrics(counts, total=zeroifnull(F.sum("texts")))
    # Fewer than n phrases can each exceed 1/n of the total, which bounds the broadcast size.
    counts = keep_as_table(counts).filter(
        col("texts") > metrics.get["total"] // _FREQUENT_PHRASES
    )
    frequent_keys = texts.sparkSession.sparkContext.broadcast(
        column(counts.toArrow(), "key")
    )

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        is_frequent = np.zeros(1 << _FILTER_BITS, bool)
        is_frequent[frequent_keys.value >> (64 - _TEXT_BITS - _FILTER_BITS)] = True
        return (
            _compute_minimiser_runs(batch, window, phrase, is_frequent)
            for batch in batches
        )

    schema = (
        "doc_id long, checksum int, start int, windows int, bucket long, digest binary"
    )
    runs = keep_as_table(map_partitions(texts, compute_runs, schema))
    buckets = runs.groupBy("bucket").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return lookup(runs, buckets.filter("shared"), "bucket", "left_semi")


def _find_frequent_phrases(batch: pa.RecordBatch, phrase: int) -> Columns:
    """Return the hash prefix and document frequency of each frequent phrase in the batch."""
    words = WordBatch(batch["text"])
    phrase_starts, offsets = words.windows(phrase)
    text_idx = offsets_to_segment_ids(offsets).view(np.uint64) & (1 << _TEXT_BITS) - 1
    pairs = np.sort(
        words.phrases(phrase)[phrase_starts] >> _TEXT_BITS << _TEXT_BITS | text_idx
    )
    keys = (pairs[find_run_offsets(pairs)[:-1]] >> _TEXT_BITS).view(np.int64)
    runs = find_run_offsets(keys)
    frequent_idx = np.flatnonzero(np.diff(runs) >= _FREQUENT_IN_BATCH)
    return {
        "key": keys[runs[frequent_idx]],
        "texts": runs[frequent_idx + 1] - runs[frequent_idx],
    }


def _compute_minimiser_runs(
    batch: pa.RecordBatch, window: int, phrase: int, is_frequent: np.ndarray
) -> Columns:
    words = WordBatch(batch["text"])
    hashes = words.phrases(phrase)
    phrases_per_window = window - phrase + 1
    min_ranks, covered = hashes >> 1, 1
    min_ranks[is_frequent[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]] |= 1 << 63
    while covered < phrases_per_window:
        step = min(covered, phrases_per_window - covered)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        covered = covered + step
    window_starts, offsets = words.windows(window)
    minimisers = min_ranks[window_starts]
    text_idx = offsets_to_segment_ids(offsets)

    # Periodic text can keep one minimiser indefinitely, so split runs at the usual maximum length.
    run_offsets = find_run_offsets(minimisers, text_idx)
    n_splits = -(-np.diff(run_offsets) // phrases_per_window)
    run_starts = (
        np.repeat(run_offsets[:-1], n_splits)
        + concat_ranges(0, n_splits) * phrases_per_window
    )
    window_counts = np.diff(run_starts, append=len(window_starts))
    run_texts = _join_word_spans(
        words, window_starts[run_starts], window_counts + window - 1
    )
    return {
        **{name: batch[name].take(text_idx[run_starts]) for name in _TEXT_KEY_COLUMNS},
        "start": run_starts - offsets[text_idx[run_starts]],
        "windows": window_counts,
        "bucket": minimisers[run_starts].view(np.int64),
        "digest": list(map(xxhash.xxh3_128_digest, run_texts)),
    }


def _join_word_spans(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Return the words of each span joined by single spaces."""
    content, offsets = words.spaced
    slices = map(
        slice, (offsets[starts] + 1).tolist(), offsets[starts + lengths].tolist()
    )
    return map(content.tobytes().__getitem__, slices)


def _extract_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Extract the text of each listed run, emitting one row per window for skewed buckets."""
    for batch in batches:
        batch = batch.filter(batch["runs"].is_valid())
        words = WordBatch(batch["row"].field("text"))
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        n_splits = np.where(column(runs, "crowded"), column(runs, "windows"), 1)
        text_idx = np.repeat(batch["runs"].value_parent_indices().to_numpy(), n_splits)
        runs = runs.take(
            offsets_to_segment_ids(lengths_to_offsets(n_splits))
        ).append_column("text", pa.array(text_idx))
        runs = runs.append_column("offset", pa.array(concat_ranges(0, n_splits)))
        for chunk_start in range(0, len(runs), _RUNS_PER_BATCH):
            chunk = runs.slice(chunk_start, _RUNS_PER_BATCH)
            is_skewed = column(chunk, "crowded")
            buckets = column(chunk, "bucket").copy()
            starts = words.bounds[column(chunk, "text")] + column(chunk, "start")
            lengths = np.where(is_skewed, 1, column(chunk, "windows")) + window - 1
            run_texts = list(
                _join_word_spans(words, starts + column(chunk, "offset"), lengths)
            )
            for run_idx in np.flatnonzero(is_skewed):
                buckets[run_idx] = xxhash.xxh3_64_intdigest(run_texts[run_idx]) >> 1
            yield {
                "bucket": buckets,
                "digest": chunk["digest"],
                "offset": chunk["offset"],
                "doc_id": batch["doc_id"].take(chunk["text"]),
                "words": run_texts,
            }


def _find_duplicate_windows(
    batch: pa.RecordBatch, _: np.ndarray, window: int
) -> Iterator[Columns]:
    """Find each run's first and last window seen in an earlier document; low > high if none."""
    words = pc.split_pattern(batch["words"], " ")
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = words.value_lengths().to_numpy()
    counts = lengths - window + 1
    windows = sliding_window_view(codes, window)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ]
    windows = windows.view(f"S{window * codes.itemsize}").ravel()

    order = np.argsort(windows, kind="stable")
    group_offsets = find_run_offsets(windows[order])
    doc_ids = np.repeat(column(batch, "doc_id"), counts)[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, group_offsets[:-1])[
            offsets_to_segment_ids(group_offsets)
        ]
    )

    offsets = concat_ranges(column(batch, "offset"), counts)
    run_starts = lengths_to_offsets(counts)[:-1]
    yield {
        "digest": batch["digest"],
        "owner": batch["doc_id"],
        "low": np.minimum.reduceat(np.where(is_duplicate, offsets, window), run_starts),
        "high": np.maximum.reduceat(np.where(is_duplicate, offsets, -1), run_starts),
    }


def _remove_spans(batch: pa.RecordBatch) -> pa.Array:
    """Merge each text's spans and remove them, along with their trailing whitespace."""
    words = WordBatch(batch["text"])
    spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
    text_idx = batch["spans"].value_parent_indices().to_numpy()
    # Leave one unused index after each text so that spans of adjacent texts are not merged.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    opened = np.bincount(
        text_offsets[text_idx] + column(spans, "start"), minlength=text_offsets[-1]
    )
    closed = np.bincount(
        text_offsets[text_idx] + column(spans, "end"), minlength=text_offsets[-1]
    )
    edges = np.flatnonzero(np.diff(np.cumsum(opened - closed) > 0, prepend=False))
    span_offsets = np.searchsorted(edges[::2], text_offsets)
    text_idx = offsets_to_segment_ids(span_offsets)
    starts = edges[::2] - text_offsets[text_idx]
    ends = edges[1::2] - text_offsets[text_idx]

    byte_starts = words.starts[words.bounds[text_idx] + starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.bounds[text_idx] + ends
    ]
    sizes = np.minimum(next_word_starts, words.gaps[text_idx + 1]) - byte_starts
    content = np.delete(
        words.data, np.concatenate([words.gaps, concat_ranges(byte_starts, sizes)])
    )
    byte_offsets = (
        words.gaps
        - np.arange(len(words.gaps))
        - lengths_to_offsets(sizes)[span_offsets]
    )
    cleaned_texts = (
        to_binary_array(content, byte_offsets).cast(pa.binary()).view(pa.string())
    )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = {
        "text": pc.if_else(batch["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(span_offsets, removed_spans).cast(
            _SPANS_TYPE
        ),
    }
    return pa.record_batch(columns).to_struct_array()
