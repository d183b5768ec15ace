"""Pack documents into fixed-length sequences, using a plan built from their length histogram.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without
Cross-contamination" (2021). The plan's size depends only on the sequence length, not on the number
of documents.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from repotide.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    column,
    flatten_binary_array,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
)
from repotide.llm.subwords import shared_encoder, load_tokenizer_definition
from repotide.operators.ranking import with_preceding_total
from repotide.scratch import keep_as_table

# The chunks of one sequence in order, as (chunk length, repeat count) pairs.
PackingPattern = tuple[tuple[int, int], ...]

_CHUNKS_PER_BLOCK = 256
_MAX_BLOCKS = 1 << 16
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_position",
    "stride",
)


def pack_documents(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    max_padding: float = math.inf,
) -> DataFrame:
    """Return one row per document chunk, positioned in a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``. If it exceeds ``capacity``, it is
    split into full sequences and a remainder. The output columns are ``doc_id``, ``start``,
    ``length``, ``doc_tokens``, ``ids`` (uint32 bytes), ``sequence_id`` and ``offset``; sequences
    are numbered and filled without gaps.

    Some length distributions pack poorly, such as chunks that are all just over half a sequence.
    ``max_padding`` is the padding allowed per token, excluding the last sequence. To stay within
    it, the shortest packs are concatenated, and chunks that cross a sequence boundary are split.

    A null or empty text becomes a single-token chunk. Each row is a separate document, so duplicate
    rows and null ids are all packed. Chunks of equal length are ranked by hash, which makes the
    output deterministic and spreads duplicates apart. Empty input returns no rows. Other columns
    are ignored.
    """
    raw_chunks = _chunk_documents(documents, capacity, end_id, tokenizer_path)
    key_cols = {"piece": monotonically_increasing_id(), "content": xxhash64("ids")}
    chunks = keep_as_table(raw_chunks.withColumns(key_cols), compression="zstd")
    # Collects at most ``capacity`` rows, which produce at most ``capacity`` squared slots.
    histogram = dict(chunks.groupBy("length").count().collect())
    padding_budget = max_padding * sum(
        length * count for length, count in histogram.items()
    )
    patterns = shortest_pack_first(histogram, capacity)
    slots = np.array(list(_slots(patterns, capacity, padding_budget)), np.int64)
    slots = documents.sparkSession.createDataFrame(
        pa.table(list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS)
    )

    # Rank frequent lengths across many blocks to avoid skewing a single task.
    block_counts = [
        histogram.get(length, 0) // _CHUNKS_PER_BLOCK + 1
        for length in range(capacity + 1)
    ]
    block_counts = expr(
        f"array({', '.join(str(min(count, _MAX_BLOCKS)) for count in block_counts)})"
    )
    ranked = with_preceding_total(
        chunks.drop("ids", "doc_tokens").withColumn("one", lit(1)),
        ["length"],
        pmod(xxhash64("doc_id", "start"), block_counts[col("length").cast("int")]),
        ["content", "doc_id", "start", "piece"],
        "one",
    )
    positions = (
        ranked.withColumnRenamed("preceding", "rank")
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("packs", expr("(end_rank - first_rank) div repeats"))
        .selectExpr(
            "piece",
            "first_position + (rank - first_rank) % packs * stride"
            " + (rank - first_rank) div packs * length AS position",
        )
    )
    positioned_chunks = chunks.join(positions, "piece").drop("piece", "content")
    schema = f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    return map_batches(
        positioned_chunks, partial(_assign_to_sequences, capacity=capacity), schema
    )


def assemble_sequences(chunks: DataFrame, capacity: int, padding_id: int) -> DataFrame:
    """Return the padded ``ids`` and the chunks' ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_bytes = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                token_bytes, 4 * capacity, lit(padding_id.to_bytes(4, "little"))
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Lengths are placed longest first, each into the shortest packs so far. Packs that share a
    pattern are updated together, so the cost does not grow with the counts. Patterns are returned
    fullest first.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            placed = min(count, remaining)
            if placed < count:
                heapq.heappush(packs, (pack_length, pattern, count - placed))
            new_pattern = dict(pattern)
            new_pattern[length] = new_pattern.get(length, 0) + 1
            heapq.heappush(
                packs, (pack_length + length, tuple(new_pattern.items()), placed)
            )
            remaining -= placed
        # When no existing pack has space, new packs are filled one at a time.
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    patterns = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return dict(patterns)


def _slots(
    patterns: Mapping[PackingPattern, int], capacity: int, padding_budget: float
) -> Iterator[tuple[int, ...]]:
    """Map ranges of chunk ranks, per length, to their slots in the packing patterns.

    Positions are global offsets across all sequences. Each pack gets its own sequence until
    ``padding_budget`` is exhausted.
    """
    next_rank, pack_start = Counter(), 0
    for pattern, count in patterns.items():
        pack_length = sum(length * repeats for length, repeats in pattern)
        padding_budget -= count * (capacity - pack_length)
        position = pack_start
        stride = capacity if padding_budget >= 0 else pack_length
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, position, stride
            next_rank[length] += count * repeats
            position += length * repeats
        pack_start += count * stride


def _chunk_documents(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    """Tokenize and chunk the documents, storing token ids in the smallest dtype that fits."""
    definition = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer_definition(tokenizer_path)
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoder = shared_encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"], end_id)
        ids = ids.astype(np.min_scalar_type(max(encoder.vocabulary_size - 1, end_id)))
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = offsets_to_segment_ids(lengths_to_offsets(chunk_counts))
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }

    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_batches(texts, chunk_batch, _CHUNK_SCHEMA)


def _assign_to_sequences(batch: pa.RecordBatch, capacity: int) -> Columns:
    """Convert global positions to sequence ids and offsets.

    Chunks that cross a sequence boundary are split, and token ids are cast to uint32.
    """
    token_bytes = flatten_binary_array(batch["ids"])[0]
    lengths = column(batch, "length")
    ids = token_bytes.view(f"u{len(token_bytes) // lengths.sum()}").astype("<u4")
    head_lengths = np.minimum(lengths, capacity - column(batch, "position") % capacity)
    split_lengths = np.stack([head_lengths, lengths - head_lengths], axis=1)
    chunk_idx, is_tail = np.nonzero(split_lengths)
    split_offsets = head_lengths[chunk_idx] * is_tail
    lengths = split_lengths[chunk_idx, is_tail]
    sequence_ids, offsets = np.divmod(
        column(batch, "position")[chunk_idx] + split_offsets, capacity
    )
    return {
        "doc_id": batch["doc_id"].take(chunk_idx),
        "start": column(batch, "start")[chunk_idx] + split_offsets,
        "length": lengths,
        "doc_tokens": batch["doc_tokens"].take(chunk_idx),
        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        "sequence_id": sequence_ids,
        "offset": offsets,
    }
