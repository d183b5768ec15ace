"""Test that packing preserves all tokens, respects capacity and matches per-chunk placement."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repotide.llm import queries
from repotide.llm.packing import assemble_sequences, pack_documents, shortest_pack_first
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    encode_text,
    generate_words,
    unpack_token_ids,
    with_conflicting_columns,
)


def get_sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_packing_matches_per_chunk_packing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 20:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = Counter(shortest_pack_first(Counter(lengths), 20)).elements()
    planned_packs = [list(Counter(dict(pattern)).elements()) for pattern in patterns]
    assert sorted(map(sum, planned_packs)) == sorted(pack_lengths)
    assert sorted(sum(planned_packs, [])) == sorted(lengths)


def test_plan_size_does_not_grow_with_chunk_counts():
    assert shortest_pack_first({6: 10**12, 2: 7 * 10**12}, 10) == {
        ((6, 1), (2, 2)): 10**12,
        ((2, 5),): 10**12,
    }


def test_packs_all_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, " ".join(generate_words(0, 5_000))),
    ]
    rows += [(60, "the same row again")] * 700 + [(60, "another text under that id")]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64, end_id=0
    )
    chunks = packed_df.collect()
    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, encode_text(text, 0)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    actual = [
        (row.doc_id, row.start, row.doc_tokens, tuple(unpack_token_ids(row.ids)))
        for row in chunks
    ]
    assert Counter(actual) == expected
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) == 64

    sequences = [[9] * 64 for _ in lengths]
    for row in chunks:
        sequences[row.sequence_id][row.offset : row.offset + row.length] = (
            unpack_token_ids(row.ids)
        )
    assembled = rows_of(
        assemble_sequences(packed_df, 64, padding_id=9), "sequence_id", "ids"
    )
    assert [unpack_token_ids(ids) for _, ids in assembled] == sequences

    rerun_df = pack_documents(
        documents(spark, rows[::-1], partitions=1), capacity=64, end_id=0
    )
    assert rows_of(rerun_df) == rows_of(packed_df)


@pytest.mark.parametrize("max_padding", [0, 0.1])
def test_splits_chunks_to_stay_within_max_padding(spark, max_padding):
    texts = [" ".join(generate_words(seed, 15)) for seed in range(300)]
    texts = [text for text in texts if len(encode_text(text, 0)) > 32] + EDGE_CASE_TEXTS
    docs_df = documents(spark, enumerate(texts))
    chunks = pack_documents(docs_df, 64, end_id=0, max_padding=max_padding).collect()
    reconstructed = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.start):
        assert row.start == len(reconstructed[row.doc_id]) and row.length > 0
        reconstructed[row.doc_id] += unpack_token_ids(row.ids)
    assert reconstructed == {
        doc_id: encode_text(text, 0) for doc_id, text in enumerate(texts)
    }
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) == 64
    assert sum(64 - length for length in lengths[:-1]) <= max_padding * sum(lengths)
    assert 0 < sum(row.start % 64 > 0 for row in chunks) < len(lengths)


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), capacity=64, end_id=0).isEmpty()


def test_packs_sample_with_under_one_percent_padding(spark, sample):
    texts = rows_of(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text")
    token_ids = {doc_id: encode_text(text, 0) for doc_id, text in texts}
    chunks = queries.sequence_packing(spark, sample).collect()
    for row in chunks:
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    lengths = get_sequence_lengths(chunks)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 1_024 * len(lengths)
    )
