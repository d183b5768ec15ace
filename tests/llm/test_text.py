"""Batched word splitting, hashing and encoding match the per-text reference results."""

import json
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repotide.llm import subwords
from repotide.llm.subwords import Encoder, shared_encoder, load_tokenizer_definition
from repotide.llm.words import WordBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, encode_text, generate_words, split_words

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　aZé9'.😀", "'s", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)
TOKENIZER_DEFINITION = load_tokenizer_definition()


@given(TEXTS, st.booleans())
@example(EDGE_CASE_TEXTS, True)
@example(
    [" ".join("a" * length + suffix for length in range(60) for suffix in "ab\0")],
    False,
)
@settings(deadline=None)
def test_word_batch_splits_and_hashes_words(texts, lowercase):
    batch = WordBatch(pa.array(["sliced off", *texts], pa.string())[1:], lowercase)
    expected = [word for text in texts for word in split_words(text, lowercase)]
    assert batch.counts.tolist() == [len(split_words(text)) for text in texts]
    assert batch.spaced[0].tobytes().decode() == "".join(
        f" {word}" for word in expected
    )
    assert (
        len(set(zip(expected, batch.hashes)))
        == len(set(expected))
        == len(set(batch.hashes))
    )


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=400)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    ids, offsets = shared_encoder(TOKENIZER_DEFINITION).encode(
        pa.array(texts, pa.string()), 2
    )
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode_text(text, 2) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_PIECES", 20)
    encoder = Encoder(TOKENIZER_DEFINITION)
    for seed in (1, 2, 1, 3):
        text = " ".join(generate_words(seed, 600))
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == encode_text(text, 0)


def test_hash_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(
        subwords, "_hashes_of", lambda pieces: np.zeros(len(pieces), np.int64)
    )
    encoder = Encoder(TOKENIZER_DEFINITION)
    for seed in (1, 2, 1):
        text = " ".join(generate_words(seed, 600))
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == encode_text(text, 0)


def test_cached_pieces_are_not_reencoded(monkeypatch):
    encoder = Encoder(TOKENIZER_DEFINITION)
    texts = [" ".join(generate_words(seed, 600)) for seed in range(3)]
    for text in texts:
        encoder.encode(pa.array([text]), 0)
    monkeypatch.delattr(encoder, "_tokenizer")
    for text in texts:
        assert encoder.encode(pa.array([text]), 70_000)[0].tolist() == encode_text(
            text, 70_000
        )


def test_memory_per_cached_piece_is_bounded():
    encoder = Encoder(TOKENIZER_DEFINITION)
    num_pieces = 50_000
    texts = pa.array([f" {number}" for number in range(num_pieces)])
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts, 0)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes / num_pieces < 60


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding():
    definition = json.dumps(
        json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "NFKC"}}
    )
    encoder = Encoder(definition)
    reference = Tokenizer.from_str(definition)
    ids, _ = encoder.encode(pa.array(EDGE_CASE_TEXTS), 7)
    assert not encoder.byte_level
    assert ids.tolist() == [
        i for text in EDGE_CASE_TEXTS for i in [*reference.encode(text or "").ids, 7]
    ]
