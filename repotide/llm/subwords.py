"""Subword tokenization from a ``tokenizers`` file, caching the token ids of distinct words."""

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from repotide.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
)

_REMEMBERED_PIECES = 600_000
_PIECES_PER_CALL = 256


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that matches the tokenizer's output on full texts, adding no special tokens.

    A plain byte-level tokenizer never merges whitespace with a preceding visible character, or
    punctuation with a letter. Texts are therefore split at those boundaries, and the token ids of
    the pieces are stored in a bounded cache. Any other tokenizer receives the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        ids = list(vocabulary.values())
        self.vocabulary_size = max(ids) + 1
        self.byte_level = _is_plain_byte_level(tokenizer)
        # Byte-level vocabularies represent each byte as one character, and a space as Ġ.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[ids] = [len(token) for token in vocabulary]
        self.opens_with_space = np.zeros(self.vocabulary_size, bool)
        self.opens_with_space[ids] = [token.startswith("Ġ") for token in vocabulary]
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = set(string.punctuation) - set(added_chars)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        # Flat arrays use far less memory than a dict. Hashes are sorted, with a parallel array of
        # cache slots. Slot 0 holds the empty piece, whose sentinel hash keeps searches in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._slots = np.zeros(1, np.int32)
        self._pieces = pa.array([b""], pa.large_binary())
        self._ids = np.zeros(0, np.min_scalar_type(self.vocabulary_size - 1))
        self._bounds = np.zeros(2, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, ending each text with ``end_id``; nulls count as empty."""
        if not self.byte_level:
            encoded = [
                self._ids_of([text or ""]) + [end_id] for text in texts.to_pylist()
            ]
            return np.concatenate(encoded).astype(np.uint32), lengths_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = flatten_binary_array(texts)
        split_points = _find_safe_split_points(data, offsets, self._is_mark)
        self._make_room()
        pieces = to_binary_array(data, split_points).dictionary_encode()
        slots = self._slots_of(pieces.dictionary)
        starts = self._bounds[slots]
        codes = pieces.indices.to_numpy()
        lengths = (self._bounds[slots + 1] - starts).take(codes)
        ids = self._ids.take(concat_ranges(starts.take(codes), lengths)).astype(
            np.uint32
        )
        ends = lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)]
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))

    def _slots_of(self, pieces: pa.Array) -> np.ndarray:
        """Look up the slots of distinct pieces by hash, verify their bytes and cache any misses."""
        hashes = _hashes_of(pieces)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        slots = np.empty_like(order)
        slots[order] = self._slots[positions]
        is_miss = pc.not_equal(self._pieces.take(slots), pieces).to_numpy(
            zero_copy_only=False
        )
        slots[is_miss] = self._learn(pieces.filter(is_miss))
        positions = positions[is_miss[order]]
        miss_idx = order[is_miss[order]]
        self._hashes, self._slots = (
            np.insert(self._hashes, positions, hashes[miss_idx]),
            np.insert(self._slots, positions, slots[miss_idx]),
        )
        return slots

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        raw_pieces = pieces.to_numpy(zero_copy_only=False)
        texts = [piece.decode("utf-8", "replace") for piece in raw_pieces]
        ids = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            ids += self._ids_of(texts[start : start + _PIECES_PER_CALL])
        ids = np.array(ids, self._ids.dtype)
        sizes = np.fromiter(map(len, map(str.encode, texts)), np.int64)
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        slots = np.arange(len(pieces)) + len(self._pieces)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._bounds = np.append(self._bounds, ends + len(self._ids))
        self._ids = np.append(self._ids, ids)
        return slots

    def _ids_of(self, texts: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([texts], **options)[0].ids

    def _make_room(self) -> None:
        """Evict the newest pieces, which tend to be the rarest, until the cache fits its limits."""
        while (
            len(self._pieces) > _REMEMBERED_PIECES
            or len(self._ids) > 8 * _REMEMBERED_PIECES
        ):
            self._pieces = self._pieces[: len(self._pieces) * 7 // 8]
            is_retained = self._slots < len(self._pieces)
            self._hashes, self._slots = (
                self._hashes[is_retained],
                self._slots[is_retained],
            )
            self._bounds = self._bounds[: len(self._pieces) + 1]
            self._ids = self._ids[: self._bounds[-1]]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, whose cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _hashes_of(pieces: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64, len(pieces)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, is_punct: bytes
) -> np.ndarray:
    """Return the byte offsets where splitting does not change the tokenization.

    These are text boundaries, spaces and newlines after a visible character, and punctuation after
    a letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_split[2:] &= data[:-1] != 0xC2
    is_split[3:] &= data[:-2] - 0xE1 > 2
    after_letter = (data[:-1] | 32) - ord("a") < 26
    is_split[1:-1] |= after_letter & np.frombuffer(
        data[1:].tobytes().translate(is_punct), bool
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
