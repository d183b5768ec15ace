"""Vectorised splitting of texts into words, represented as UTF-8 byte offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from repotide.llm.batches import lengths_to_offsets, flatten_binary_array, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare, and cheaper to hash individually than in vectorised eight-byte chunks.
_SHORT_WORD_BYTES = 48


class WordBatch:
    """The words of a batch of texts, indexed consecutively across texts. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    up to ``bounds[t + 1]``. In ``data``, text ``t`` follows a separator space at ``gaps[t]`` and
    ends at ``gaps[t + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        content, offsets = flatten_binary_array(texts)
        self.data = np.insert(content, np.append(offsets, [len(content)] * 8), _SPACE)
        self.gaps = offsets + np.arange(len(offsets))
        if lower:
            self.data |= (self.data - ord("A") < 26).view(np.uint8) * 32
        self._solid = (self.data != _SPACE) & (self.data - ord("\t") > 4)
        boundaries = np.flatnonzero(self._solid[1:] != self._solid[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.gaps)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = splitmix64(prefixes) + lengths.view(np.uint64) * _HASH_MULTIPLIER
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = uint64_view[
                self.starts[pending] + offset
            ] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return splitmix64(hashes)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated bytes of all words, each prefixed with one space, and their offsets."""
        mask = self._solid.copy()
        mask[:-1] |= self._solid[1:]
        content = self.data[mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        content[offsets[:-1]] = _SPACE
        return content, offsets

    def phrases(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        count = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + count]
        return splitmix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``size``-word window within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of unsigned integers; none may be empty."""
    position_keys = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    position_keys *= _HASH_MULTIPLIER
    position_keys += values
    return np.diff(
        np.cumsum(splitmix64(position_keys))[offsets[1:] - 1], prepend=np.uint64(0)
    )
