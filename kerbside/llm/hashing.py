"""Vectorized 64-bit hashing of words and shingles, computed directly on the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.batches import Ragged, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def texts_to_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text with one trailing space appended. Nulls are treated as empty strings."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    lengths = pc.binary_length(padded).to_numpy()
    return Ragged.of_lengths(
        np.frombuffer(padded.buffers()[2], np.uint8, lengths.sum()), lengths
    )


class Words(NamedTuple):
    """Byte spans of words in the ``content`` buffer. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize texts on the ``separators`` bytes, which must include the space character."""
        content, text_offsets = texts_to_bytes(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(content.tobytes().translate(is_word_byte), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        return cls(
            content, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def stems(self, max_bytes: int) -> "Words":
        """Truncate each word to at most ``max_bytes`` bytes."""
        return self._replace(lengths=np.minimum(self.lengths, max_bytes))

    def hashes(self) -> Ragged:
        """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        chunk_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        n_chunks = (self.lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) << 3
        remaining = np.repeat(self.lengths, n_chunks) - chunk_offsets
        chunks = (
            chunk_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(
            splitmix64_finalize(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO)
        )[np.cumsum(n_chunks) - 1]
        return Ragged(np.diff(prefix_sums, prepend=np.uint64(0)), self.offsets)


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    n_words = word_hashes.lengths()
    padding = width - 1
    starts = word_hashes.offsets[:-1] + padding * np.arange(len(n_words))
    n_positions = len(word_hashes.values) + padding * len(n_words)
    # Zero padding between texts fills out the single shingle of a text with fewer than `width` words.
    padded = np.zeros(n_positions + padding, np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes.values
    rolling_hashes = np.zeros(n_positions, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_RATIO + padded[offset : offset + n_positions]
        )
    n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
    return Ragged.of_lengths(
        splitmix64_finalize(rolling_hashes[concat_ranges(starts, n_shingles)]),
        n_shingles,
    )
