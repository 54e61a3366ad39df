"""Vectorized word tokenization and hashing for batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Arrays built from a batch of this size fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The odd multipliers of the SplitMix64 generator.
GOLDEN, SCRAMBLE_1, SCRAMBLE_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def batch_by_bytes(
    texts: Iterable[bytes], max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Batch whole texts in order, flushing once a batch reaches ``max_bytes``. Always yields at least one batch."""
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text)
        batch_bytes += len(text) + 1
    yield batch


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * SCRAMBLE_1
    values ^= values >> 27
    values *= SCRAMBLE_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs, where ``first`` holds hashes and ``second`` holds arbitrary integers."""
    return mix64(first * GOLDEN + second.astype(np.uint64, copy=False))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the frequency of each element's value in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened word tokens for a batch of texts. ``counts`` has one entry per text; other fields have one per word."""

    counts: np.ndarray
    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(texts: list[bytes], separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """Tokenize texts on the separator bytes. ``start`` is a byte offset into the space-joined texts."""
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))),
            np.bool_,
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        start = boundaries[0::2]
        length = boundaries[1::2] - boundaries[0::2]
        counts = np.diff(
            np.searchsorted(start, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        )

        # Read each word in 8-byte chunks, shifting the last chunk to discard bytes past the end of the word.
        n_chunks = (length + 7) >> 3
        chunk_offsets = positions_within_groups(n_chunks) << 3
        uint64_view = np.ndarray(len(data) - 8, "<u8", data, offset=1, strides=1)
        excess_bytes = np.maximum(
            8 + chunk_offsets - np.repeat(length, n_chunks), 0
        ).astype(np.uint64)
        chunk_hashes = combine_hashes(
            mix64(
                uint64_view[np.repeat(start, n_chunks) + chunk_offsets]
                << (excess_bytes << 3)
            ),
            chunk_offsets + 1,
        )
        hashes = combine_hashes(
            np.add.reduceat(chunk_hashes, np.cumsum(n_chunks) - n_chunks), length
        )
        return TokenizedTexts(
            counts,
            np.repeat(np.arange(len(texts)), counts),
            positions_within_groups(counts),
            start,
            length,
            hashes,
        )

    def ngrams(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

        A hash is valid only where ``place >= n - 1``; otherwise the n-gram crosses into the previous text.
        """
        ngram_hashes = self.hashes
        yield ngram_hashes
        for _ in range(1, max_n):
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), self.hashes)
            yield ngram_hashes

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.text, values, len(self.counts))
