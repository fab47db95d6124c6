"""Vectorized 64-bit hashing of words and n-grams."""

from __future__ import annotations

import numpy as np

from nightledger.llm.batches import lengths_to_offsets, spans

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
_FINAL_SHIFT = 31

WHITE_SPACE = b" \t\n\v\f\r"
_CHUNK_BYTES = 8


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    for shift, multiplier in _MIXERS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> _FINAL_SHIFT)


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive values."""
    num_ngrams = max(0, len(values) - length + 1)
    hashes = np.full(num_ngrams, length, np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_ngrams]
    return mix64(hashes)


def build_byte_class_table(marks: bytes = b"") -> np.ndarray:
    """Build the byte class lookup for :func:`word_hashes`. Runs of ``marks`` are separate words."""
    byte_classes = np.ones(256, np.uint8)
    byte_classes[list(WHITE_SPACE)] = 0
    byte_classes[list(marks)] = 2
    return byte_classes


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes for a flattened byte buffer of texts, and each text's word offsets.

    A word is a run of bytes with the same nonzero byte class.
    """
    byte_classes = np.append(class_table[data], np.uint8(0))
    is_boundary = np.append(True, byte_classes[1:] != byte_classes[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[word_indices]
    return _span_hashes(data, starts, boundaries[word_indices + 1]), np.searchsorted(
        starts, offsets
    )


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte chunks, salting each chunk with the number of bytes remaining."""
    padded = np.append(data, np.zeros(_CHUNK_BYTES, np.uint8))
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + _CHUNK_BYTES - 1) // _CHUNK_BYTES
    chunk_starts = np.repeat(starts, chunk_counts) + _CHUNK_BYTES * spans(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = chunk_view[chunk_starts] << 8 * (
        _CHUNK_BYTES - np.minimum(remaining, _CHUNK_BYTES)
    )
    return mix64(
        np.add.reduceat(
            mix64(chunks + remaining * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    )
