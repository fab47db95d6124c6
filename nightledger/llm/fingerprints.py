"""Order MinHash document fingerprints, which reflect edit distance rather than set overlap.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (2019). Each k-mer is tagged with its occurrence number, so repeats are distinct.
Each signature part takes the first few k-mers of a random permutation, sorts them by position and
hashes them together. A part matches only if both texts contain those k-mers in the same order.

The permutations are read from evenly spaced starting points on a single hash ring, so each text
needs two full sorts regardless of the number of parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, regexp_extract_all, size, zip_with

from nightledger.llm.batches import to_code_points, map_text_batches, find_run_starts
from nightledger.llm.hashing import mix64, ngram_hashes

# Pack each k-mer into a uint64 for fast sorting: hash in the high bits, position in the low bits.
_POSITION_MASK = np.uint64(2**32 - 1)
_PART_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``parts`` hashes, each over ``tuple_size`` k-mers of ``k`` code points.

    Null text is treated as empty, and a text shorter than ``k`` is a single k-mer. Fingerprints
    are deterministic and independent of other rows. Ties between k-mer hashes are broken by
    position in the text.
    """

    k: int = 8
    tuple_size: int = 2
    parts: int = 64

    def fingerprint(self, text: Column | str) -> Column:
        """Return the signature of the full text, encoded as eight hex digits per part."""

        def kernel(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.signature, texts.to_pylist()), pa.string())

        return map_text_batches(text, lambda: kernel, "string")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching parts (0 to 1), or null if either fingerprint is null."""
        part_pattern = lit(f".{{{_PART_DIGITS}}}")
        part_arrays = (
            regexp_extract_all(column, part_pattern, 0) for column in (left, right)
        )
        return (
            size(array_remove(zip_with(*part_arrays, lambda a, b: a == b), False))
            / self.parts
        )

    def signature(self, text: str) -> str:
        """Compute the fingerprint of a single string."""
        code_points = to_code_points(text)
        hashes = ngram_hashes(code_points, min(self.k, len(code_points)))
        positions = np.arange(len(hashes), dtype=np.uint64)
        kmers = np.sort(hashes & ~_POSITION_MASK | positions)
        run_starts = find_run_starts(kmers & ~_POSITION_MASK)
        occurrence = positions - np.repeat(
            positions[run_starts], np.diff(run_starts, append=len(kmers))
        )
        ring = np.sort(
            mix64(kmers & ~_POSITION_MASK | occurrence) & ~_POSITION_MASK
            | kmers & _POSITION_MASK
        )

        ring_starts = (
            np.arange(self.parts, dtype=np.uint64) * (2**32 // self.parts) << 32
        )
        indices = np.searchsorted(ring, ring_starts)[:, None] + np.arange(
            self.tuple_size
        )
        selected = ring[indices % len(ring)]
        ordered_hashes = (
            np.sort(selected << 32 | selected >> 32, axis=1) & _POSITION_MASK
        )
        tuple_hashes = ngram_hashes(ordered_hashes.ravel(), self.tuple_size)[
            :: self.tuple_size
        ]
        return (tuple_hashes >> 32).astype(">u4").tobytes().hex()
