"""Set similarity search over one block of sets, using set relations to skip redundant work.

Index-level and answer-level skipping are both from Wang, Qin, Lin, Zhang and Chang, "Leveraging
Set Relations in Exact Set Similarity Join" (2017).

A set is represented by its ``size`` and the tokens it shares with at least one other set, rarest
first. Omitted tokens cannot match and are treated as sorting before all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np

from nightledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    spans,
)

Sizes = TypeVar("Sizes", int, np.ndarray)

_LOW_BITS = 32
_UNKNOWN = -1


@dataclass(frozen=True)
class JaccardThreshold:
    """Integer size and overlap bounds for a Jaccard similarity of at least ``percent``."""

    percent: int

    def least_size(self, size: Sizes) -> Sizes:
        """Return the minimum size of a matching set, which is also a lower bound on overlap."""
        return -(-self.percent * size // 100)

    def least_overlap(self, size: int, other_size: Sizes) -> Sizes:
        return -(-self.percent * (size + other_size) // (100 + self.percent))


class SetIndex:
    """An inverted index over a block of sets.

    Each token's posting list is split into *runs* of equal-sized sets, ordered by the token's
    position in the set. All sets in a run require the same overlap, so once one fails the
    positional filter, the rest of the run is skipped.

    The index caches the previous probe's overlaps. For a highly similar probe, it updates them
    incrementally from the posting lists of the few tokens that differ.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self.sizes, self.threshold = sizes, threshold
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._vocabulary, self._terms = np.unique(tokens, return_inverse=True)

        set_ids = offsets_to_parent_indices(offsets)
        positions = np.arange(len(tokens)) + (sizes - offsets[1:])[set_ids]
        run_keys = self._terms << _LOW_BITS | sizes[set_ids]
        order = np.lexsort((positions, run_keys))
        self._entries = set_ids[order]
        self._list_lengths = np.bincount(self._terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)[:-1]
        self._run_starts = find_run_starts(run_keys[order])
        self._run_keys = run_keys[order][self._run_starts]
        self._run_sizes = sizes[self._entries[self._run_starts]]
        run_ids = offsets_to_parent_indices(np.append(self._run_starts, len(order)))
        self._entry_keys = run_ids << _LOW_BITS | positions[order]

        self._last_terms = np.empty(0, np.int64)
        self._in_last = np.zeros(len(self._vocabulary), bool)
        self._overlaps = np.full(len(sizes), _UNKNOWN)
        self.derived_answers = 0

    def matches(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of sets that are similar to the probe set and no larger than it."""
        terms = np.searchsorted(self._vocabulary, tokens) % len(self._vocabulary)
        positions = np.flatnonzero(self._vocabulary[terms] == tokens)
        terms = terms[positions]
        remaining = len(tokens) - positions
        in_prefix = remaining >= self.threshold.least_size(size)
        candidates = self._candidates(size, terms[in_prefix], remaining[in_prefix])
        if not len(candidates):
            return candidates
        min_overlap = self.threshold.least_overlap(size, self.sizes[candidates])
        return candidates[self._overlaps_with(terms, candidates) >= min_overlap]

    def _candidates(
        self, size: int, terms: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return sets sharing a prefix token that passes the positional filter in both sets."""
        term_keys = terms << _LOW_BITS
        first_runs = np.searchsorted(
            self._run_keys, term_keys | self.threshold.least_size(size)
        )
        run_counts = (
            np.searchsorted(self._run_keys, term_keys | size, "right") - first_runs
        )
        runs = spans(first_runs, run_counts)
        min_overlap = self.threshold.least_overlap(size, self._run_sizes[runs])
        can_match = np.repeat(remaining, run_counts) >= min_overlap
        runs = runs[can_match]
        min_overlap = min_overlap[can_match]
        max_position = self._run_sizes[runs] - min_overlap
        starts = self._run_starts[runs]
        ends = np.searchsorted(
            self._entry_keys, runs << _LOW_BITS | max_position, "right"
        )
        return np.flatnonzero(self._tally(starts, ends - starts))

    def _overlaps_with(self, terms: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        added = terms[~self._in_last[terms]]
        self._in_last[self._last_terms] = False
        self._in_last[terms] = True
        removed = self._last_terms[~self._in_last[self._last_terms]]
        self._last_terms = terms

        is_cached = self._overlaps != _UNKNOWN
        update_cost = (
            self._list_lengths[added].sum() + self._list_lengths[removed].sum()
        )
        if update_cost < self._lengths[candidates[is_cached[candidates]]].sum():
            self._overlaps[is_cached] += (
                self._holders(added) - self._holders(removed)
            )[is_cached]
            self.derived_answers += 1
        else:
            self._overlaps[:] = _UNKNOWN

        uncached = candidates[self._overlaps[candidates] == _UNKNOWN]
        lengths = self._lengths[uncached]
        is_shared = self._in_last[self._terms[spans(self._starts[uncached], lengths)]]
        self._overlaps[uncached] = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return self._overlaps[candidates]

    def _holders(self, terms: np.ndarray) -> np.ndarray:
        return self._tally(self._list_starts[terms], self._list_lengths[terms])

    def _tally(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the occurrences of each set in the given posting list ranges."""
        return np.bincount(
            self._entries[spans(starts, lengths)], minlength=len(self.sizes)
        )
