"""Working on Arrow batches inside tasks, a bounded piece at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from nightledger.llm.corpus import valid_text

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[pa.Array], pa.Array]

# Working arrays are many times larger than their text, and are fastest while they fit a cache.
_SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 64


def map_text_batches(
    text: Column | str, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """A column made from whole texts by a kernel that each task builds once. Null is empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for part in iter_text_slices(texts):
                yield kernel(texts[part])

    return arrow_udf(apply, result_type)(valid_text(text))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut an array of texts, between texts, into slices of like size."""
    so_far = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    starts = find_run_starts(so_far // _SLICE_BYTES).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Each value of an integer column that rows are sorted by, with a stream of its rows."""

    def pieces() -> Batches:
        for batch in batches:
            starts = find_run_starts(batch[key].to_numpy()).tolist()
            for start, end in itertools.pairwise([*starts, len(batch)]):
                yield batch[start:end]

    return itertools.groupby(pieces(), lambda piece: piece[key][0].as_py())


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and the bounds of each list in them."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several pieces starts when they are put in a row, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each place in a row of pieces, the number of its piece."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several spans, one span after the other."""
    ends = np.cumsum(lengths)
    places = np.repeat(starts + lengths - ends, lengths)
    return places + np.arange(len(places))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values starts."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
