"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column ``key``."""
    return _group_consecutive_rows(batches, lambda batch: batch[key].to_numpy())


def rebatch_by_size(
    batches: Batches, target_size: int, size_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches whose total size, measured by ``size_fn``, is at most ``target_size`` plus one row.

    Output batch boundaries depend only on row order, not on the input batch boundaries.
    """
    cumulative_size = 0

    def assign_chunk_ids(batch: pa.RecordBatch) -> np.ndarray:
        nonlocal cumulative_size
        row_offsets = cumulative_size + offsets(size_fn(batch))
        cumulative_size = row_offsets[-1]
        return row_offsets[:-1] // target_size

    for _, slices in _group_consecutive_rows(batches, assign_chunk_ids):
        yield pa.concat_batches(list(slices))
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the byte length of each ``text`` plus eight, so that empty texts have a nonzero size."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 8


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a flat binary word array and per-text offsets. Null texts have no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets(is_word)[token_lists.offsets.to_numpy()]


def _group_consecutive_rows(
    batches: Batches, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[int, Batches]]:
    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = key_fn(batch)
            for start, end in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield int(keys[start]), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_keyed_slices(), itemgetter(0))
    )
