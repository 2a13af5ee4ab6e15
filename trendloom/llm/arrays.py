"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair `(i, k)` with `k < counts[i]`, as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `data`, split at the element `offsets`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_blocks(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts. Only a single-text block can exceed `block_bytes`."""
    offsets = flatten_binary_array(texts)[1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric `keys` so that no group is split across batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_boundaries(
                *(batch[key].to_numpy() for key in keys)
            )[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
    yield from pending


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along edges. `roots` maps each node to its component's smallest node."""
    while True:
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        if not unmerged.any():
            return roots
        src = src[unmerged]
        dst = dst[unmerged]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
