"""Prefix-free parsing (Boucher et al. 2019) and suffix sorting based on the parse.

A rolling hash selects trigger strings. A phrase runs from one trigger to the end of the next, so
every suffix of a text begins with a phrase suffix that ends in its first trigger. These phrase
suffixes are prefix-free. Text suffixes therefore sort by their rank among the suffixes of the
phrase dictionary, and then by the rank of the parse suffix that follows the phrase.

The triggers are closed syncmers (Edgar 2021): strings whose minimum rolling hash is their first or
last. Every string of `depth` bytes contains one, so no phrase is longer than `depth`. Suffixes that
share their first `depth` bytes have the same first trigger, which can serve as a partition key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trendloom.llm.arrays import (
    to_binary_array,
    expand_counts,
    flatten_binary_array,
    splitmix64,
    lengths_to_offsets,
    find_run_boundaries,
)

_ROLLING_BYTES = 4
_ROLLING_BASE = np.uint32(0x9E3779B1)

# Scan for triggers in chunks of this many bytes, so that the hashes stay in the CPU cache.
_STRETCH = 1 << 16


class Parse(NamedTuple):
    """The phrases of a batch of texts, excluding those with fewer than `depth` bytes remaining.

    A phrase is `data[start:end]`, starts at `position` in the text with index `text`, and ends in
    the trigger with hash `trigger`. The lookahead `data[end:reach]` extends its suffixes to `depth`.
    """

    data: np.ndarray
    text: np.ndarray
    position: np.ndarray
    trigger: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach: np.ndarray


def trigger_width(depth: int) -> int:
    """Return the largest width that guarantees a trigger in every string of `depth` bytes."""
    return (depth + min(_ROLLING_BYTES, depth) + 1) // 2


def parse(texts: pa.Array, depth: int) -> Parse:
    """Split texts into phrases. Whether a string is a trigger depends only on its own bytes."""
    data, offsets = flatten_binary_array(texts)
    size, data = len(data), np.pad(data, (0, depth + 1))
    chunk_triggers = [
        _find_triggers(data, chunk_start, min(_STRETCH, size - chunk_start), depth)
        for chunk_start in range(0, size + 1, _STRETCH)
    ]
    trigger_pos, trigger_hash = map(np.concatenate, zip(*chunk_triggers))

    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(trigger_pos, offsets))
    )
    start = np.maximum(np.concatenate([[-1], trigger_pos])[:-1] + 1, offsets[text_idx])
    in_bounds = start + depth <= offsets[text_idx + 1]
    trigger_pos = trigger_pos[in_bounds]
    text_idx = text_idx[in_bounds]
    start = start[in_bounds]
    trigger_hash = trigger_hash[in_bounds]
    end = trigger_pos + trigger_width(depth)
    lookahead_end = np.minimum(trigger_pos + depth, offsets[text_idx + 1])
    return Parse(
        data,
        text_idx,
        start - offsets[text_idx],
        trigger_hash,
        start,
        end,
        lookahead_end,
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> pa.Array:
    """Return the substrings `data[start:end]` of a parse as an Arrow binary array."""
    in_bounds = np.arange(depth) < (ends - starts)[:, None]
    return to_binary_array(
        sliding_window_view(data, depth)[starts][in_bounds],
        lengths_to_offsets(ends - starts),
    )


class SuffixOrder(NamedTuple):
    """Suffixes, each identified by a `phrase` index and a byte offset (`shift`) into that phrase.

    `order` sorts them by their first `depth` bytes, and `edges` delimits the runs of equal suffixes.
    """

    phrase: np.ndarray
    shift: np.ndarray
    order: np.ndarray
    edges: np.ndarray


def build_suffix_order(
    phrases: pa.Array, following: pa.Array, depth: int
) -> SuffixOrder:
    """Combine the dictionary and parse suffix arrays for `phrases` and their `following` bytes.

    Each distinct phrase's suffixes are compared as strings only once, however often it occurs.
    """
    width = trigger_width(depth)
    encoded = phrases.dictionary_encode()
    data, offsets = flatten_binary_array(encoded.dictionary)
    lengths = np.diff(offsets)
    entry_idx, entry_offset = expand_counts(lengths - width + 1)
    dictionary_rank = _suffix_ranks(
        _pad_substrings(
            data, offsets[entry_idx] + entry_offset, offsets[entry_idx + 1], depth
        )
    )

    data, offsets = flatten_binary_array(following)
    lookahead = _pad_substrings(data, offsets[:-1], offsets[1:], depth - width + 1)
    parse_rank = _suffix_ranks(lookahead)

    entry_idx = encoded.indices.to_numpy()
    phrase_idx, shift = expand_counts(lengths[entry_idx] + np.diff(offsets) - depth + 1)
    rank = dictionary_rank[
        lengths_to_offsets(lengths - width + 1)[entry_idx[phrase_idx]] + shift
    ]
    order = np.argsort(rank * len(entry_idx) + parse_rank[phrase_idx])

    # Adjacent entries with the same phrase suffix are equal if their lookaheads match up to `depth`.
    ties = np.flatnonzero(np.diff(rank[order]) == 0)
    left, right = order[ties], order[ties + 1]
    mismatches = lookahead[phrase_idx[left]] != lookahead[phrase_idx[right]]
    mismatches[:, -1] = True
    required_bytes = depth - lengths[entry_idx[phrase_idx[left]]] + shift[left]
    is_run_start = np.ones(len(order), bool)
    is_run_start[ties + 1] = mismatches.argmax(axis=1) < required_bytes
    return SuffixOrder(
        phrase_idx, shift, order, find_run_boundaries(np.cumsum(is_run_start))
    )


def _find_triggers(
    data: np.ndarray, first: int, size: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the triggers that start in `data[first:first + size]`."""
    hash_window = min(_ROLLING_BYTES, depth)
    width = trigger_width(depth)
    hashes = np.ones(size + width - hash_window + 1, np.uint32)
    for offset in range(first, first + hash_window):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _ROLLING_BASE
    min_hashes = _sliding_minimum(hashes, width - hash_window + 1)[:size]
    trigger_pos = np.flatnonzero(
        (min_hashes == hashes[:size]) | (min_hashes == hashes[width - hash_window : -1])
    )
    trigger_hash = np.zeros(len(trigger_pos), np.uint64)
    for offset in [*range(0, width - hash_window, hash_window), width - hash_window]:
        trigger_hash = splitmix64(trigger_hash + hashes[offset:][trigger_pos])
    return trigger_pos + first, trigger_hash


def _sliding_minimum(values: np.ndarray, count: int) -> np.ndarray:
    window_size = 1
    while window_size < count:
        step = min(window_size, count - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _pad_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width) < (ends - starts)[:, None]
    return rows


def _suffix_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of strings given as byte rows. Equal rows share a rank."""
    return np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_inverse=True)[1]
