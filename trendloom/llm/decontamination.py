"""Detect benchmark contamination in training texts, using one FM-index per corpus shard.

Each task indexes its own texts, a few megabytes at a time, and searches each index for every
benchmark window. The corpus is never shuffled, so duplicates and frequent passages cause no skew.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    to_binary_array,
    iter_blocks,
    expand_counts,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from trendloom.llm.columns import SPANS_TYPE, to_utf8, remove_spans
from trendloom.llm.fm_index import FmIndex
from trendloom.llm.frames import stored, with_struct_fields

_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)

# Translation table that lowercases ASCII letters and maps every word separator byte to 0.
_WORD_BYTES = bytes(
    code if code > 127 or chr(code) in string.ascii_letters + string.digits else 0
    for code in range(256)
).lower()

# Sentinel symbol that terminates each text in an index. Word symbols start above it.
_END_OF_TEXT = 1


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
    sample_rate: int = 16,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words of each `text` that match a window of a benchmark item (`item_id`, `text`).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is `window_words` consecutive words of an item, or all words of a shorter item. Adds:

    - `n_words` and `n_hit`, the total and matched word counts;
    - `item_ids`, the distinct ids of the matched items, as sorted strings;
    - `spans`, the UTF-8 byte ranges of runs of matched words, and `clean_text` with them removed;
    - `contaminated`, true if at least one word and at least `hit_percent` percent of words match.

    Every row is evaluated independently, including duplicates. A null text has no words and stays
    null. An item without words matches nothing; one without an id matches but is not listed. A text
    longer than `shard_bytes` gets its own shard. A benchmark larger than `broadcast_bytes` is
    searched in chunks of about that size, one pass per chunk, with the same result.
    """
    if min(window_words, shard_bytes, sample_rate, broadcast_bytes) < 1:
        raise ValueError(
            "window, shard, sample rate and broadcast size must be positive"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8("text").alias("text")
    ).distinct()
    item_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    num_chunks = math.ceil(item_bytes / broadcast_bytes)

    annotated = docs.withColumns(
        {
            "spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_id in range(num_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_chunks) == chunk_id
        ).toArrow()
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_windows(chunk, window_words))
        )
        annotated = _search_corpus(
            annotated, broadcast_windows, shard_bytes, sample_rate
        )
        if chunk_id + 1 < num_chunks:
            annotated = stored(annotated)
            broadcast_windows.destroy()

    hits = F.col("n_hit")
    clean_text = remove_spans(to_utf8("text"), F.col("spans")).cast("string")
    return annotated.withColumns(
        {
            "clean_text": F.when(F.isnotnull("text"), clean_text),
            "contaminated": (hits > 0) & (hits * 100 >= F.col("n_words") * hit_percent),
        }
    )


class _Words(NamedTuple):
    """Tokenized texts: word codes into `vocabulary`, and byte ranges in the concatenated texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray


class _WordWindows(NamedTuple):
    """Benchmark n-grams. Each is `codes[end - length : end]` and belongs to `item_ids[item]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _split_words(texts: pa.Array) -> _Words:
    data, offsets = flatten_binary_array(texts)
    normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    normalized = np.insert(normalized, offsets, 0)
    text_starts = offsets + np.arange(1, len(offsets) + 1)
    in_word = normalized != 0
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    words = to_binary_array(
        normalized.compress(in_word), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_starts))
    return _Words(
        words.dictionary, words.indices.to_numpy(), starts, ends, text_starts, counts
    )


def _build_windows(items: pa.Table, window_words: int) -> _WordWindows:
    words = _split_words(items["text"].combine_chunks())
    lengths = np.minimum(words.counts, window_words)
    item_index, offset = expand_counts(
        np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    ends = lengths_to_offsets(words.counts)[item_index] + offset + lengths[item_index]
    int32_columns = (
        column.astype(np.int32) for column in (ends, lengths[item_index], item_index)
    )
    return _WordWindows(
        words.vocabulary, words.codes, *int32_columns, items["item_id"].combine_chunks()
    )


def _search_corpus(
    docs: DataFrame, broadcast_windows: Broadcast, shard_bytes: int, sample_rate: int
) -> DataFrame:
    """Merge the matches for one benchmark chunk into the existing `spans` and `item_ids`."""

    @F.arrow_udf(_MATCH_SCHEMA)
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        windows = _WordWindows(*broadcast_windows.value)
        shards = iter_blocks(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(texts[shard], spans[shard], windows, sample_rate)
                for shard in shards
            ]
        )

    matches = search(to_utf8("text"), "spans")
    item_ids = F.array_sort(
        F.array_compact(F.array_union("item_ids", matches["item_ids"]))
    )
    return with_struct_fields(docs, matches.withField("item_ids", item_ids))


def _search_shard(
    texts: pa.Array, existing_spans: pa.Array, windows: _WordWindows, sample_rate: int
) -> pa.Array:
    """Index one shard and return the match results for each of its texts."""
    words = _split_words(texts)
    text_ends = np.cumsum(words.counts)
    fm_index = FmIndex(
        np.insert(words.codes + _END_OF_TEXT + 1, text_ends, _END_OF_TEXT), sample_rate
    )
    symbols = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), _END_OF_TEXT + 1
    )
    phrases = symbols.fill_null(-1).to_numpy()[windows.codes]
    low, high = fm_index.search(phrases, windows.ends, windows.lengths)

    # Deduplicate windows so that a phrase shared by several items is located only once.
    matched = np.flatnonzero(low < high)
    matched = matched[np.lexsort((low[matched], windows.lengths[matched]))]
    boundaries = find_run_boundaries(low[matched], windows.lengths[matched])
    distinct = matched[boundaries[:-1]]
    phrase_index, offset = expand_counts((high - low)[distinct])
    positions = fm_index.locate(low[distinct][phrase_index] + offset)
    text_index = np.searchsorted(text_ends + np.arange(len(texts)), positions)

    match_starts = positions - text_index
    match_ranges = np.stack(
        [match_starts, match_starts + windows.lengths[distinct][phrase_index]]
    )
    n_hit, spans = _merge_spans(
        words, np.hstack([match_ranges, _spans_to_word_ranges(words, existing_spans)])
    )

    text_index, phrase_index = np.unique(np.stack([text_index, phrase_index]), axis=1)
    pair_index, offset = expand_counts(np.diff(boundaries)[phrase_index])
    item_index = windows.items[matched[boundaries[phrase_index[pair_index]] + offset]]
    text_index, item_index = np.unique(
        np.stack([text_index[pair_index], item_index]), axis=1
    )
    item_ids = to_list_array(windows.item_ids.take(item_index), text_index, len(texts))
    return pa.StructArray.from_arrays(
        [words.counts, n_hit, spans, item_ids],
        ["n_words", "n_hit", "spans", "item_ids"],
    )


def _spans_to_word_ranges(words: _Words, spans: pa.Array) -> np.ndarray:
    """Convert each text's byte spans back to word ranges within the shard."""
    text_offsets = np.repeat(words.text_starts[:-1], spans.value_lengths().to_numpy())
    bounds = [text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()]
    return np.searchsorted(words.starts, bounds)


def _merge_spans(words: _Words, ranges: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent word ranges and return each text's hit count and byte spans."""
    starts, ends = np.sort(ranges, axis=1)
    text_index = np.searchsorted(np.cumsum(words.counts), starts, "right")
    boundaries = find_run_boundaries(text_index, np.cumsum(starts > np.roll(ends, 1)))
    text_index = text_index[boundaries[:-1]]
    starts = starts[boundaries[:-1]]
    ends = ends[boundaries[1:] - 1]
    text_offsets = words.text_starts[text_index]
    spans = pa.StructArray.from_arrays(
        [words.starts[starts] - text_offsets, words.ends[ends - 1] - text_offsets],
        ["start", "end"],
    )
    hit_counts = np.bincount(text_index, ends - starts, len(words.counts)).astype(
        np.int64
    )
    return hit_counts, to_list_array(spans, text_index, len(words.counts))
