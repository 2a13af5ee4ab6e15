"""Exact set membership using a cascade of Bloom filters (Larisch et al., "CRLite", 2017).

The first level holds the listed keys. The second holds the first level's false positives from the
rest of the universe, the third holds the second level's false positives among the listed keys, and
so on until a level has none. A key in the universe is listed if it passes an odd number of
consecutive levels.

The cascade uses a few bytes per listed key, and only one more bit each time the universe doubles.
Keys are represented as 128-bit hashes. Executors set the bits and find the false positives.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.arrays import splitmix64
from trendloom.llm.frames import stored

# Minimum level size, so that the last few keys are resolved in one level instead of a dozen.
_MIN_BITS = 4096


class BloomFilter(NamedTuple):
    """A Bloom filter: its bit array as 64-bit words, and the number of hash probes per key."""

    words: np.ndarray
    probes: int


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Build a cascade that is exact for every `key` in `universe`. Inputs may have duplicates."""
    included = stored(_hash_keys(listed_keys).distinct())
    excluded, levels = _hash_keys(universe), []
    while num_keys := included.count():
        # Size the first level to yield about as many false positives as there are listed keys.
        num_probes = (
            1
            if levels
            else max(math.ceil(math.log2(1 + universe.count() / num_keys)), 1)
        )
        levels.append(
            _build_filter(
                included,
                num_keys,
                max(num_probes, _small_filter_probe_count(num_keys)),
                len(levels),
            )
        )
        false_positives = excluded.filter(
            _passes_last_level(excluded.sparkSession, levels)
        )
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, ["high", "low"], "left_anti"
            )
        included, excluded = stored(false_positives), included
    return levels


def estimate_cascade_bytes(num_listed_keys: int) -> int:
    """Estimate an upper bound on cascade size, for up to 2**32 universe keys per listed key."""
    return 7 * num_listed_keys


def filter_listed_keys(
    spark: SparkSession, cascade: list[BloomFilter], keys: Column
) -> Column:
    """Filter an array column to its listed keys. The cascade is broadcast to avoid a join."""
    broadcast_cascade = spark.sparkContext.broadcast(
        [tuple(level) for level in cascade]
    )

    @F.arrow_udf("array<boolean>")
    def are_listed(hashes: pa.Array) -> pa.Array:
        high, low = (half.to_numpy() for half in hashes.flatten().flatten())
        is_listed = np.zeros(len(high), bool)
        candidates = np.arange(len(high))
        for depth, level in enumerate(broadcast_cascade.value):
            candidates = candidates[
                _find_matching_indices(
                    BloomFilter(*level), depth, high[candidates], low[candidates]
                )
            ]
            is_listed[candidates] = depth % 2 == 0
        offsets = hashes.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], is_listed)

    listed_mask = are_listed(F.transform(keys, lambda key: F.struct(*_hash_key(key))))
    return F.array_compact(
        F.zip_with(keys, listed_mask, lambda key, is_listed: F.when(is_listed, key))
    )


def _small_filter_probe_count(num_keys: int) -> int:
    return min(int(_MIN_BITS * math.log(2) / num_keys), 24)


def _hash_key(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(half), key).alias(half) for half in ("high", "low")]


def _hash_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(F.isnotnull("key")).select(*_hash_key(F.col("key")))


def _probe_positions(
    high: np.ndarray, low: np.ndarray, depth: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one probe. Hashes are salted per level."""
    salted = splitmix64(high.view(np.uint64) + np.uint64(depth << 32 | probe))
    position = splitmix64(salted ^ low.view(np.uint64)) % np.uint64(64 * num_words)
    return (position >> 6).view(np.int64), np.uint64(1) << (position & 63)


def _find_matching_indices(
    level: BloomFilter, depth: int, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys whose bits are all set."""
    candidates = np.arange(len(high))
    for probe in range(level.probes):
        word_index, bit_mask = _probe_positions(
            high[candidates], low[candidates], depth, probe, len(level.words)
        )
        candidates = candidates[level.words[word_index] & bit_mask != 0]
    return candidates


def _build_filter(
    keys: DataFrame, num_keys: int, num_probes: int, depth: int
) -> BloomFilter:
    num_words = max(math.ceil(num_keys * num_probes / math.log(2)), _MIN_BITS) // 64 + 1

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high = batch["high"].to_numpy()
            low = batch["low"].to_numpy()
            for probe in range(num_probes):
                word_index, bit_mask = _probe_positions(
                    high, low, depth, probe, num_words
                )
                yield pa.record_batch(
                    {"word": word_index, "bits": bit_mask.view(np.int64)}
                )

    bit_masks = keys.mapInArrow(set_bits, "word bigint, bits bigint")
    nonzero_words = (
        bit_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(words, num_probes)


def _passes_last_level(spark: SparkSession, levels: list[BloomFilter]) -> Column:
    """Return a predicate that tests each row's hashed key against the last level."""
    broadcast_level = spark.sparkContext.broadcast(tuple(levels[-1]))
    depth = len(levels) - 1

    @F.arrow_udf("boolean")
    def might_contain(high: pa.Array, low: pa.Array) -> pa.Array:
        is_match = np.zeros(len(high), bool)
        is_match[
            _find_matching_indices(
                BloomFilter(*broadcast_level.value),
                depth,
                high.to_numpy(),
                low.to_numpy(),
            )
        ] = True
        return pa.array(is_match)

    return might_contain("high", "low")
