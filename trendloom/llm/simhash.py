"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Any two
fingerprints within the Hamming radius match under at least one mask, so no pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    expand_counts,
    find_run_boundaries,
    union_components,
    rebatch_by_group,
)
from trendloom.llm.columns import to_utf8
from trendloom.llm.frames import (
    assign_tiles,
    stored,
    unique_column_name,
    left_join_lookup,
)
from trendloom.plans.components import connected_components
from trendloom.plans.partitioning import join_null_safe, shuffle_partition_count

_SEED = 42
_TILE_SIDE = 256
_TILE_KEYS = ["table", "masked", "tile_row", "tile_column"]

# Number of shingles per batch when accumulating bit counts for a long text.
_VOTE_BATCH_SIZE = 65_535


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document (`doc_id`, `text`).

    Documents are linked if their fingerprints differ in at most `max_distance` bits. The component
    id is the minimum `doc_id` in the document's connected component. Null texts and texts without
    words have fingerprint 0 and are linked normally. A row with a null id can connect other rows
    but never supplies the component id. Duplicate rows are preserved.
    """
    members = _with_component_roots(docs, shingle_words, max_distance)
    components = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_null_safe(members, components, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to one row with the minimum `doc_id`.

    A row with a null id is kept only if all ids in its group are null. Ties are broken by text
    hash, then arbitrarily among rows with the same id and text.
    """
    dedup_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    count_col = unique_column_name(docs, "rows")
    row_col = unique_column_name(docs, "row")
    members = (
        _with_component_roots(docs, shingle_words, max_distance)
        .groupBy("root", *dedup_keys)
        .count()
    )
    min_member = F.min(
        F.struct(F.isnull("doc_id"), *dedup_keys, F.col("count").alias(count_col))
    )
    canonical_members = (
        members.groupBy("root").agg(min_member.alias("first")).select("first.*")
    )
    canonical_keys = stored(canonical_members.select(*dedup_keys, count_col))

    joined_docs = left_join_lookup(docs, canonical_keys, dedup_keys)
    unique_docs = joined_docs.filter(F.col(count_col) == 1).drop(count_col)
    if canonical_keys.filter(F.col(count_col) > 1).isEmpty():
        return unique_docs
    duplicate_docs = (
        joined_docs.filter(F.col(count_col) > 1)
        .drop(count_col)
        .withColumn(row_col, F.struct("*"))
    )
    deduped_docs = duplicate_docs.groupBy(*dedup_keys.values()).agg(
        F.any_value(row_col).alias(row_col)
    )
    return unique_docs.union(deduped_docs.select(f"{row_col}.*"))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive
    words joined by spaces, or all words of a shorter text. Every occurrence of a shingle counts.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(to_utf8(text))


def covering_masks(max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any `max_distance` bits are all cleared by some mask.

    Each bit is assigned a non-zero vector of `max_distance + 1` bits. Each such vector defines a
    mask of the bits whose vectors have an odd dot product with it. Any `max_distance` vectors
    cannot span the space, so some vector is orthogonal to all of them and its mask clears their
    bits. Each mask retains about 32 bits.
    """
    vectors = np.arange(1, 2 << max_distance)
    mask_bits = np.bitwise_count(vectors[:, None] & np.resize(vectors, 64)) & 1
    return np.packbits(mask_bits, bitorder="little").view("<i8").tolist()


def connecting_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`one`, `other`) spanning the connected components of distinct fingerprints.

    Large buckets are split into tiles. Tasks emit only a spanning forest of the matches they find,
    so a cluster of near-duplicates yields no more edges than it has entries.
    """
    masked = [
        F.col("fingerprint").bitwiseAND(mask) for mask in covering_masks(max_distance)
    ]
    entries = fingerprints.select(
        "*", F.posexplode(F.array(*masked)).alias("table", "masked")
    )
    return (
        assign_tiles(entries, ["table", "masked"], "fingerprint", _TILE_SIDE)
        .filter("tile_row <= tile_column")
        .repartition(shuffle_partition_count(fingerprints.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "is_row")
        .mapInArrow(
            partial(_build_spanning_forests, max_distance=max_distance),
            "one bigint, other bigint",
        )
        .distinct()
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's id, text hash, fingerprint and its component's minimum fingerprint."""
    if shingle_words < 1 or not 0 <= max_distance <= 10:
        raise ValueError(
            "shingles need a word or more, and the distance must be from 0 to 10"
        )
    signatures = stored(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    num_partitions = shuffle_partition_count(docs.sparkSession)
    fingerprints = (
        signatures.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    roots = connected_components(
        connecting_links(fingerprints, max_distance), "one", "other"
    )
    members = join_null_safe(
        signatures, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the matches between each tile's row and column entries.

    Within a tile, column entries must be sorted before row entries.
    """
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        is_row = batch["is_row"].to_numpy(zero_copy_only=False)
        boundaries = find_run_boundaries(*(batch[key].to_numpy() for key in _TILE_KEYS))
        tile_ids = expand_counts(np.diff(boundaries))[0]
        col_counts = np.bincount(tile_ids[~is_row], minlength=len(boundaries))
        row_idx, col_offsets = expand_counts(np.where(is_row, col_counts[tile_ids], 0))
        col_idx = boundaries[tile_ids[row_idx]] + col_offsets
        is_match = (
            np.bitwise_count(
                (fingerprints[row_idx] ^ fingerprints[col_idx]).view(np.uint64)
            )
            <= max_distance
        )

        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            union_components(
                np.arange(len(nodes)),
                node_ids[row_idx[is_match]],
                node_ids[col_idx[is_match]],
            )
        ]
        yield pa.record_batch(
            {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
