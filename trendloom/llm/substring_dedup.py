"""Exact substring deduplication across documents using prefix-free parsing.

1. Parse all texts and shuffle the trigger hashes. A phrase whose trigger occurs in no other text
   cannot start a duplicate, so its bytes are never shuffled.
2. Deduplicate the remaining phrases together with the bytes that follow them, keeping the first
   document of each. This step reduces the volume of repetitive text.
3. In each task, sort the suffixes of its triggers in corpus order and find each substring's first
   document from the runs of equal suffixes. Join the results back to all occurrences.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    to_binary_array,
    iter_blocks,
    expand_counts,
    flatten_binary_array,
    find_run_boundaries,
    rebatch_by_group,
)
from trendloom.llm.columns import SPANS_TYPE, bind, digest, to_utf8, remove_spans
from trendloom.llm.frames import stored, unique_column_name, left_join_lookup
from trendloom.llm.prefix_free import build_suffix_order, parse, extract_substrings
from trendloom.plans.partitioning import join_null_safe, shuffle_partition_count

# Bytes of text a task parses at once, and bytes of text per trigger hash bucket.
_BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 50, crowd: int = 4096
) -> DataFrame:
    """Remove `text` substrings of at least `min_bytes` that also occur under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matching uses
    the original input, so a removed passage still counts as an earlier occurrence. Adds `n_bytes`,
    `n_removed`, the maximal removed `spans`, and the `kept` bytes. A span may split a multi-byte
    character; `clean_text` is `kept` decoded with partial characters replaced by U+FFFD.

    Null text is treated as empty. Duplicates under the same id are kept, even across rows. Rows
    with a null id are excluded from matching: they stay intact and do not affect other rows.
    A trigger with more than `crowd` distinct contexts is a hot key and is spread across all tasks.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select("doc_id", to_utf8("text").alias("data"))
    texts = texts.filter(F.isnotnull("doc_id") & (F.length("data") >= min_bytes))
    texts = texts.withColumns({"text_key": digest("data"), "owner": F.xxhash64("data")})
    originals = stored(
        texts.groupBy("text_key", "owner").agg(
            F.min("doc_id").alias("doc_id"), F.sum(F.length("data")).alias("bytes")
        )
    )
    corpus_bytes = originals.agg(F.sum("bytes")).first()[0] or 1
    shared_triggers = _find_shared_triggers(texts, min_bytes, corpus_bytes)
    candidates = stored(
        originals.join(shared_triggers, "owner").select("text_key", "doc_id", "marks")
    )
    phrases = stored(
        join_null_safe(
            texts.drop("owner"), candidates, ["text_key", "doc_id"]
        ).mapInArrow(
            partial(_extract_shared_phrases, depth=min_bytes),
            "text_key binary, doc_id bigint, position bigint, trigger int, "
            "phrase binary, following binary",
        )
    )

    first_docs = stored(_find_first_documents(phrases, min_bytes, crowd))
    # Compare triggers with XOR instead of `=` so the join has one numeric key and uses radix sort.
    duplicates = (
        phrases.select("text_key", "doc_id", "position", "trigger", _context_key())
        .join(first_docs.withColumnRenamed("trigger", "first_trigger"), "context")
        .filter("(trigger ^ first_trigger) = 0 AND first_doc < doc_id")
    )
    packed_span = (
        F.expr("shiftleft(position + first_shift, 32) + position + last_shift")
        + min_bytes
    )
    duplicate_spans = duplicates.groupBy("text_key").agg(
        F.sort_array(F.collect_set(packed_span)).alias("spans")
    )
    duplicate_spans = duplicate_spans.withColumn(
        "spans", bind(F.transform("spans", _unpack_span), _merge_overlapping_spans)
    )

    original_id_col = unique_column_name(docs, "original")
    text_lookup = originals.select("text_key", F.col("doc_id").alias(original_id_col))
    text_lookup = stored(text_lookup.join(duplicate_spans, "text_key", "left"))
    data = to_utf8("text")
    spans = F.when(
        F.col("doc_id") > F.col(original_id_col),
        F.array(_span(F.lit(0), F.length(data))),
    )
    spans = spans.when(F.isnotnull("doc_id"), F.col("spans"))
    return (
        left_join_lookup(docs, text_lookup, {"text_key": digest(data)})
        .withColumn("spans", F.coalesce(spans, F.array().cast(SPANS_TYPE)))
        .withColumn("kept", remove_spans(data, F.col("spans")))
        .withColumn("n_bytes", F.length(data).cast("bigint"))
        .withColumn("n_removed", F.col("n_bytes") - F.length("kept"))
        .withColumn("clean_text", F.make_valid_utf8(F.col("kept").cast("string")))
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def _unpack_span(span: Column) -> Column:
    """Unpack a span from a bigint's 32-bit halves. Packed spans are cheaper to collect and sort."""
    return _span(F.shiftright(span, 32), span.bitwiseAND(0xFFFFFFFF))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier["end"] < later["start"], F.lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(start_spans["start"], end_spans["end"], _span)


def _context_key() -> Column:
    """Hash a phrase and its following bytes to distinguish the contexts of a trigger."""
    return F.xxhash64("phrase", "following").alias("context")


def _truncate_hash(triggers: np.ndarray) -> np.ndarray:
    """Keep the upper 32 hash bits for the shuffle. A collision only retains an extra phrase."""
    return (triggers >> 32).astype(np.uint32).view(np.int32)


def _find_shared_triggers(texts: DataFrame, depth: int, corpus_bytes: int) -> DataFrame:
    """Return each text hash (`owner`) with its trigger hashes (`marks`) found in other texts."""
    num_partitions = shuffle_partition_count(texts.sparkSession)
    # Buckets are hash-partitioned, so use several per partition to balance the load.
    buckets = max(math.ceil(corpus_bytes / _BUCKET_BYTES), 12 * num_partitions)
    return (
        texts.select("owner", "data")
        .mapInArrow(
            partial(_pack_triggers_by_bucket, depth=depth, buckets=buckets),
            "bucket bigint, marks binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(_filter_shared_triggers, "owner bigint, mark int")
        .groupBy("owner")
        .agg(F.collect_set("mark").alias("marks"))
    )


def _pack_triggers_by_bucket(
    batches: Iterator[pa.RecordBatch], depth: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each block's triggers into one row per bucket.

    A block emits each trigger to its hash bucket only once. A trigger found in several of the
    block's texts is known to be shared, so those occurrences all go to a bucket salted per block.
    """
    for batch in batches:
        for block in iter_blocks(batch["data"], _BLOCK_BYTES):
            text_hashes, first_idx = np.unique(
                batch["owner"][block].to_numpy(), return_index=True
            )
            parsed = parse(batch["data"][block].take(first_idx), depth)
            order = np.argsort(parsed.trigger)
            order = order[
                find_run_boundaries(parsed.trigger[order], parsed.text[order])[:-1]
            ]
            boundaries = find_run_boundaries(parsed.trigger[order])
            distinct_idx = order[boundaries[:-1]]
            shared_idx = order[np.repeat(np.diff(boundaries) > 1, np.diff(boundaries))]

            bucket_keys = (parsed.trigger[distinct_idx] & 0xFFFFFFFF).view(np.int64)
            salt = np.full(len(shared_idx), np.bitwise_xor.reduce(text_hashes))
            bucket = np.concatenate([bucket_keys, salt]) % buckets
            bucket_order = np.argsort(
                bucket.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            output_idx = np.concatenate([distinct_idx, shared_idx])[bucket_order]
            boundaries = find_run_boundaries(bucket[bucket_order])
            yield pa.record_batch(
                {
                    "bucket": bucket[bucket_order[boundaries[:-1]]],
                    "marks": to_binary_array(
                        _truncate_hash(parsed.trigger[output_idx]), boundaries
                    ),
                    "owners": to_binary_array(
                        text_hashes[parsed.text[output_idx]], boundaries
                    ),
                }
            )


def _filter_shared_triggers(bucket: pa.Table) -> pa.Table:
    trigger_hashes = flatten_binary_array(bucket["marks"].combine_chunks())[0].view(
        np.int32
    )
    text_hashes = flatten_binary_array(bucket["owners"].combine_chunks())[0].view(
        np.int64
    )
    order = np.argsort(trigger_hashes)
    trigger_hashes = trigger_hashes[order]
    text_hashes = text_hashes[order]
    boundaries = find_run_boundaries(trigger_hashes)
    in_multiple_texts = np.minimum.reduceat(
        text_hashes, boundaries[:-1]
    ) != np.maximum.reduceat(text_hashes, boundaries[:-1])
    is_shared = np.repeat(in_multiple_texts, np.diff(boundaries))
    return pa.table(
        {"owner": text_hashes[is_shared], "mark": trigger_hashes[is_shared]}
    )


def _extract_shared_phrases(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases whose trigger hash is in their text's `marks`."""
    for batch in batches:
        for block in iter_blocks(batch["data"], _BLOCK_BYTES):
            rows = batch[block]
            parsed = parse(rows["data"], depth)
            trigger_hashes = _truncate_hash(parsed.trigger)
            text_idx = expand_counts(rows["marks"].value_lengths().to_numpy())[0]
            shared_keys = (text_idx << 32) + rows["marks"].flatten().to_numpy()
            is_shared = pc.is_in(
                pa.array((parsed.text << 32) + trigger_hashes), pa.array(shared_keys)
            )
            shared_idx = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
            yield pa.record_batch(
                {
                    "text_key": rows["text_key"].take(parsed.text[shared_idx]),
                    "doc_id": rows["doc_id"]
                    .cast(pa.int64())
                    .take(parsed.text[shared_idx]),
                    "position": parsed.position[shared_idx],
                    "trigger": trigger_hashes[shared_idx],
                    "phrase": extract_substrings(
                        parsed.data,
                        parsed.start[shared_idx],
                        parsed.end[shared_idx],
                        depth,
                    ),
                    "following": extract_substrings(
                        parsed.data,
                        parsed.end[shared_idx],
                        parsed.reach[shared_idx],
                        depth,
                    ),
                }
            )


def _find_first_documents(phrases: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Find `first_doc` for substrings at offsets `first_shift` to `last_shift` of each `context`.

    A hot trigger's suffixes would not fit in one task. They are exploded into rows and grouped by
    an aggregation, which does not require any task to hold a whole group.
    """
    contexts = stored(
        phrases.groupBy("trigger", "phrase", "following").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    hot_triggers = stored(
        contexts.groupBy("trigger").count().filter(F.col("count") > crowd)
    )
    contexts = contexts.select("*", _context_key())
    regular_results = (
        contexts.join(hot_triggers, "trigger", "left_anti")
        .repartition(shuffle_partition_count(phrases.sparkSession), "trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(
            partial(_scan_suffix_order, depth=depth),
            "trigger int, context bigint, first_shift int, last_shift int, first_doc bigint",
        )
    )
    context_bytes = F.concat("phrase", "following")
    suffixes = (
        contexts.join(hot_triggers, "trigger", "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length(context_bytes) - depth))
        )
        .withColumn(
            "head", digest(F.substring(context_bytes, F.col("shift") + 1, depth))
        )
    )
    first_docs = suffixes.groupBy("head").agg(F.min("doc_id").alias("first_doc"))
    hot_results = join_null_safe(suffixes, first_docs, ["head"])
    return regular_results.union(
        hot_results.select("trigger", "context", "shift", "shift", "first_doc")
    )


def _scan_suffix_order(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["trigger"]):
        phrase_idx, offsets, order, boundaries = build_suffix_order(
            batch["phrase"], batch["following"], depth
        )
        min_doc_ids = np.minimum.reduceat(
            batch["doc_id"].to_numpy()[phrase_idx[order]], boundaries[:-1]
        )
        first_doc = np.empty(len(order), np.int64)
        first_doc[order] = np.repeat(min_doc_ids, np.diff(boundaries))
        runs = find_run_boundaries(phrase_idx, first_doc)
        yield pa.record_batch(
            {
                "trigger": batch["trigger"].take(phrase_idx[runs[:-1]]),
                "context": batch["context"].take(phrase_idx[runs[:-1]]),
                "first_shift": offsets[runs[:-1]].astype(np.int32),
                "last_shift": offsets[runs[1:] - 1].astype(np.int32),
                "first_doc": first_doc[runs[:-1]],
            }
        )
