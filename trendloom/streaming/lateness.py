"""Watermarking and deduplication for jobs that use Spark's state store.

A job can either process every late row or keep its state bounded. The `arrival_lateness` query
shows how many rows a given `max_lateness` would drop.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendloom.functions.times import to_interval_string


def with_optional_watermark(
    stream: DataFrame, time_col: str, max_lateness: timedelta | None
) -> DataFrame:
    """Add a watermark on `time_col`, unless `max_lateness` is None."""
    if max_lateness is None:
        return stream
    return stream.withWatermark(time_col, to_interval_string(max_lateness))


def deduplicate_by_seq(items: DataFrame, max_lateness: timedelta | None) -> DataFrame:
    """Deduplicate by `seq`. Duplicates share `crawled_at`, so a watermark can evict their state."""
    watermarked = with_optional_watermark(
        deduplicate_within_batches(items), "crawled_at", max_lateness
    )
    return watermarked.dropDuplicates(["seq", "crawled_at"])


def deduplicate_within_batches(items: DataFrame) -> DataFrame:
    """Deduplicate by `seq` within each Arrow batch, without a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation, so every copy of a heavily duplicated
    row would otherwise be shuffled to one task.
    """

    # A nested function is pickled by value, so executors do not need this library installed.
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["seq"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return items.mapInArrow(deduplicate, items.schema)
