"""Helpers for starting streaming queries: triggers, checkpoints, retries and state stores."""

import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendloom.plans.ordered import with_blocks
from trendloom.plans.workspace import cached
from trendloom.session import temporary_settings
from trendloom.sinks.keyed_table import IN_FILTER_THRESHOLD_KEY
from trendloom.sinks.retry import with_retries
from trendloom.storage import Location

log = logging.getLogger(__name__)

# Takes a micro-batch and its ID, which is stable when the batch is reprocessed.
BatchWriter = Callable[[DataFrame, str], None]

# State is unbounded without a watermark, so store it on disk instead of on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Keep predicate pushdown and page skipping effective for lookups of tens of thousands of keys.
_LOOKUP_PUSHDOWN_SETTINGS = {IN_FILTER_THRESHOLD_KEY: "256"}


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger interval and write retry settings for a streaming job.

    With `interval_ms=None`, the job processes all available data and then stops. If a batch
    exhausts its retries, the job fails without committing that batch to the checkpoint.

    If `slice_rows` is set, larger batches are written in consecutive `seq` ranges of about that size.
    """

    interval_ms: int | None = 2000
    max_retries: int = 3
    retry_pause_ms: int = 1000
    slice_rows: int | None = None

    def __post_init__(self):
        if min(self.interval_ms or 0, self.max_retries, self.retry_pause_ms) < 0:
            raise ValueError(f"intervals and retries cannot be negative: {self}")


LIVE = TriggerPolicy()
CATCH_UP = TriggerPolicy(interval_ms=None)
NO_DELAY = TriggerPolicy(interval_ms=0)


def start_parquet_append(
    stream: DataFrame, output_path: str, checkpoint_dir: str, policy: TriggerPolicy
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return (
        _build_stream_writer(stream, checkpoint_dir, policy)
        .format("parquet")
        .start(output_path)
    )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    policy: TriggerPolicy,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, which must be idempotent.

    This library's sinks skip a batch they have already committed. A job that stores its state in a
    table must write that table last, so that a retried batch reads the same state as before.
    """
    if policy.slice_rows:
        write_batch = _make_sliced_writer(
            write_batch, f"{checkpoint_dir}/slices", policy.slice_rows
        )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch IDs reset with a new checkpoint directory, so add the query ID to distinguish runs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_id = f"batch-{epoch_id:010d}-{query_id}"
        start_time = time.monotonic()
        with_retries(
            lambda: write_batch(batch_df, batch_id),
            policy.max_retries,
            policy.retry_pause_ms,
        )
        log.info("%s took %.1f s", batch_id, time.monotonic() - start_time)

    with temporary_settings(stream.sparkSession, _LOOKUP_PUSHDOWN_SETTINGS):
        return (
            _build_stream_writer(stream, checkpoint_dir, policy)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )


def start_stateful(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    policy: TriggerPolicy,
) -> StreamingQuery:
    """Start an aggregation or deduplication query in update mode. `write_batch` gets changed rows."""

    def materialize_and_write(batch_df: DataFrame, batch_id: str) -> None:
        # State only advances when a batch is evaluated, so materialize it even if the writer skips it.
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    spark = stream.sparkSession
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with temporary_settings(spark, defaults):
        return start_foreach_batch(
            stream, materialize_and_write, checkpoint_dir, policy, "update"
        )


def _make_sliced_writer(
    write_batch: BatchWriter, staging_path: str, slice_rows: int
) -> BatchWriter:
    """Wrap `write_batch` to split large batches into `seq` ranges, each written as its own batch.

    Sinks only detect a retry of their most recent batch. Slices are therefore staged under
    `staging_path`, and a retried batch resumes from the first slice without a completion marker.
    """

    def write_slices(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        batch_dir = Location(spark, staging_path) / batch_id
        slices_dir = batch_dir / "rows"
        if not slices_dir.exists():
            row_count = batch_df.count()
            if row_count <= slice_rows:
                write_batch(batch_df, batch_id)
                return
            temp_dir = batch_dir.hidden_child()
            sliced_df = with_blocks(
                batch_df, "seq", math.ceil(row_count / slice_rows), row_count
            )
            sliced_df.write.partitionBy("block").parquet(str(temp_dir))
            temp_dir.move_to(slices_dir)
        for slice_id in slices_dir.numbers("block="):
            done_marker = batch_dir / f"done-{slice_id}"
            if not done_marker.exists():
                slice_df = spark.read.schema(batch_df.schema).parquet(
                    f"{slices_dir}/block={slice_id}"
                )
                write_batch(slice_df, f"{batch_id}-{slice_id:06d}")
                done_marker.publish_text("")

    return write_slices


def _build_stream_writer(
    stream: DataFrame, checkpoint_dir: str, policy: TriggerPolicy
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint_dir}/stream")
    if policy.interval_ms is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{policy.interval_ms} milliseconds")
