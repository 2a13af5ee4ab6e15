"""Checkpoint recovery test for the main job, used to validate a new cluster or file system.

The job is interrupted at two critical points while messages keep arriving. If recovery works,
`applied` in the resulting table sums to the number of valid messages.
"""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.replay import Replay
from trendloom.streaming.runner import CATCH_UP, NO_DELAY, TriggerPolicy
from trendloom.streaming.topic_table import (
    LIVE_TOPIC_TABLE,
    open_topic_table,
    start_topic_table,
)

log = logging.getLogger(__name__)


class _FailAfterWriteTable(KeyedTable):
    """A table that injects a failure after an upsert, before the checkpoint is committed."""

    has_stopped = False

    def upsert(
        self, df: DataFrame, batch_id: str, replacing: DataFrame | None = None
    ) -> None:
        super().upsert(df, batch_id, replacing)
        self.has_stopped = True
        raise RuntimeError("stopped by the recovery drill")


def run_with_two_stops(
    messages: DataFrame, output: str, clock_ms: int | None = None
) -> DataFrame:
    """Replay messages through the main job, restart it twice, and return the topic table.

    The first stop occurs between batches. The second occurs after a batch is written but before
    its checkpoint is committed, so that batch is reprocessed. `output` must be a new directory;
    `topics`, `tap`, `quarantine` and `progress` are created under it.
    """
    spark = messages.sparkSession
    replay = Replay(messages, min_slices=3)
    topics_path = f"{output}/topics"

    def start_query(table: KeyedTable, policy: TriggerPolicy) -> StreamingQuery:
        return start_topic_table(
            replay.stream, table, output, f"{output}/progress", clock_ms, policy
        )

    replay.deliver()
    start_query(open_topic_table(spark, topics_path), CATCH_UP).awaitTermination()
    log.info("stopped between batches")

    replay.deliver()
    failing_table = _FailAfterWriteTable(spark, topics_path, LIVE_TOPIC_TABLE)
    try:
        start_query(
            failing_table, TriggerPolicy(interval_ms=None, max_retries=0)
        ).awaitTermination()
    except StreamingQueryException:
        if not failing_table.has_stopped:
            raise
        log.info("stopped between a write and the saving of progress")

    replay.deliver()
    replay.play_into(start_query(open_topic_table(spark, topics_path), NO_DELAY))
    return open_topic_table(spark, topics_path).read()
