"""Rebuild the topic table from scratch, using the retained log or message dumps."""

import logging

from pyspark.sql import DataFrame, SparkSession

from trendloom import schemas
from trendloom.operators.decode import (
    filter_accepted,
    decode_messages,
    filter_rejected,
    without_accepted_text,
)
from trendloom.operators.upsert import latest_by_id
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import TableLayout, save_table
from trendloom.sources.files import read_dumps

log = logging.getLogger(__name__)


def rebuild_topic_table(
    messages: DataFrame, output: str, clock_ms: int | None = None
) -> DataFrame:
    """Rebuild the topic table from a full message log and return it.

    Writes the `topics` and `quarantine` tables under `output`. Existing tables are replaced only
    once the new ones are complete. `topics` also stores each row's first and last `seq`, so that
    `replay_dead_letters` can apply repaired messages in log order.
    """
    # Parsing is the most expensive step, so materialize it once for both tables.
    decoded = materialize(without_accepted_text(decode_messages(messages)))
    quarantine = save_table(filter_rejected(decoded), f"{output}/quarantine")
    if log.isEnabledFor(logging.INFO):
        log.info("rejected %d of %d messages", quarantine.count(), decoded.count())
    topics = latest_by_id(filter_accepted(decoded), clock_ms)
    layout = TableLayout(topics.schema.toNullable().toDDL(), keys=["id"])
    return save_table(topics, f"{output}/topics", layout).select(*schemas.TOPIC_COLUMNS)


def load_dumps(
    spark: SparkSession, dumps: str, output: str, clock_ms: int | None = None
) -> DataFrame:
    """Build the topic table from text files with one message per line, and return it.

    Messages are ordered by file name, then line number. Writes the `topics` and `quarantine`
    tables under `output`. The quarantine table records each line's source file.
    """
    return rebuild_topic_table(read_dumps(spark, dumps), output, clock_ms)


def write_dead_letters(messages: DataFrame, target: str) -> DataFrame:
    """Write every undecodable message with its log position and rejection reason."""
    columns = ["seq", "partition_id", "msg_offset", "msg_value", "reason"]
    return save_table(
        filter_rejected(decode_messages(messages)).select(columns), target
    )
