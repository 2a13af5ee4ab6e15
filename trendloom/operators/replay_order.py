"""Total ordering for a partitioned log that has no global arrival sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.plans.ordered import running_count, running_max, with_running_aggregates
from trendloom.plans.workspace import materialize

_POSITION_COLUMNS = ["partition_id", "msg_offset", "seq"]


def replay_order(messages: DataFrame) -> DataFrame:
    """Assign a 1-based `replay_no` by timestamp, preserving offset order within each partition.

    `replay_at` is the partition's running maximum of `sent_at` in offset order. An out-of-order
    record is therefore replayed after those with lower offsets, and is flagged as `held_back`.
    """
    records = messages.select(
        *_POSITION_COLUMNS, "sent_at", (-F.unix_micros("sent_at")).alias("age")
    )
    aggregates = {"latest": running_max(F.col("sent_at"))}
    offset_order = ["msg_offset", "age"]
    with_replay_time = with_running_aggregates(
        _with_range_blocks(records, "partition_id", *offset_order),
        ["partition_id"],
        offset_order,
        aggregates,
    ).select(
        *_POSITION_COLUMNS,
        "sent_at",
        F.greatest("sent_at", "latest").alias("replay_at")
    )

    time_order = ["replay_at", *_POSITION_COLUMNS]
    return with_running_aggregates(
        _with_range_blocks(with_replay_time, *time_order),
        [],
        time_order,
        {"ahead": running_count()},
    ).select(
        "seq",
        "partition_id",
        "msg_offset",
        "replay_at",
        (F.col("replay_at") > F.col("sent_at")).alias("held_back"),
        (F.zeroifnull("ahead") + 1).alias("replay_no"),
    )


def _with_range_blocks(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add `block` by range partitioning on the full sort key.

    Time alone could be skewed: one bad clock can give a whole log partition the same timestamp.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("block", F.spark_partition_id())
    )
