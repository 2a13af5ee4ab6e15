"""Upsert decoded items into the topic table in batch mode."""

from pyspark.sql import DataFrame

from trendloom.operators.upsert import (
    key_columns,
    latest_by,
    latest_by_title_and_rank,
    merge_topics,
)
from trendloom.sinks.keyed_table import TableLayout, save_table

TITLE_AND_RANK_LAYOUT = TableLayout(
    "title string, rank_num int, id string, hot_count bigint, sentiment_score int, "
    "sentiment_label string, event_time bigint, last_seq bigint",
    keys=["title", "rank_num"],
)


def merge_items(
    items: DataFrame,
    stored: DataFrame,
    target: str,
    clock_ms: int | None = None,
    key: str = "id",
) -> DataFrame:
    """Upsert items into the stored topics, recording each row's merge result in `action`.

    `target` may be the table that `stored` was read from. It is left unchanged if the merge fails.
    """
    keys = key_columns(key)
    return save_table(
        merge_topics(stored, latest_by(items, keys, clock_ms), keys), target
    )


def write_by_title_and_rank(
    items: DataFrame, target: str, clock_ms: int | None = None
) -> DataFrame:
    """Write a topic table with title and rank as its composite key.

    Use this for tens of thousands of rows or more, where 32-bit id collisions start to merge
    unrelated topics.
    """
    return save_table(
        latest_by_title_and_rank(items, clock_ms), target, TITLE_AND_RANK_LAYOUT
    )
