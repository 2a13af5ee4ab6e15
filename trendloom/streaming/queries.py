"""Queries that run each streaming job to completion over the tables in a data directory.

Order-sensitive jobs replay their input table in arrival order. The others stream the table's
files directly. Each query returns its job's output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendloom.models.sentiment import train_on_all
from trendloom.plans.workspace import new_work_path
from trendloom.schemas import TOPIC_COLUMNS
from trendloom.sinks.keyed_table import KeyedTable
from trendloom.sources.files import stream_items, stream_messages, stream_table
from trendloom.sources.tables import PINNED_CLOCK_MS, read_items, read_table, table_path
from trendloom.streaming import (
    arrival_order,
    first_seen,
    model_scores,
    per_message,
    rankings,
    sessions,
    windows,
    word_cloud,
)
from trendloom.streaming.recovery import run_with_two_stops
from trendloom.streaming.runner import CATCH_UP, NO_DELAY

Job = Callable[..., StreamingQuery]


def topic_table_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new topic table, stopping and restarting the main job twice.

    `applied` counts the messages per row, to verify that each was applied exactly once.
    """
    messages = read_table(spark, data_dir, "feed_messages")
    return run_with_two_stops(
        messages, new_work_path(spark, "recovery"), PINNED_CLOCK_MS
    )


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts, heat and sentiment per one-minute event-time window."""
    target = new_work_path(spark, "window-stats")
    messages = stream_messages(spark, data_dir)
    _run_until_caught_up(
        windows.start_window_stats, messages, target=target, clock_ms=PINNED_CLOCK_MS
    )
    return KeyedTable(spark, target, windows.WINDOW_STATS_LAYOUT).read()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-minute sliding windows where negative topics have at least 25% of a source's heat."""
    target = new_work_path(spark, "negative-alerts")
    _run_until_caught_up(
        windows.start_negative_alerts, stream_items(spark, data_dir), target=target
    )
    return KeyedTable(spark, target, windows.NEGATIVE_ALERTS_LAYOUT).read()


def stream_two_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics appear in both feeds or only one, per 10-minute window."""
    target = new_work_path(spark, "feed-matches")
    messages = stream_messages(spark, data_dir)
    items = stream_items(spark, data_dir)
    _run_until_caught_up(windows.start_feed_match, messages, items=items, target=target)
    return KeyedTable(spark, target, windows.FEED_MATCHES_LAYOUT).read()


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking from each source's latest crawl, with heat and sentiment."""
    target = new_work_path(spark, "leaderboard")
    _run_until_caught_up(
        rankings.start_leaderboard, stream_items(spark, data_dir), target=target
    )
    return KeyedTable(spark, target, rankings.LEADERBOARD_LAYOUT).read().drop("seq")


def stream_minute_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 topics by peak heat for each minute, across all sources."""
    target = new_work_path(spark, "minute-top")
    _run_until_caught_up(
        rankings.start_minute_top, stream_items(spark, data_dir), target=target
    )
    return KeyedTable(spark, target, rankings.MINUTE_TOP_LAYOUT).read()


def stream_topic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's sessions (waves), split on inactivity gaps of over 15 minutes."""
    target = new_work_path(spark, "waves")
    _run_until_caught_up(
        sessions.start_topic_waves, stream_items(spark, data_dir), target=target
    )
    return KeyedTable(spark, target, sessions.WAVES_LAYOUT).read()


def stream_silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's crawl gaps of over 15 minutes, with their start and resume times."""
    target = new_work_path(spark, "silences")
    _run_until_caught_up(
        sessions.start_silences, stream_items(spark, data_dir), target=target
    )
    return KeyedTable(spark, target, sessions.SILENCES_LAYOUT).read()


def approx_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that occur in at least 1% of each day's rows, estimated by lossy counting."""
    target = new_work_path(spark, "word-summaries")
    _run_until_caught_up(
        word_cloud.start_word_summaries, stream_items(spark, data_dir), target=target
    )
    return word_cloud.frequent_words(
        KeyedTable(spark, target, word_cloud.WORD_SUMMARIES_LAYOUT).read()
    )


def _run_until_caught_up(job: Job, stream: DataFrame, **job_kwargs) -> None:
    """Run a streaming job until it has processed all available input."""
    checkpoint_dir = new_work_path(stream.sparkSession, "progress")
    job(
        stream, progress=checkpoint_dir, pacing=CATCH_UP, **job_kwargs
    ).awaitTermination()
