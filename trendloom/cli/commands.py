"""CLI commands. Most map directly to library functions; the wrappers here pick a sink or print."""

import inspect
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendloom.audits.message_log import audit_partition_health
from trendloom.catalog import QUERIES, Query
from trendloom.jobs import (
    archive,
    daily_report,
    dead_letters,
    history,
    maintenance,
    merge,
    outside_scores,
    rebuild,
)
from trendloom.models import breakout, forecast, segmentation, sentiment, shapes, themes
from trendloom.operators.raw import record_lines
from trendloom.sinks.append_folder import load_appended
from trendloom.sinks.database import DEFAULT_BATCH_SIZE, Database, DatabaseTopicTable
from trendloom.sinks.keyed_table import KeyedTable, is_table, load_table
from trendloom.streaming import (
    arrival_order,
    first_seen,
    model_scores,
    per_message,
    rankings,
    recovery,
    sessions,
    windows,
    word_cloud,
)
from trendloom.streaming.runner import LIVE, TriggerPolicy
from trendloom.streaming.topic_table import open_topic_table, start_topic_table


def stream(
    messages: DataFrame,
    table: str,
    side_output: str,
    progress: str,
    initial: DataFrame | None = None,
    jdbc_url: str | None = None,
    jdbc_user: str | None = None,
    jdbc_password_file: Path | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    clock_ms: int | None = None,
    key: str = "id",
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Stream upserts from the message feed into a Parquet or database topic table."""
    spark = messages.sparkSession
    if jdbc_url:
        if key != "id":
            raise SystemExit("a database table is keyed by id")
        password = (
            jdbc_password_file.read_text().rstrip("\n") if jdbc_password_file else None
        )
        database = Database(jdbc_url, jdbc_user, password)
        target = DatabaseTopicTable(spark, database, table, batch_size)
        if initial is not None and target.is_empty():
            target.upsert(initial)
    else:
        target = open_topic_table(spark, table, initial, key)
    return start_topic_table(messages, target, side_output, progress, clock_ms, pacing)


def records(messages: DataFrame, output: str | None = None) -> None:
    """Preview the raw log records, or write them all to Parquet."""
    _write_or_show(record_lines(messages), output)


def partitions(messages: DataFrame, output: str | None = None) -> None:
    """Check each log partition for offset gaps, out-of-order records and key skew."""
    _write_or_show(audit_partition_health(messages), output)


def run_query(
    name: str, /, spark: SparkSession, data: str, output: str | None = None
) -> None:
    """Run a query against a data directory, and preview the result or write it to Parquet."""
    _write_or_show(_find_query(name)(spark, data), output)


def list_queries(name: str | None = None, /) -> None:
    """List the available queries, or describe the named query."""
    if name:
        print(inspect.getdoc(_find_query(name)))
        return
    for query_name, query in QUERIES.items():
        print(f"{query_name:28}{inspect.getdoc(query).splitlines()[0]}")


def export(
    folder: str,
    /,
    spark: SparkSession,
    output: str | None = None,
    version: int | None = None,
) -> None:
    """Preview a table, archive or output directory, or export it to plain Parquet."""
    if is_table(spark, folder) or version is not None:
        df = load_table(spark, folder, version)
    elif archive.is_archive(spark, folder):
        df = archive.read_archive(spark, folder)
    else:
        df = load_appended(spark, folder)
    _write_or_show(df, output)


def compact(folder: str, /, spark: SparkSession) -> None:
    """Compact a table and print the data directories that it no longer references.

    Stop the job that writes to the table first. Nothing is deleted: the printed directories can
    be expired once no reader uses an earlier version.
    """
    table = KeyedTable(spark, folder)
    table.compact()
    for unused_folder in table.unused_folders():
        print(unused_folder)


def _find_query(name: str) -> Query:
    if name not in QUERIES:
        raise SystemExit(f"there is no query {name!r}; `trendloom list` shows them all")
    return QUERIES[name]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=100)


COMMANDS = {
    # Streaming jobs
    "stream": stream,
    "sentiment-events": per_message.start_sentiment_events,
    "forward": per_message.start_forwarding,
    "raw-tap": per_message.start_raw_tap,
    "lexicon-scores": per_message.start_lexicon_scores,
    "model-scores": model_scores.start_model_scores,
    "drop-resends": first_seen.start_dropping_resends,
    "new-topics": first_seen.start_new_topics,
    "window-stats": windows.start_window_stats,
    "negative-alerts": windows.start_negative_alerts,
    "feed-match": windows.start_feed_match,
    "late-rows": arrival_order.start_late_rows,
    "closing-windows": arrival_order.start_closing_windows,
    "rank-jumps": arrival_order.start_rank_jumps,
    "leaderboard": rankings.start_leaderboard,
    "minute-top": rankings.start_minute_top,
    "topic-waves": sessions.start_topic_waves,
    "silences": sessions.start_silences,
    "word-summaries": word_cloud.start_word_summaries,
    # Batch jobs
    "rebuild": rebuild.rebuild_topic_table,
    "load-dumps": rebuild.load_dumps,
    "dead-letters": rebuild.write_dead_letters,
    "replay-dead-letters": dead_letters.replay_dead_letters,
    "daily-report": daily_report.refresh_daily_report,
    "outside-scores": outside_scores.score_titles,
    "merge": merge.merge_items,
    "by-title-and-rank": merge.write_by_title_and_rank,
    "history": history.write_history,
    "migrate-ids": maintenance.migrate_ids,
    "rescore": maintenance.rescore,
    "archive": archive.archive_items,
    "recovery-drill": recovery.run_with_two_stops,
    # Models
    "train-sentiment": sentiment.train_on_all,
    "test-sentiment": sentiment.train_and_test,
    "forecast": forecast.train_and_test,
    "breakout": breakout.train_and_test,
    "shapes": shapes.cluster_shapes,
    "themes": themes.follow_themes,
    "segment": segmentation.rescore_segmented,
    # Log, query and table utilities
    "records": records,
    "partitions": partitions,
    "query": run_query,
    "list": list_queries,
    "export": export,
    "compact": compact,
}
