"""Batch jobs that run on the tables in a data directory. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs.archive import archive_items, read_archive
from trendloom.jobs.daily_report import refresh_daily_report
from trendloom.jobs.dead_letters import replay_dead_letters
from trendloom.jobs.history import write_history
from trendloom.jobs.maintenance import migrate_ids, rescore
from trendloom.jobs.merge import merge_items, write_by_title_and_rank
from trendloom.jobs.outside_scores import score_titles, trial_scorer
from trendloom.jobs.rebuild import rebuild_topic_table, write_dead_letters
from trendloom.plans.workspace import new_work_path
from trendloom.sources.tables import (
    PINNED_CLOCK_MS,
    read_items,
    read_messages,
    read_table,
)


def topic_table_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the topic table from the full message log in one run."""
    messages = read_messages(spark, data_dir)
    return rebuild_topic_table(
        messages, new_work_path(spark, "rebuild"), PINNED_CLOCK_MS
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable messages and their rejection reasons to the dead-letter table."""
    return write_dead_letters(
        read_messages(spark, data_dir), new_work_path(spark, "dead-letters")
    )


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the items into the stored table, marking each row INSERTED, UPDATED or KEPT."""
    items = read_items(spark, data_dir)
    stored_topics = read_table(spark, data_dir, "stored_topics")
    return merge_items(
        items, stored_topics, new_work_path(spark, "merged-topics"), PINNED_CLOCK_MS
    )


def upsert_by_title_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic table with title and rank as a composite key to avoid collisions."""
    items = read_items(spark, data_dir)
    return write_by_title_and_rank(
        items, new_work_path(spark, "topics"), PINNED_CLOCK_MS
    )


def topic_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every row version the upsert overwrites, for reads as of any point in the feed."""
    items = read_items(spark, data_dir)
    return write_history(items, new_work_path(spark, "topic-history"), PINNED_CLOCK_MS)


def legacy_id_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table's URL and UUID ids, and merge the resulting duplicates."""
    stored_topics = read_table(spark, data_dir, "stored_topics")
    return migrate_ids(stored_topics, new_work_path(spark, "migrated-topics"))


def custom_lexicon_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the sentiment of every stored row, including user-defined lexicon terms."""
    rescored = rescore(
        read_table(spark, data_dir, "stored_topics"),
        read_table(spark, data_dir, "lexicon_terms"),
        new_work_path(spark, "rescored-topics"),
    )
    return rescored.select(
        "id", "pos_hits", "neg_hits", "sentiment_score", "sentiment_label", "changed"
    )


def daily_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all days, then rewrite the latest day as a nightly run does."""
    items = read_items(spark, data_dir)
    archive_path = new_work_path(spark, "archive")
    if days := archive_items(items, archive_path, clock_ms=PINNED_CLOCK_MS):
        archive_items(items, archive_path, max(days), PINNED_CLOCK_MS)
    return read_archive(spark, archive_path)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a rebuild's quarantine table and return the outcome for each rejected message."""
    output = new_work_path(spark, "rebuild")
    rebuild_topic_table(read_messages(spark, data_dir), output, PINNED_CLOCK_MS)
    return replay_dead_letters(
        spark, f"{output}/quarantine", f"{output}/topics", PINNED_CLOCK_MS
    )


def external_scorer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score item titles with the trial scorer, after warming the cache with the stored topics."""
    paths = new_work_path(spark, "answers"), new_work_path(spark, "scored-titles")
    for table in ("stored_topics", "trend_items"):
        titles = read_table(spark, data_dir, table)
        scored = score_titles(
            titles, trial_scorer, *paths, max_retries=1, retry_pause_ms=0
        )
    return scored
