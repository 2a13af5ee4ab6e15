"""Audit queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.audits import crawls, keywords, message_log, topic_table
from trendloom.sources.tables import read_items, read_messages, read_table


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct topics that share an id and so overwrite each other in the topic table."""
    return topic_table.find_id_collisions(read_items(spark, data_dir))


def topic_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly inserts, updates and row count of the topic table.

    Useful for capacity planning, since the table is never pruned.
    """
    stored_topics = read_table(spark, data_dir, "stored_topics")
    return topic_table.compute_hourly_growth(read_items(spark, data_dir), stored_topics)


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate the current id and sentiment rules.

    Use this to preview what a migration or rescoring would change.
    """
    return topic_table.find_rule_violations(
        read_table(spark, data_dir, "stored_topics")
    )


def topic_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table with the message log and return missing or stale rows.

    The result should be empty once the main job has caught up, so it reveals skipped messages.
    """
    stored_topics = read_table(spark, data_dir, "stored_topics")
    return topic_table.find_drift_from_log(
        stored_topics, read_messages(spark, data_dir)
    )


def feed_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages and those where a default masks a missing value, per hour."""
    return message_log.audit_hourly_quality(read_messages(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types that crawlers send, and when each first appeared.

    Decoding ignores unknown keys, so a renamed field would otherwise go unnoticed.
    """
    return message_log.audit_schema_drift(read_messages(spark, data_dir))


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check log partitions for offset gaps, out-of-order records and key skew before a replay."""
    return message_log.audit_partition_health(
        read_table(spark, data_dir, "feed_messages")
    )


def heat_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heat parsed with its decimal point and unit against the digits-only value."""
    return crawls.audit_heat_parsing(read_items(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all crawls, flagging those with fewer ranks than usual or multiple titles at a rank."""
    return crawls.audit_completeness(read_items(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each source's items arrive, to help choose watermark delays."""
    return crawls.audit_lateness(read_items(spark, data_dir))


def lexicon_entry_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each built-in keyword matches and how many labels depend on it."""
    return keywords.compute_keyword_impact(read_items(spark, data_dir))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword scorer against human labels: confusion matrix, recall and precision."""
    return keywords.build_confusion_matrix(read_table(spark, data_dir, "title_labels"))
