"""Standalone queries that run each core step on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions import sentiment
from trendloom.functions.heat import heat
from trendloom.functions.times import event_time, needs_clock_fallback
from trendloom.operators.decode import ITEM_COLUMNS, parse_messages, without_malformed
from trendloom.operators.enrich import enrich, with_explained_sentiment, with_id
from trendloom.operators.replay_order import replay_order
from trendloom.plans.partitioning import repartition_if_small
from trendloom.schemas import TOPIC_COLUMNS
from trendloom.sources.tables import (
    PINNED_CLOCK_MS,
    read_items,
    read_messages,
    read_table,
)


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed item."""
    return parse_messages(read_messages(spark, data_dir)).select("seq", *ITEM_COLUMNS)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop malformed messages from the raw log, for consumers that also need unknown keys."""
    return without_malformed(read_messages(spark, data_dir))


def sentiment_token_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the English keywords in each item's title, counting every occurrence."""
    hits = sentiment.keyword_hits("title")
    return _read_titles(spark, data_dir).select(
        "seq",
        F.concat_ws(" ", sentiment.english_keywords("title")).alias("keywords"),
        *(hits[name].alias(name) for name in ("pos_tokens", "neg_tokens")),
    )


def sentiment_substring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Chinese keywords in each item's title by substring match, counting each once."""
    hits = sentiment.keyword_hits("title")
    return _read_titles(spark, data_dir).select(
        "seq",
        F.concat_ws(" ", sentiment.chinese_keywords("title")).alias("keywords"),
        *(hits[name].alias(name) for name in ("pos_substrings", "neg_substrings")),
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's sentiment score and label, with the underlying keyword hit counts."""
    return with_explained_sentiment(_read_titles(spark, data_dir)).drop("title")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each item's title as NEGATIVE, NEUTRAL or POSITIVE."""
    return _read_titles(spark, data_dir).withColumn(
        "sentiment_label", sentiment.keyword_label("title")
    )


def hot_count_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's raw popularity text and the number parsed from its digits."""
    return read_items(spark, data_dir).select(
        "seq", "hot_count", heat("hot_count").alias("heat")
    )


def item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's topic table id from its title and rank."""
    return with_id(read_items(spark, data_dir)).select("seq", "id")


def event_time_resolve(
    spark: SparkSession, data_dir: str, clock_ms: int | None = PINNED_CLOCK_MS
) -> DataFrame:
    """Resolve each item's event time and flag whether it fell back to the clock.

    With `clock_ms=None`, the fallback is the current time.
    """
    first_crawled = F.col("first_crawled")
    return read_items(spark, data_dir).select(
        "seq",
        event_time(first_crawled, clock_ms).alias("event_time"),
        needs_clock_fallback(first_crawled).alias("used_clock"),
    )


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item to a topic table row with id, numeric heat, sentiment and event time."""
    items = repartition_if_small(read_items(spark, data_dir), "seq")
    return enrich(items, PINNED_CLOCK_MS).select("seq", *TOPIC_COLUMNS)


def table_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic table's changelog, with one row per accepted message."""
    items = parse_messages(read_messages(spark, data_dir))
    return enrich(items, PINNED_CLOCK_MS).select("seq", *TOPIC_COLUMNS)


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_items(spark, data_dir).select("seq", "title"), "seq"
    )


def log_replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global replay order by record timestamp, preserving per-partition offset order."""
    return replay_order(read_table(spark, data_dir, "feed_messages"))
