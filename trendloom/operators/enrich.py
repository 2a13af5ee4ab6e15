"""Transform items into topic table rows and sentiment results without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.heat import heat
from trendloom.functions.identity import topic_id
from trendloom.functions.sentiment import (
    keyword_hits,
    keyword_score,
    score_to_label,
    balance_to_score,
)
from trendloom.functions.times import event_time


def with_id(items: DataFrame) -> DataFrame:
    """Add `id`, derived from `title` and `rank_num`."""
    return items.withColumn("id", topic_id("title", "rank_num"))


def with_sentiment(items: DataFrame) -> DataFrame:
    """Add the title's `sentiment_score` and `sentiment_label`."""
    scored = items.withColumn("sentiment_score", keyword_score("title"))
    return scored.withColumn(
        "sentiment_label", score_to_label(F.col("sentiment_score"))
    )


def with_explained_sentiment(items: DataFrame) -> DataFrame:
    """Add the `with_sentiment` columns and the four keyword hit counts used for the score."""
    positive_hits = F.col("pos_tokens") + F.col("pos_substrings")
    negative_hits = F.col("neg_tokens") + F.col("neg_substrings")
    return (
        items.withColumns(keyword_hits("title"))
        .withColumn("sentiment_score", balance_to_score(positive_hits - negative_hits))
        .withColumn("sentiment_label", score_to_label(F.col("sentiment_score")))
    )


def with_numeric_columns(items: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Parse `hot_count` into a number and add `event_time`."""
    return items.withColumns(
        {
            "hot_count": heat("hot_count"),
            "event_time": event_time(F.col("first_crawled"), clock_ms),
        }
    )


def enrich(items: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Add all topic table columns to each item, preserving its other columns."""
    return with_id(with_sentiment(with_numeric_columns(items, clock_ms)))


def sentiment_results(items: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Return `seq`, `id`, `score`, `label` and `event_ts` for each item."""
    return enrich(items, clock_ms).select(
        "seq",
        "id",
        F.col("sentiment_score").alias("score"),
        F.col("sentiment_label").alias("label"),
        F.col("event_time").alias("event_ts"),
    )
