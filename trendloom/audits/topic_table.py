"""Audits of the topic table: id collisions, growth, rule violations and drift from the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.identity import topic_id
from trendloom.functions.sentiment import (
    keyword_score,
    score_to_label,
    balance_to_score,
)
from trendloom.functions.times import HOUR, period_start
from trendloom.operators.decode import parse_messages
from trendloom.operators.enrich import with_id
from trendloom.operators.upsert import latest_by_id
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize
from trendloom.schemas import TOPIC_MEASURES

# Sentinel clock value that marks missing event times. Valid event times are positive.
_UNKNOWN_TIME = 0


def find_id_collisions(items: DataFrame) -> DataFrame:
    """Return the (title, rank) pairs that share an id with another pair.

    `gives_title` flags the pair that supplies the stored title, and `gives_values` flags the pair
    that supplies the other columns.
    """
    topics = items.groupBy("title", "rank_num").agg(
        F.count_distinct("seq").alias("sightings"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    topics = materialize(with_id(topics))
    colliding_ids = (
        topics.groupBy("id")
        .agg(
            F.count("*").alias("pairs"),
            F.min("first_seq").alias("title_seq"),
            F.max("last_seq").alias("values_seq"),
        )
        .filter(F.col("pairs") > 1)
    )
    return join_null_safe(topics, colliding_ids, ["id"]).select(
        "id",
        "title",
        "rank_num",
        "pairs",
        "sightings",
        (F.col("first_seq") == F.col("title_seq")).alias("gives_title"),
        (F.col("last_seq") == F.col("values_seq")).alias("gives_values"),
    )


def compute_hourly_growth(items: DataFrame, stored_topics: DataFrame) -> DataFrame:
    """Compute inserts, updates, distinct ids written and cumulative row count per crawl hour."""
    hourly_writes_by_id = (
        items.groupBy(
            "title", "rank_num", period_start("crawled_at", HOUR).alias("hour_start")
        )
        .agg(F.count_distinct("seq").alias("writes"), F.min("seq").alias("first_seq"))
        .transform(with_id)
        .groupBy("id", "hour_start")
        .agg(F.sum("writes").alias("writes"), F.min("first_seq").alias("first_seq"))
        .transform(materialize)
    )
    hourly_totals = hourly_writes_by_id.groupBy("hour_start").agg(
        F.sum("writes").alias("writes"), F.count("*").alias("ids_touched")
    )
    new_ids = (
        hourly_writes_by_id.groupBy("id")
        .agg(F.min_by("hour_start", "first_seq").alias("hour_start"))
        .join(stored_topics, "id", "left_anti")
    )
    # Count existing rows as inserts with a null hour, which sorts first in the running total.
    inserts = (
        new_ids.unionByName(stored_topics.select("id"), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(F.count("*").alias("inserts"))
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    cumulative_rows = F.sum("inserts").over(Window.orderBy("hour_start"))
    return (
        hourly_totals.join(inserts, "hour_start", "full")
        .fillna(0, ["inserts"])
        .withColumns(
            {
                "updates": F.col("writes") - F.col("inserts"),
                "table_rows": cumulative_rows,
            }
        )
        .filter(F.isnotnull("hour_start"))
        .select("hour_start", "inserts", "updates", "ids_touched", "table_rows")
    )


def find_drift_from_log(stored_topics: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ids out of sync with their latest message, e.g. after skipped offsets or a restore.

    Either the row `is_missing`, or `stale_columns` lists the columns that differ. `last_seq`
    identifies the message to apply. Event times that fall back to the clock are not compared.
    """
    expected = latest_by_id(parse_messages(messages), _UNKNOWN_TIME).withColumn(
        "event_time", F.nullif("event_time", F.lit(_UNKNOWN_TIME))
    )
    actual = stored_topics.select("id", F.struct(*TOPIC_MEASURES).alias("actual"))
    stale_cols = [
        F.when(F.col(name) != F.col("actual")[name], name) for name in TOPIC_MEASURES
    ]
    return (
        expected.join(actual, "id", "left")
        .withColumns(
            {
                "is_missing": F.isnull("actual"),
                "stale_columns": F.concat_ws(" ", *stale_cols),
            }
        )
        .filter("is_missing OR stale_columns != ''")
        .select("id", "title", "rank_num", "is_missing", "stale_columns", "last_seq")
    )


def find_rule_violations(stored_topics: DataFrame) -> DataFrame:
    """Return the stored rows that violate the current id and sentiment rules.

    `wrong_id` and `stale_score` flag mismatches with values recomputed from the title and rank.
    `wrong_label` flags a label that is inconsistent with the stored score.
    """
    stored_score = F.col("sentiment_score")
    expected = stored_topics.withColumns(
        {
            "expected_id": topic_id("title", "rank_num"),
            "expected_score": keyword_score("title"),
        }
    )
    return expected.select(
        "id",
        "expected_id",
        "expected_score",
        (F.col("id") != F.col("expected_id")).alias("wrong_id"),
        (stored_score != F.col("expected_score")).alias("stale_score"),
        (
            F.col("sentiment_label") != score_to_label(balance_to_score(stored_score))
        ).alias("wrong_label"),
    ).filter("wrong_id OR stale_score OR wrong_label")
