"""Scheduled job that incrementally builds the daily sentiment report from the raw log.

Each run reads only unprocessed files and applies their records as deltas to the affected days.
Message digests and the days on which each title appeared are kept as state, so old records are
never reprocessed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.functions.heat import heat
from trendloom.functions.sentiment import keyword_score
from trendloom.functions.times import utc_day
from trendloom.operators.decode import (
    filter_accepted,
    decode_messages,
    filter_rejected,
    without_accepted_text,
)
from trendloom.plans.workspace import cached
from trendloom.sinks.append_folder import AppendFolder
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.sources.files import stream_folder
from trendloom.streaming.first_seen import SEEN_MESSAGES_LAYOUT, filter_unseen_messages
from trendloom.streaming.runner import CATCH_UP, start_foreach_batch

_COUNT_COLUMNS = [
    "received",
    "rejected",
    "accepted",
    "topics",
    "new_topics",
    "positive",
    "negative",
]

DAILY_REPORT_LAYOUT = TableLayout(
    "report_day date, received bigint, resent bigint, rejected bigint, accepted bigint, "
    "topics bigint, new_topics bigint, positive bigint, negative bigint, top_negative string, "
    "top_negative_heat bigint",
    keys=["report_day"],
    looked_up_by=["report_day"],
)
_TITLE_DAYS_LAYOUT = TableLayout(
    "title string, report_day date",
    keys=["title", "report_day"],
    looked_up_by=["title"],
)


def refresh_daily_report(
    spark: SparkSession, log_folder: str, report: str, progress: str
) -> DataFrame:
    """Update the daily sentiment report with new log records, and return it.

    Each record counts as resent, rejected or accepted on its UTC day. The other metrics cover
    accepted titles only. A late record updates its own day and may decrement `new_topics` on a
    later one. The `days` table and the `quarantine` folder are written under `report`.
    """
    report_table = KeyedTable(spark, f"{report}/days", DAILY_REPORT_LAYOUT)
    quarantine = AppendFolder(spark, f"{report}/quarantine")
    title_days = KeyedTable(spark, f"{progress}/title-days", _TITLE_DAYS_LAYOUT)
    seen_messages = KeyedTable(spark, f"{progress}/seen-messages", SEEN_MESSAGES_LAYOUT)
    day = utc_day("sent_at").alias("report_day")

    def write_batch(records: DataFrame, batch_id: str) -> None:
        with (
            cached(
                without_accepted_text(
                    decode_messages(filter_unseen_messages(records, seen_messages))
                )
            ) as new_messages,
            cached(
                filter_accepted(new_messages)
                .filter(F.col("title") != "")
                .groupBy("title", day)
                .agg(F.max(heat("hot_count")).alias("heat"))
            ) as batch_titles,
            cached(title_days.lookup(batch_titles)) as known_titles,
        ):
            outcome_counts = [F.count("reason"), F.count_if(F.isnull("reason"))]
            deltas = _union_by_name(
                records.groupBy(day).agg(F.count("*").alias("received")),
                new_messages.groupBy(day)
                .agg(*outcome_counts)
                .toDF("report_day", "rejected", "accepted"),
                _compute_daily_topic_deltas(batch_titles, known_titles),
                _compute_new_topic_deltas(batch_titles, known_titles),
            )
            quarantine.append(filter_rejected(new_messages).drop("digest"), batch_id)
            with cached(_aggregate_by_day(deltas)) as daily_deltas:
                report_table.upsert(
                    _aggregate_by_day(
                        _union_by_name(daily_deltas, report_table.lookup(daily_deltas))
                    ),
                    batch_id,
                )
            title_days.upsert(
                batch_titles.join(known_titles, _TITLE_DAYS_LAYOUT.keys, "left_anti"),
                batch_id,
            )
            seen_messages.upsert(new_messages, batch_id)

    messages = stream_folder(spark, log_folder, schemas.MESSAGES_SCHEMA).select(
        "seq", "sent_at", "msg_value"
    )
    start_foreach_batch(messages, write_batch, progress, CATCH_UP).awaitTermination()
    return report_table.read()


def _compute_daily_topic_deltas(
    batch_titles: DataFrame, known_titles: DataFrame
) -> DataFrame:
    """Compute each title's contribution to its day, counting it only if it is new to that day."""
    is_new = F.isnull("is_known")
    score = F.col("score")
    return (
        batch_titles.join(
            known_titles.withColumn("is_known", F.lit(True)),
            _TITLE_DAYS_LAYOUT.keys,
            "left",
        )
        .withColumn("score", keyword_score("title"))
        .select(
            "report_day",
            is_new.cast("bigint").alias("topics"),
            (is_new & (score > 0)).cast("bigint").alias("positive"),
            (is_new & (score < 0)).cast("bigint").alias("negative"),
            F.when(score < 0, F.col("title")).alias("top_negative"),
            F.when(score < 0, F.col("heat")).alias("top_negative_heat"),
        )
    )


def _compute_new_topic_deltas(
    batch_titles: DataFrame, known_titles: DataFrame
) -> DataFrame:
    """Emit +1 for each title's new first-seen day, and -1 for the day it supersedes, if any."""
    batch_first_seen = batch_titles.groupBy("title").agg(
        F.min("report_day").alias("now")
    )
    known_first_seen = known_titles.groupBy("title").agg(
        F.min("report_day").alias("before")
    )
    return (
        batch_first_seen.join(known_first_seen, "title", "left")
        .filter("before IS NULL OR now < before")
        .selectExpr("stack(2, now, 1L, before, -1L) AS (report_day, new_topics)")
        .dropna()
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    top_heat = F.col("top_negative_heat")
    heat_desc_key = F.when(top_heat.isNotNull(), F.struct(-top_heat, "top_negative"))
    return (
        df.groupBy("report_day")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            F.min_by("top_negative", heat_desc_key).alias("top_negative"),
            F.max(top_heat).alias("top_negative_heat"),
        )
        .withColumn("resent", F.expr("received - rejected - accepted"))
    )
