"""Replay quarantined messages whose title and rank can still be parsed."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.decode import filter_accepted, decode_messages, filter_rejected
from trendloom.operators.enrich import with_id
from trendloom.operators.upsert import combine_by_id, latest_by_title_and_rank
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import KeyedTable


def replay_dead_letters(
    spark: SparkSession, quarantine: str, topics: str, clock_ms: int | None = None
) -> DataFrame:
    """Repair recoverable messages from a rebuild's quarantine and upsert them into its topic table.

    An unparseable heat, first-crawl time or source is treated as missing. The result is the same as
    if the repaired messages had been accepted on arrival, so they never overwrite newer data.
    Unrecoverable messages stay in quarantine. The job is idempotent, including after a failure.

    Returns each message's `outcome` (UNREPAIRED, APPLIED or SUPERSEDED) and its topic table row.
    """
    quarantine_table = KeyedTable(spark, quarantine)
    topic_table = KeyedTable(spark, topics)
    decoded = materialize(
        decode_messages(quarantine_table.read().drop("reason"), lenient=True)
    )
    updates = materialize(latest_by_title_and_rank(filter_accepted(decoded), clock_ms))
    matched = topic_table.read().join(updates, "id", "left_semi")
    topic_table.upsert(
        combine_by_id(matched.unionByName(updates)), f"replay-{uuid.uuid4().hex}"
    )
    quarantine_table.replace(filter_rejected(decoded))

    outcome = F.when(F.col("seq") == F.col("last_seq"), "APPLIED").otherwise(
        "SUPERSEDED"
    )
    repaired = join_null_safe(
        with_id(filter_accepted(decoded)).select("seq", "id"),
        topic_table.read(),
        ["id"],
    ).select(
        "seq",
        outcome.alias("outcome"),
        "id",
        "title",
        "hot_count",
        "sentiment_label",
        "event_time",
    )
    unrepaired = filter_rejected(decoded).select(
        "seq", F.lit("UNREPAIRED").alias("outcome")
    )
    return repaired.unionByName(unrepaired, allowMissingColumns=True)
