"""Topic propagation across sources and source influence ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import MINUTE, SECOND, elapsed, period_index
from trendloom.operators.readings import filter_ranked_items
from trendloom.plans.ordered import running_count, running_min, with_running_aggregates
from trendloom.plans.page_rank import page_rank
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize


def get_first_appearances(items: DataFrame) -> DataFrame:
    """Return the time each topic first appeared in each source."""
    return (
        filter_ranked_items(items)
        .groupBy("title", "source")
        .agg(F.min("crawled_at").alias("first_seen"))
    )


def compute_topic_spread(items: DataFrame) -> DataFrame:
    """Return each multi-source topic's origin, with its arrival order and delay per source."""
    arrival = F.struct("first_seen", "source")
    appearances = with_running_aggregates(
        get_first_appearances(items).withColumn(
            "block", period_index("first_seen", MINUTE)
        ),
        ["title"],
        ["first_seen", "source"],
        before={"earlier": running_count(), "first": running_min(arrival)},
        after={"later": running_count()},
    )
    origin = F.coalesce("first", arrival)
    return appearances.filter(F.isnotnull("earlier") | F.isnotnull("later")).select(
        "title",
        "source",
        "first_seen",
        (F.zeroifnull("earlier") + 1).cast("int").alias("reach_order"),
        origin["source"].alias("origin"),
        elapsed(origin["first_seen"], "first_seen", SECOND).alias("delay_seconds"),
    )


def compute_influence(
    items: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank over sources, with edges from each source to the origins of its topics.

    `led` counts how often other sources picked up this source's topics, and `followed` counts
    the topics it picked up from them.
    """
    follow_edges = materialize(_build_follow_edges(items))
    origin_counts = follow_edges.selectExpr(
        "origin AS source", "times AS led", "0 AS followed"
    )
    follower_counts = follow_edges.selectExpr("source", "0 AS led", "times AS followed")
    sources = materialize(
        origin_counts.union(follower_counts)
        .groupBy("source")
        .agg(F.sum("led").alias("led"), F.sum("followed").alias("followed"))
    )
    weighted_edges = join_null_safe(
        follow_edges.filter(F.col("times") > 0), sources, ["source"]
    ).selectExpr("source AS node", "origin AS target", "times / followed AS share")
    ranks = page_rank(
        sources.selectExpr("source AS node"), weighted_edges, damping, tolerance
    )
    return sources.join(
        ranks.selectExpr("node AS source", "rank AS influence"), "source"
    )


def _build_follow_edges(items: DataFrame) -> DataFrame:
    """Count the topics each `source` picked up from each `origin` as `times` (0 for self-loops)."""
    first_appearances = get_first_appearances(items)
    origins = first_appearances.groupBy("title").agg(
        F.min_by("source", F.struct("first_seen", "source")).alias("origin")
    )
    return (
        join_null_safe(first_appearances, origins, ["title"])
        .groupBy("source", "origin")
        .agg(F.count_if(F.col("source") != F.col("origin")).alias("times"))
    )
