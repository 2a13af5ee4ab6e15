"""Rank changes between consecutive crawls, topic sessions and survival analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.sentiment import keyword_label
from trendloom.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    to_micros,
    micros_between,
    period_index,
)
from trendloom.operators.readings import filter_ranked_items
from trendloom.plans.ordered import (
    TimeBlocks,
    merge_spans,
    running_max,
    with_running_aggregates,
)
from trendloom.plans.partitioning import join_null_safe


def compute_rank_changes(items: DataFrame) -> DataFrame:
    """Return the topics that ENTERED, LEFT or moved UP or DOWN between consecutive crawls."""
    ranked_items = filter_ranked_items(items).select(
        "seq", "source", "crawled_at", "title", "rank_num"
    )
    crawls = _get_distinct_crawls(items).withColumn(
        "block", period_index("crawled_at", HOUR)
    )
    previous_at = running_max(F.col("crawled_at"))
    # Explode each comparison into two rows: the previous crawl (side 0) and the current (side 1).
    comparison_sides = (
        with_running_aggregates(
            crawls, ["source"], ["crawled_at"], before={"previous_at": previous_at}
        )
        .filter(F.isnotnull("previous_at"))
        .select(
            "source",
            F.col("crawled_at").alias("compared_at"),
            F.posexplode(F.array("previous_at", "crawled_at")).alias(
                "side", "crawled_at"
            ),
        )
    )
    rank_aggs = [
        F.max_by("rank_num", F.when(F.col("side") == side, F.col("seq"))).alias(name)
        for side, name in enumerate(("old_rank", "new_rank"))
    ]
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "ENTERED")
        .when(new_rank.isNull(), "LEFT")
        .when(new_rank < old_rank, "UP")
        .otherwise("DOWN")
    )
    return (
        join_null_safe(ranked_items, comparison_sides, ["source", "crawled_at"])
        .groupBy("source", F.col("compared_at").alias("crawled_at"), "title")
        .agg(*rank_aggs)
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("movement", movement)
    )


def sessionize_topics(
    items: DataFrame, max_pause: timedelta = 30 * MINUTE
) -> DataFrame:
    """Group a topic's consecutive appearances in a source into sessions (`first_at` to `last_at`).

    A gap of more than `max_pause` between crawls also closes a session. `ended` is true if the
    topic was absent from the next crawl, and false if the crawler paused or stopped first.
    """
    # Extend each observation to the next crawl so that the intervals of a session are contiguous.
    intervals = join_null_safe(
        filter_ranked_items(items).select("source", "crawled_at", "title").distinct(),
        _with_next_crawl(_get_distinct_crawls(items), max_pause),
        ["source", "crawled_at"],
    ).withColumns(
        {"start": F.col("crawled_at"), "end": F.coalesce("next_at", "crawled_at")}
    )

    def merge_intervals(df: DataFrame) -> DataFrame:
        last_crawled_at = F.max("crawled_at").alias("crawled_at")
        return merge_spans(
            df, ["source", "title", "block"], timedelta(0), last_crawled_at
        )

    # Merge within time blocks first. Only sessions near a boundary can continue in another block.
    block_duration = 12 * max_pause
    partial_sessions = merge_intervals(
        intervals.withColumn("block", period_index("start", block_duration))
    )
    lookback_start = F.timestamp_micros(F.unix_micros("start") - to_micros(max_pause))
    is_interior = period_index(lookback_start, block_duration) == period_index(
        "end", block_duration
    )
    return merge_intervals(
        partial_sessions.withColumn("block", F.when(is_interior, F.col("block")))
    ).select(
        "source",
        "title",
        F.col("start").alias("first_at"),
        F.col("crawled_at").alias("last_at"),
        (F.col("end") > F.col("crawled_at")).alias("ended"),
    )


def estimate_survival_curves(
    items: DataFrame, max_pause: timedelta = 30 * MINUTE
) -> DataFrame:
    """Estimate the fraction of topics `still_listed` after `minutes`, per sentiment label.

    Uses the Kaplan-Meier estimator: a right-censored session counts as at risk until censored.
    """
    duration_counts = (
        sessionize_topics(items, max_pause)
        .groupBy(
            keyword_label("title").alias("sentiment_label"),
            elapsed("first_at", "last_at", MINUTE).alias("minutes"),
        )
        .agg(
            F.count_if("ended").alias("ended"),
            F.count_if(~F.col("ended")).alias("cut_off"),
        )
    )
    label_window = Window.partitionBy("sentiment_label")
    at_risk = F.sum(F.col("ended") + F.col("cut_off")).over(
        label_window.orderBy(F.desc("minutes"))
    )
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    still_listed = F.product(conditional_survival).over(label_window.orderBy("minutes"))
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "still_listed", still_listed
    )


def _get_distinct_crawls(items: DataFrame) -> DataFrame:
    return filter_ranked_items(items).select("source", "crawled_at").distinct()


def _with_next_crawl(crawls: DataFrame, max_pause: timedelta) -> DataFrame:
    blocks = TimeBlocks(ahead=max_pause)
    crawl_window = Window.partitionBy("source", "block").orderBy("crawled_at")
    next_at = F.lead("crawled_at").over(crawl_window)
    is_within_max_pause = micros_between("crawled_at", next_at) <= to_micros(max_pause)
    return (
        blocks.assign(crawls, "crawled_at")
        .withColumn("next_at", F.when(is_within_max_pause, next_at))
        .filter(blocks.owns("crawled_at"))
        .drop("block")
    )
