"""Data quality checks on crawler output: misparsed heat, incomplete crawls and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.heat import heat, shown_heat
from trendloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
)
from trendloom.plans.ordered import running_max, with_running_aggregates, with_blocks
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize

LATENESS_THRESHOLDS = {"over_1m": MINUTE, "over_10m": 10 * MINUTE, "over_1h": HOUR}


def audit_heat_parsing(items: DataFrame) -> DataFrame:
    """Compare the stored digits-only value of each `hot_count` with its unit-aware value."""
    return (
        items.filter(F.isnotnull("hot_count"))
        .groupBy("hot_count")
        .agg(F.count_distinct("seq").alias("sightings"))
        .withColumns({"heat": heat("hot_count"), "shown_heat": shown_heat("hot_count")})
        .withColumn("misread", F.coalesce("shown_heat", "heat") != F.col("heat"))
    )


def audit_completeness(items: DataFrame) -> DataFrame:
    """Count items `received`, `ranks` filled and ranks `contested` by multiple titles per crawl.

    `usual_ranks` is the source's most common rank count, and `is_short` flags crawls with fewer.
    """
    is_ranked = F.col("rank_num") > 0
    crawl_stats = materialize(
        items.filter(F.isnotnull("source"))
        .groupBy("source", "crawled_at", "rank_num")
        .agg(
            F.count_distinct("seq").alias("received"),
            (F.min("title") != F.max("title")).alias("has_rivals"),
        )
        .groupBy("source", "crawled_at")
        .agg(
            F.sum("received").alias("received"),
            F.count_if(is_ranked).alias("ranks"),
            F.count_if(is_ranked & F.col("has_rivals")).alias("contested"),
        )
    )
    modal_rank_counts = (
        crawl_stats.groupBy("source", "ranks")
        .count()
        .groupBy("source")
        .agg(F.max_by("ranks", F.struct("count", "ranks")).alias("usual_ranks"))
    )
    is_short = F.col("ranks") < F.col("usual_ranks")
    return join_null_safe(crawl_stats, modal_rank_counts, ["source"]).withColumn(
        "is_short", is_short
    )


def audit_lateness(items: DataFrame) -> DataFrame:
    """Summarize lateness per source, relative to the latest crawl time so far across sources."""
    arrivals = with_blocks(
        items.select("seq", "source", "crawled_at"), "seq"
    ).distinct()
    max_crawled_at = running_max(F.col("crawled_at"))
    lag_micros = micros_between("crawled_at", F.greatest("newest", "crawled_at"))
    late_counts = [
        F.count_if(lag_micros > to_micros(threshold)).alias(name)
        for name, threshold in LATENESS_THRESHOLDS.items()
    ]
    return (
        with_running_aggregates(
            arrivals, [], ["seq"], before={"newest": max_crawled_at}
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("received"),
            *late_counts,
            floor_div(F.max(lag_micros), to_micros(SECOND)).alias("max_late_seconds"),
        )
    )
