"""Deduplicate repeated and redelivered list entries before analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.heat import heat


def filter_ranked_items(items: DataFrame) -> DataFrame:
    """Keep items with a source, a title and a positive rank. Pinned entries are unranked."""
    return items.filter(
        F.isnotnull("source") & F.isnotnull("title") & (F.col("rank_num") > 0)
    )


def readings(items: DataFrame) -> DataFrame:
    """Return the latest `rank_num` and `heat`, by `seq`, for each source, title and crawl."""
    return (
        filter_ranked_items(items)
        .withColumn("heat", heat("hot_count"))
        .groupBy("source", "title", "crawled_at")
        .agg(
            F.max_by("rank_num", "seq").alias("rank_num"),
            F.max_by("heat", "seq").alias("heat"),
        )
    )


def get_readings_with_heat(items: DataFrame) -> DataFrame:
    """Return the readings with a positive `heat`."""
    return readings(items).filter(F.col("heat") > 0)


def count_title_sightings(items: DataFrame) -> DataFrame:
    """Count the `sightings` of each non-null `title`, deduplicated by `seq`."""
    titled_items = items.filter(F.isnotnull("title"))
    return titled_items.groupBy("title").agg(F.count_distinct("seq").alias("sightings"))


def distinct_titles(items: DataFrame) -> DataFrame:
    """Return the distinct non-null titles."""
    return items.filter(F.isnotnull("title")).select("title").distinct()
