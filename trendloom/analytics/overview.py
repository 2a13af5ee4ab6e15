"""Dashboard summaries: top topics, topic lifecycles, sentiment and rising terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.heat import exact_sum
from trendloom.functions.sentiment import keyword_label, keyword_score
from trendloom.functions.text import terms
from trendloom.functions.times import utc_day
from trendloom.operators.readings import readings
from trendloom.plans.ordered import top_n_per_group


def get_daily_top_topics(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top topics by peak heat for each day and sentiment label, across all sources."""
    topics = (
        readings(items)
        .groupBy(utc_day("crawled_at").alias("crawl_day"), "title")
        .agg(
            F.max("heat").alias("peak_heat"),
            F.min("rank_num").alias("best_rank"),
            F.count_distinct("source").alias("sources"),
        )
        .withColumn("sentiment_label", keyword_label("title"))
    )
    group_keys = ["crawl_day", "sentiment_label"]
    top_topics = top_n_per_group(
        topics, group_keys, [F.desc("peak_heat"), "title"], top_n
    )
    return top_topics.select(
        *group_keys, "place", "title", "peak_heat", "best_rank", "sources"
    )


def summarize_lifecycles(items: DataFrame) -> DataFrame:
    """Summarize each topic's first and last reading, source count, best rank and earliest peak."""
    return (
        readings(items)
        .groupBy("title")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("source").alias("sources"),
            F.min("crawled_at").alias("first_seen"),
            F.max("crawled_at").alias("last_seen"),
            F.min("rank_num").alias("best_rank"),
            F.max("heat").alias("peak_heat"),
            F.min_by("crawled_at", F.struct(-F.col("heat"), "crawled_at")).alias(
                "peak_at"
            ),
        )
        .withColumn("sentiment_label", keyword_label("title"))
    )


def build_sentiment_cube(items: DataFrame) -> DataFrame:
    """Aggregate label counts and heat-weighted sentiment by day and source. Null keys mark totals."""
    per_title = (
        readings(items)
        .groupBy(utc_day("crawled_at").alias("crawl_day"), "source", "title")
        .agg(F.count("*").alias("readings"), exact_sum(F.col("heat")).alias("heat"))
        .withColumn("score", keyword_score("title"))
    )
    score = F.col("score")
    label_counts = [
        F.sum(F.when(score == value, F.col("readings")).otherwise(0)).alias(name)
        for name, value in (("positive", 1), ("neutral", 0), ("negative", -1))
    ]
    weighted_score = F.try_divide(
        F.sum(score * F.col("heat")).cast("double"), F.sum("heat").cast("double")
    )
    return per_title.cube("crawl_day", "source").agg(
        F.count_distinct("title").alias("titles"),
        *label_counts,
        F.sum("heat").alias("heat_sum"),
        weighted_score.alias("mood"),
    )


def find_fastest_rising_terms(
    items: DataFrame, top_n: int = 50, min_titles: int = 3
) -> DataFrame:
    """Return the top terms by day-over-day growth in title count, excluding the first day."""
    day = F.col("crawl_day")
    previous_day_window = (
        Window.partitionBy("term").orderBy(F.unix_date(day)).rangeBetween(-1, -1)
    )
    first_day = items.select(utc_day(F.min("crawled_at"))).scalar()
    rising_terms = (
        items.filter(F.isnotnull("title"))
        .select(utc_day("crawled_at").alias("crawl_day"), "title")
        .distinct()
        .select(day, F.explode(terms("title")).alias("term"))
        .groupBy(day, "term")
        .agg(F.count("*").alias("titles"))
        .withColumn(
            "titles_before", F.zeroifnull(F.sum("titles").over(previous_day_window))
        )
        .withColumn("growth", (F.col("titles") + 1) / (F.col("titles_before") + 1))
        .filter(
            (day > first_day) & (F.col("titles") >= min_titles) & (F.col("growth") > 1)
        )
    )
    top_terms = top_n_per_group(
        rising_terms, ["crawl_day"], [F.desc("growth"), F.desc("titles"), "term"], top_n
    )
    return top_terms.select(
        "crawl_day", "place", "term", "titles", "titles_before", "growth"
    )
