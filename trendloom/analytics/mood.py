"""Detect hours in which a source's sentiment deviates from its trailing baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.sentiment import keyword_score
from trendloom.functions.times import HOUR, period_index, period_start
from trendloom.operators.readings import filter_ranked_items


def detect_sentiment_shifts(
    items: DataFrame,
    look_back_hours: int = 6,
    min_topics: int = 10,
    min_z_score: float = 2.0,
) -> DataFrame:
    """Compute each source's hourly `mood` and set `is_shift` where |z| is at least `min_z_score`.

    `mood` is the mean sentiment score of a source's distinct topics in an hour, so it does not
    depend on crawl frequency. `baseline` is the same mean over the preceding `look_back_hours`.
    `z` is the z-score of their difference, using pooled variance. It is null unless both samples
    have at least `min_topics` topics.
    """
    hour = period_index("hour_start", HOUR)
    baseline_window = (
        Window.partitionBy("source").orderBy(hour).rangeBetween(-look_back_hours, -1)
    )
    aggs = {
        "topics": F.count("*"),
        "balance": F.sum("score"),
        "polar": F.sum(F.abs("score")),
    }
    # Aggregate first so the window runs over only one row per source and hour.
    hourly_stats = (
        filter_ranked_items(items)
        .select("source", period_start("crawled_at", HOUR).alias("hour_start"), "title")
        .distinct()
        .withColumn("score", keyword_score("title"))
        .groupBy("source", "hour_start")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggs.items()))
        .withColumns(
            {f"{name}_before": F.sum(name).over(baseline_window) for name in aggs}
        )
    )

    topic_count, score_sum, sum_of_squares = (
        F.col(name) + F.col(f"{name}_before") for name in aggs
    )
    variance = sum_of_squares / topic_count - (score_sum / topic_count) ** 2
    standard_error = F.sqrt(
        variance * (1 / F.col("topics") + 1 / F.col("topics_before"))
    )
    z_score = F.try_divide(F.col("mood") - F.col("baseline"), standard_error)
    has_min_topics = (F.col("topics") >= min_topics) & (
        F.col("topics_before") >= min_topics
    )
    return (
        hourly_stats.withColumn("mood", F.expr("balance / topics"))
        .withColumn("baseline", F.expr("balance_before / topics_before"))
        .withColumn("z", F.when(has_min_topics, z_score))
        .withColumn("is_shift", F.coalesce(F.abs("z") >= min_z_score, F.lit(False)))
        .select("source", "hour_start", "topics", "mood", "baseline", "z", "is_shift")
    )
