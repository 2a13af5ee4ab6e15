"""Heat over time and by rank: chart series, burst detection and exact percentiles."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.heat import exact_sum
from trendloom.functions.times import MINUTE, floor_div, to_micros, period_start
from trendloom.operators.readings import get_readings_with_heat, readings
from trendloom.plans.ordered import TimeBlocks
from trendloom.plans.partitioning import join_null_safe

PERCENTILES = (10, 50, 90)


def build_chart_series(
    items: DataFrame, max_fill_minutes: int = 9, smoothing_minutes: int = 5
) -> DataFrame:
    """Build a per-minute heat series per source and topic, with a moving average in `smoothed`.

    Each reading is forward-filled for at most `max_fill_minutes` missing minutes.
    """
    step = to_micros(MINUTE)
    blocks = TimeBlocks(behind=(max_fill_minutes + smoothing_minutes) * MINUTE)
    minute = F.unix_micros("minute_start")
    series_window = Window.partitionBy("source", "title", "block").orderBy(minute)
    smoothing_window = series_window.rangeBetween((1 - smoothing_minutes) * step, 0)
    fill_until = F.least(
        minute + max_fill_minutes * step, F.lead(minute).over(series_window) - step
    )
    observed = (
        readings(items)
        .groupBy(
            "source", "title", period_start("crawled_at", MINUTE).alias("minute_start")
        )
        .agg(
            *(F.max_by(name, "crawled_at").alias(name) for name in ("heat", "rank_num"))
        )
    )
    return (
        blocks.assign(observed, "minute_start")
        .withColumn("held_until", fill_until)
        .withColumn("filled", F.explode(F.sequence(minute, "held_until", F.lit(step))))
        .withColumn("carried", F.col("filled") > minute)
        .withColumn("minute_start", F.timestamp_micros("filled"))
        .withColumn("smoothed", F.avg("heat").over(smoothing_window))
        .filter(blocks.owns("minute_start"))
        .select(
            "source", "title", "minute_start", "heat", "rank_num", "carried", "smoothed"
        )
    )


def detect_bursts(
    items: DataFrame,
    look_back: timedelta = 30 * MINUTE,
    min_history: int = 5,
    min_ratio: Fraction | int = 3,
) -> DataFrame:
    """Return the readings whose heat is at least `min_ratio` times their `baseline`.

    The baseline is the topic's mean heat on that source within `look_back` before the reading.
    It requires a `history` of at least `min_history` readings. The comparison is exact.
    """
    blocks = TimeBlocks(behind=look_back)
    series_window = Window.partitionBy("source", "title", "block").orderBy(
        F.unix_micros("crawled_at")
    )

    def rolling_total(agg_expr: Column) -> Column:
        # Two running totals cost O(1) per row, whereas a sliding frame is re-aggregated for each row.
        running_total = agg_expr.over(
            series_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired_total = agg_expr.over(
            series_window.rangeBetween(
                Window.unboundedPreceding, -to_micros(look_back) - 1
            )
        )
        return running_total - F.coalesce(expired_total, F.lit(0))

    history_count = F.col("history")
    total_heat = F.col("total")
    is_burst = F.col("heat").cast(
        "decimal(38,0)"
    ) * history_count * min_ratio.denominator >= (total_heat * min_ratio.numerator)
    return (
        blocks.assign(get_readings_with_heat(items), "crawled_at")
        .withColumns(
            {
                "history": rolling_total(F.count("*")),
                "total": rolling_total(exact_sum(F.col("heat"))),
            }
        )
        .filter(
            blocks.owns("crawled_at")
            & (history_count >= max(min_history, 1))
            & is_burst
        )
        .withColumn("baseline", total_heat.cast("double") / history_count)
        .withColumn("ratio", F.col("heat") / F.col("baseline"))
        .select("source", "title", "crawled_at", "heat", "history", "baseline", "ratio")
    )


def compute_percentiles_by_rank(items: DataFrame) -> DataFrame:
    """Compute the exact 10th, 50th and 90th heat percentiles for each source and rank.

    Heat values are bucketed by digit count and first two digits. A histogram of the buckets
    locates each percentile, and only the values in that bucket are then sorted. Unlike with
    `percentile_disc`, no task holds a whole group.
    """
    group_keys = ["source", "rank_num"]
    digits = F.col("heat").cast("string")
    bucket = F.length(digits) * 100 + F.substring(digits, 1, 2).cast("int")
    bucketed = get_readings_with_heat(items).select(
        *group_keys, "heat", bucket.alias("band")
    )

    group_window = Window.partitionBy(*group_keys)
    count = F.col("count")
    position_in_bucket = F.col("wanted")
    position = floor_div(F.col("readings") * F.col("percent") + 99, 100)
    target_buckets = (
        bucketed.groupBy(*group_keys, "band")
        .count()
        .withColumn("readings", F.sum(count).over(group_window))
        .withColumn("below", F.sum(count).over(group_window.orderBy("band")) - count)
        .withColumn("percent", F.explode(F.lit(list(PERCENTILES))))
        .withColumn("wanted", position - F.col("below"))
        .filter(position_in_bucket.between(1, count))
    )
    bucket_window = Window.partitionBy(*group_keys, "percent").orderBy("heat")
    percentile_aggs = [
        F.expr(f"min(heat) FILTER (WHERE percent = {p}) AS p{p}") for p in PERCENTILES
    ]
    return (
        join_null_safe(bucketed, target_buckets, [*group_keys, "band"])
        .groupBy(*group_keys, "readings", "percent", "wanted", "heat")
        .count()
        .withColumn("reached", F.sum(count).over(bucket_window))
        .filter(F.col("reached") >= position_in_bucket)
        .groupBy(*group_keys, "readings")
        .agg(*percentile_aggs)
    )
