"""Approximate distinct topic counts and heat quantiles using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.heat import heat
from trendloom.functions.sentiment import keyword_label
from trendloom.functions.times import utc_day

# 2^14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14

# At this size a KLL sketch's rank error is below 0.02%, with 99% confidence.
_KLL_SIZE = 16384

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_title_sketches(items: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of titles per day and source."""
    # Hash the title because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("title"), _REGISTER_BITS)
    return (
        items.filter(F.isnotnull("source") & F.isnotnull("title"))
        .groupBy(utc_day("crawled_at").alias("crawl_day"), "source")
        .agg(F.count("*").alias("sightings"), sketch.alias("sketch"))
    )


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct titles by day and source from the output of `build_title_sketches`.

    A null day or source marks a total across that dimension.
    """
    return sketches.cube("crawl_day", "source").agg(
        F.sum("sightings").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("titles"),
    )


def estimate_heat_quantiles(items: DataFrame) -> DataFrame:
    """Estimate heat quantiles per day and sentiment label.

    Uses a bigint KLL sketch because `percentile_approx` works in doubles and would lose precision
    on large values.
    """
    day = utc_day("crawled_at")
    label = keyword_label("title")
    sketch = F.kll_sketch_agg_bigint("heat", _KLL_SIZE)
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        for name, probability in QUANTILES.items()
    }
    return (
        items.withColumn("heat", heat("hot_count"))
        .filter(F.col("heat") > 0)
        .groupBy(day.alias("crawl_day"), label.alias("sentiment_label"))
        .agg(F.count("*").alias("sightings"), sketch.alias("sketch"))
        .withColumns(quantiles)
        .drop("sketch")
    )
