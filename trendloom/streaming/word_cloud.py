"""Most frequent title terms per day, using lossy counting (Manku and Motwani, 2002).

A daily summary retains a term only while its frequency may exceed 1 / `RESOLUTION`. Summary size
depends on `RESOLUTION` and the number of terms per title, not on vocabulary size. A term is
undercounted by at most `missed`, which never exceeds the day's row count divided by `RESOLUTION`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.text import terms
from trendloom.functions.times import floor_div, utc_day
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import cached
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_foreach_batch

RESOLUTION = 400

WORD_SUMMARIES_LAYOUT = TableLayout(
    "crawl_day date, term string, sightings bigint, missed bigint",
    keys=["crawl_day", "term"],
    looked_up_by=["crawl_day"],
)

# Sentinel added to every title to track the daily row count. It cannot collide with a real term.
_TOTAL_SENTINEL_TERM = ""


def start_word_summaries(
    items: DataFrame, target: str, progress: str, pacing: TriggerPolicy = LIVE
) -> StreamingQuery:
    """Maintain a compact daily summary of title term counts for building word clouds."""
    table = KeyedTable(items.sparkSession, target, WORD_SUMMARIES_LAYOUT)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(_merge_batch_counts(batch_df, table.lookup(batch_df))) as counts:
            table.upsert(
                _prune_rare_terms(counts),
                batch_id,
                replacing=counts.filter(F.col("stored") > 0),
            )

    titled_items = items.filter(F.isnotnull("title"))
    stream = titled_items.select(utc_day("crawled_at").alias("crawl_day"), "title")
    return start_foreach_batch(stream, upsert_batch, progress, pacing)


def frequent_words(
    summaries: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return all terms in at least `min_share` of a day's rows, and possibly some just below it."""
    upper_bound = F.col("sightings") + F.col("missed")
    term_counts = summaries.filter(F.col("term") != _TOTAL_SENTINEL_TERM)
    return (
        join_null_safe(
            term_counts,
            _day_totals(summaries, F.col("sightings").alias("day_rows")),
            ["crawl_day"],
        )
        .filter(
            upper_bound * min_share.denominator
            >= F.col("day_rows") * min_share.numerator
        )
        .drop("missed")
    )


def _merge_batch_counts(batch_df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add a batch's exact term counts to the summaries. `stored` holds the previous count."""
    stored_count = F.when(F.isnotnull("missed"), F.col("sightings")).otherwise(0)
    return (
        batch_df.groupBy("crawl_day", "title")
        .agg(F.count("*").alias("sightings"))
        .withColumn(
            "term", F.explode(F.array_append(terms("title"), _TOTAL_SENTINEL_TERM))
        )
        .unionByName(summaries, allowMissingColumns=True)
        .groupBy("crawl_day", "term")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum(stored_count).alias("stored"),
            F.max("missed").alias("missed"),
        )
    )


def _prune_rare_terms(counts: DataFrame) -> DataFrame:
    """Drop terms whose maximum possible count does not exceed the error bound.

    The error bound, `slack`, is the highest count a pruned term could have had. A term that is new
    to the summary may have been pruned before, so its `missed` starts at the previous error bound.
    """
    error_bounds = _day_totals(
        counts,
        floor_div(F.col("stored"), RESOLUTION).alias("earlier_slack"),
        floor_div(F.col("sightings"), RESOLUTION).alias("slack"),
    )
    return (
        join_null_safe(counts, error_bounds, ["crawl_day"])
        .withColumn("missed", F.coalesce("missed", "earlier_slack"))
        .filter("sightings + missed > slack")
    )


def _day_totals(counts: DataFrame, *columns: Column) -> DataFrame:
    return counts.filter(F.col("term") == _TOTAL_SENTINEL_TERM).select(
        "crawl_day", *columns
    )
