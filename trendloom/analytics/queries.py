"""Query entry points that run each analysis on the items in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.analytics import (
    co_trending,
    heat,
    mood,
    overlap,
    overview,
    polarity,
    ranks,
    sketches,
    spread,
    stories,
)
from trendloom.plans import partitioning
from trendloom.plans.workspace import new_work_path
from trendloom.sinks.keyed_table import save_table
from trendloom.sources.tables import read_items


def daily_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten topics by peak heat for each day and sentiment label, across all sources."""
    return overview.get_daily_top_topics(read_items(spark, data_dir))


def topic_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic across sources: first and last seen, source count, best rank and peak."""
    return overview.summarize_lifecycles(read_items(spark, data_dir))


def opinion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate label counts and heat-weighted sentiment by day and source, with all subtotals."""
    return overview.build_sentiment_cube(read_items(spark, data_dir))


def mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment per source and flag significant shifts from the previous six hours."""
    return mood.detect_sentiment_shifts(read_items(spark, data_dir))


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top fifty terms by day-over-day growth in title count."""
    return overview.find_fastest_rising_terms(read_items(spark, data_dir))


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics that entered, left, rose or fell between consecutive crawls of a source."""
    return ranks.compute_rank_changes(read_items(spark, data_dir))


def topic_staying_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for how long topics stay listed, by sentiment label.

    A duration cut short by a gap in crawling is treated as right-censored.
    """
    return ranks.estimate_survival_curves(read_items(spark, data_dir))


def heat_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute heat chart series for each topic and source, forward-filling short gaps."""
    return heat.build_chart_series(read_items(spark, data_dir))


def heat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where a topic's heat is at least three times its trailing 30-minute mean."""
    return heat.detect_bursts(read_items(spark, data_dir))


def rank_heat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact heat percentiles for each source and rank."""
    return heat.compute_percentiles_by_rank(read_items(spark, data_dir))


def approx_distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct topic counts by day and source, with all totals.

    One sketch is stored per day and source, and every total is computed from those sketches alone.
    """
    title_sketches = sketches.build_title_sketches(read_items(spark, data_dir))
    return sketches.estimate_distinct_titles(
        save_table(title_sketches, new_work_path(spark, "sketches"))
    )


def approx_heat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heat quantiles per day and label, for chart scaling and alert thresholds."""
    items = partitioning.repartition_if_small(read_items(spark, data_dir), "seq")
    return sketches.estimate_heat_quantiles(items)


def cross_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source where each topic first appeared and its lag in reaching the other sources."""
    return spread.compute_topic_spread(read_items(spark, data_dir))


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by how often other sources, especially influential ones, pick up their topics."""
    return spread.compute_influence(read_items(spark, data_dir))


def source_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source pairs whose topic sets have a Jaccard similarity of at least 0.1."""
    return overlap.find_similar_sources(read_items(spark, data_dir))


def co_trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top five co-occurring topics, by Jaccard similarity of their crawls."""
    return co_trending.find_top_partners(read_items(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics split across ids by titles that differ only in case, spacing or character width."""
    return stories.find_spelling_variants(read_items(spark, data_dir))


def reworded_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate title pairs that share at least 60% of their terms."""
    return stories.find_similar_titles(read_items(spark, data_dir))


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate titles transitively into stories, with each one's reach and sentiment."""
    return stories.cluster_stories(read_items(spark, data_dir))


def polarity_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate keyword sentiment to neutral titles through shared terms."""
    return polarity.propagate_polarity(read_items(spark, data_dir))
