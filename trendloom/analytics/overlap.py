"""Find sources with similar topic sets, using a set-similarity join with prefix filtering.

A title that appears in every source would turn a self-join into a cross join. To avoid that, each
source moves its most frequent titles into a suffix too small to reach the threshold on its own.
Two similar sources must then share a title in both prefixes. Candidate pairs are generated from
the prefixes alone and then verified against the suffixes. The result is exact.

At threshold t, the larger source of a pair must share a fraction t of its titles, and the smaller
2t / (1 + t). A source's suffix is therefore nearly twice as long when it is the smaller of the
pair (Xiao et al. 2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.readings import filter_ranked_items
from trendloom.plans.partitioning import join_null_safe, tiled_join
from trendloom.plans.workspace import materialize

_UNLIMITED = 2**63 - 1

# The `spread` sort key orders titles by source count, breaking ties with this many hash buckets.
_TIE_BREAK_BUCKETS = 256


def find_similar_sources(
    items: DataFrame, threshold: Fraction = Fraction(1, 10), wide_reach: int = 16
) -> DataFrame:
    """Return all source pairs whose title sets have a Jaccard similarity of at least `threshold`.

    Only titles in more than `wide_reach` sources can go in a suffix. This affects performance only.
    """

    def meets_threshold(shared_count: Column) -> Column:
        return (
            shared_count * threshold.denominator
            >= (F.col("sizes") - shared_count) * threshold.numerator
        )

    source_titles = filter_ranked_items(items).select("source", "title").distinct()
    title_frequencies = source_titles.groupBy("title").agg(F.count("*").alias("reach"))
    sort_key = F.col("reach") * _TIE_BREAK_BUCKETS + F.pmod(
        F.hash("title"), _TIE_BREAK_BUCKETS
    )
    source_titles = materialize(
        join_null_safe(source_titles, title_frequencies, ["title"]).withColumn(
            "spread", sort_key
        )
    )
    limits = _compute_prefix_limits(source_titles, threshold, wide_reach)
    shared_titles = materialize(
        join_null_safe(source_titles.filter(F.col("reach") > 1), limits, ["source"])
    )

    shared_count = F.col("shared")
    union_count = F.col("sizes") - F.col("shared")
    candidates = _count_prefix_overlap(shared_titles, threshold).filter(
        meets_threshold(shared_count + F.col("aside"))
    )
    return (
        candidates.unionByName(_find_suffix_matches(candidates, shared_titles))
        .groupBy("source", "other", "sizes")
        .agg(F.sum(shared_count).alias("shared"))
        .filter(meets_threshold(shared_count))
        .select(
            F.least("source", "other").alias("source_a"),
            F.greatest("source", "other").alias("source_b"),
            shared_count,
            union_count.alias("combined"),
            (shared_count / union_count).alias("similarity"),
        )
    )


def _compute_prefix_limits(
    source_titles: DataFrame, threshold: Fraction, wide_reach: int
) -> DataFrame:
    """Compute each source's title count and prefix limits as the `smaller` and `larger` of a pair.

    Each struct holds the prefix's upper `limit` on `spread` and the suffix length, `aside`.
    """
    source_window = Window.partitionBy("source")
    frequency_window = source_window.orderBy(F.desc("spread"))

    def build_prefix_limit(min_overlap: Fraction) -> Column:
        below_min_overlap = (
            F.col("this_wide") * min_overlap.denominator
            < F.col("titles") * min_overlap.numerator
        )
        in_suffix = below_min_overlap & (F.col("spread") > 0)
        return F.struct(
            F.min(F.when(in_suffix, F.col("spread") - 1).otherwise(_UNLIMITED)).alias(
                "limit"
            ),
            F.sum(F.when(in_suffix, F.col("count")).otherwise(0)).alias("aside"),
        )

    sort_key = F.when(F.col("reach") > wide_reach, F.col("spread")).otherwise(0)
    return (
        source_titles.groupBy("source", sort_key.alias("spread"))
        .count()
        .withColumn("titles", F.sum("count").over(source_window))
        .withColumn("this_wide", F.sum("count").over(frequency_window))
        .groupBy("source", "titles")
        .agg(
            build_prefix_limit(2 * threshold / (1 + threshold)).alias("smaller"),
            build_prefix_limit(threshold).alias("larger"),
        )
    )


def _count_prefix_overlap(shared_titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return source pairs with the number of titles common to both prefixes in `shared`.

    `source` is the side with the lower `limit`, so all remaining shared titles are in its suffix.
    """
    prefixes = shared_titles.filter("spread <= larger.limit").drop("reach")
    sides = F.array(
        F.struct("a.smaller.*", "a.source"), F.struct("b.larger.*", "b.source")
    )
    sorted_sides = F.sort_array(sides)
    return (
        tiled_join(
            prefixes, ["title"], "source", left=F.expr("spread <= smaller.limit")
        )
        .filter("(a.titles, a.source) < (b.titles, b.source)")
        .filter(
            F.col("a.titles") * threshold.denominator
            >= F.col("b.titles") * threshold.numerator
        )
        .select(
            sorted_sides[0].alias("first"),
            sorted_sides[1]["source"].alias("other"),
            "a",
            "b",
        )
        .selectExpr("first.*", "other", "a.titles + b.titles AS sizes")
        .groupBy("source", "other", "limit", "aside", "sizes")
        .agg(F.count("*").alias("shared"))
    )


def _find_suffix_matches(candidates: DataFrame, shared_titles: DataFrame) -> DataFrame:
    """Return one row for each suffix title of a candidate's `source` that also appears in `other`."""
    suffixes = shared_titles.filter("spread > smaller.limit").select(
        "source", "title", "spread"
    )
    return (
        join_null_safe(candidates, suffixes, ["source"])
        .filter("spread > limit")
        .join(
            shared_titles.selectExpr("source AS other", "title"),
            ["other", "title"],
            "left_semi",
        )
        .withColumn("shared", F.lit(1))
        .drop("title", "spread")
    )
