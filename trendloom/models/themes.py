"""Discover broad themes in unlabelled titles and track them by day.

The model is latent Dirichlet allocation over the titles' terms. Titles are deduplicated so that a
topic appearing on every list does not form its own theme. Sentiment keywords are removed so that
themes reflect subject rather than sentiment. Terms are hashed, so the vocabulary is never
truncated, and every training iteration reads all titles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.heat import exact_sum
from trendloom.functions.sentiment import keyword_score, without_keywords
from trendloom.functions.text import terms
from trendloom.functions.times import utc_day
from trendloom.models.dirichlet import fit_weights, with_dominant_theme
from trendloom.models.training import fit_term_vectorizer
from trendloom.operators.readings import readings
from trendloom.plans.ordered import top_n_per_group
from trendloom.plans.partitioning import join_null_safe, core_count
from trendloom.plans.workspace import cached, materialize
from trendloom.sinks.keyed_table import save_table

# The model has one weight per theme and bucket and is broadcast to every executor.
HASH_BUCKETS = 2**18
ITERATIONS = 12

# Sentinel theme for titles with no terms.
NO_THEME = -1

_TERMS_PER_THEME_NAME = 6

# Training can reach a local optimum that merges two subjects, so keep the best of several starts.
_RANDOM_STARTS = 2


def assign_themes(
    titles: DataFrame,
    themes: int = 12,
    seed: int = 1,
    model_path: str | None = None,
    hash_buckets: int = HASH_BUCKETS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Assign each distinct `title` its most probable `theme`, described by `theme_terms`.

    If `model_path` is set, writes each active `HashingTF` `bucket` there with its theme `weights`.
    """
    titles = materialize(
        titles.select("title", terms(without_keywords("title")).alias("terms"))
    )
    if titles.filter(F.size("terms") > 0).isEmpty():
        return titles.selectExpr("title", f"{NO_THEME} AS theme", "'' AS theme_terms")

    spark = titles.sparkSession
    vectorizer = fit_term_vectorizer(titles, "terms", hash_buckets, F.lit(1))
    buckets = vectorizer.stages[-1].getIndices()
    term_indices = F.unwrap_udt("features")["indices"]
    hashed = vectorizer.transform(titles.repartition(core_count(spark), "title"))
    # Each task emits statistics for every term it sees, so use only one partition per core.
    with cached(
        hashed.select("title", "terms", term_indices.alias("dimensions"))
    ) as hashed:
        seeds = range(seed, seed + _RANDOM_STARTS)
        weights = fit_weights(hashed, len(buckets), themes, iterations, seeds)
        assignments = materialize(
            with_dominant_theme(hashed, weights)
            .drop("dimensions")
            .fillna({"theme": NO_THEME})
        )
    if model_path:
        model = pa.table(
            {"bucket": pa.array(buckets, pa.int32()), "weights": list(weights)}
        )
        save_table(spark.createDataFrame(model), model_path)

    with_names = join_null_safe(
        assignments.drop("terms"), _theme_names(assignments), ["theme"], "left"
    )
    return with_names.fillna({"theme_terms": ""})


def follow_themes(
    items: DataFrame,
    output: str,
    themes: int = 12,
    seed: int = 1,
    hash_buckets: int = HASH_BUCKETS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Discover themes in the titles and aggregate heat and sentiment by theme and day.

    A few outliers can dominate `heat_sum`, so `typical_heat` gives the geometric mean. `mood` is
    the mean keyword score of the readings. Writes the `model`, `titles` (theme assignments) and
    `days` tables under `output`, and returns `days`.
    """
    daily_title_stats = materialize(
        readings(items)
        .groupBy("title", utc_day("crawled_at").alias("crawl_day"))
        .agg(
            F.count("*").alias("readings"),
            exact_sum(F.col("heat")).alias("heat_sum"),
            F.count_if(F.col("heat") > 0).alias("heated"),
            F.sum(F.log("heat")).alias("log_heat_sum"),
        )
        .withColumn("score", keyword_score("title"))
    )
    titles = daily_title_stats.select("title").distinct()
    assignments = assign_themes(
        titles, themes, seed, f"{output}/model", hash_buckets, iterations
    )
    score = F.col("score")
    reading_count = F.col("readings")
    daily_theme_stats = (
        join_null_safe(
            daily_title_stats, save_table(assignments, f"{output}/titles"), ["title"]
        )
        .groupBy("theme", "theme_terms", "crawl_day")
        .agg(
            F.count("*").alias("titles"),
            F.sum(reading_count).alias("readings"),
            F.sum("heat_sum").alias("heat_sum"),
            F.exp(F.try_divide(F.sum("log_heat_sum"), F.sum("heated"))).alias(
                "typical_heat"
            ),
            F.sum(F.when(score > 0, reading_count).otherwise(0)).alias("positive"),
            F.sum(F.when(score < 0, reading_count).otherwise(0)).alias("negative"),
            (F.sum(score * reading_count) / F.sum(reading_count)).alias("mood"),
        )
    )
    return save_table(daily_theme_stats, f"{output}/days")


def _theme_names(assignments: DataFrame) -> DataFrame:
    """Return each theme's top terms, favouring those frequent in it and rare in other themes."""
    theme_terms = assignments.select("theme", F.explode("terms").alias("term"))
    theme_terms = theme_terms.groupBy("theme", "term").count()
    relevance = F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("term"))
    order_by = [F.desc("telling"), "term"]
    top_terms = top_n_per_group(
        theme_terms.withColumn("telling", relevance),
        ["theme"],
        order_by,
        _TERMS_PER_THEME_NAME,
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("theme").agg(
        F.array_join(sorted_terms, " ").alias("theme_terms")
    )
