"""Propagate keyword sentiment to neutral titles through shared terms (label propagation).

A positive title has positivity 1 and a negative one 0. A term's score (`worth`) is the mean
positivity of its titles. A neutral title moves from 0.5 toward the mean score of its terms, scaled
by `damping`. Only terms that appear in more than one title are used.

Centered on 0.5, a term's score is the contribution of its labeled titles (`seeded`) plus that of
other terms, propagated through its neutral titles. This is a linear system, and weighting each
term by its title count makes it symmetric and positive definite. The conjugate gradient method
solves it in a fraction of the passes that fixed-point iteration would take. Every vector is a
column of one term DataFrame; only a few aggregates are collected to the driver per iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.sentiment import keyword_score
from trendloom.functions.text import terms
from trendloom.operators.readings import distinct_titles
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import cached, materialize

_MAX_ITERATIONS = 500


def propagate_polarity(
    items: DataFrame, damping: float = 0.8, tolerance: float = 1e-8
) -> DataFrame:
    """Return each title with its `keyword_score` and `positivity`, accurate to within `tolerance`."""
    score = F.col("keyword_score")
    # Generated ids are non-deterministic, so materialize them before use.
    titles = materialize(
        distinct_titles(items)
        .withColumns({"keyword_score": keyword_score("title"), "terms": terms("title")})
        .withColumn("title_id", F.monotonically_increasing_id())
    )
    title_terms = titles.select("title_id", score, F.explode("terms").alias("term"))
    active_terms = materialize(
        title_terms.groupBy("term")
        .agg(
            F.count("*").alias("titles"),
            F.avg(score / 2).alias("seeded"),
            F.some(score == 0).alias("in_neutral_title"),
        )
        .filter("titles > 1 AND in_neutral_title")
        .withColumn("term_id", F.monotonically_increasing_id())
    )
    edges = materialize(
        join_null_safe(title_terms.filter(score == 0), active_terms, ["term"]).select(
            "title_id", "term_id"
        )
    )

    # Partition edges by title to avoid reshuffling them, as long as the terms can be broadcast.
    with cached(
        edges.repartition("title_id").sortWithinPartitions("title_id")
    ) as edges_by_title:
        term_scores = _solve_conjugate_gradient(
            active_terms, edges_by_title, damping, tolerance * (1 - damping)
        )

    mean_term_score = F.avg("worth").alias("leaning")
    title_scores = (
        join_null_safe(edges, term_scores, ["term_id"])
        .groupBy("title_id")
        .agg(mean_term_score)
    )
    positivity = (0.5 + score / 2 + damping * F.zeroifnull("leaning")).alias(
        "positivity"
    )
    return titles.join(title_scores, "title_id", "left").select(
        "title", score, positivity
    )


def _solve_conjugate_gradient(
    active_terms: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for each term's `worth` by conjugate gradient, scanning the edges once per iteration."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    state = active_terms.selectExpr(
        "term_id", "titles", "0D AS worth", "seeded AS residual", "seeded AS direction"
    )
    for _ in range(_MAX_ITERATIONS):
        state = materialize(_apply_linear_operator(state, edges, damping))
        max_residual, norm_sq, curvature, cross_term, matvec_norm_sq = state.selectExpr(
            "zeroifnull(max(abs(residual)))",
            "sum(titles * residual * residual)",
            "sum(titles * direction * image)",
            "sum(titles * residual * image)",
            "sum(titles * image * image)",
        ).first()
        if max_residual <= tolerance:
            return state.select("term_id", "worth")

        step = norm_sq / curvature
        # Derive the next residual's squared norm from these sums to avoid a second scan of the state.
        next_norm_sq = max(
            norm_sq - 2 * step * cross_term + step**2 * matvec_norm_sq, 0.0
        )
        state = state.withColumns(
            {
                "worth": F.col("worth") + step * direction,
                "residual": residual - step * matvec,
            }
        ).withColumn("direction", residual + next_norm_sq / norm_sq * direction)
    raise RuntimeError(f"positivity did not settle within {_MAX_ITERATIONS} passes")


def _apply_linear_operator(
    state: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the matrix-vector product: `direction` minus its propagation through neutral titles."""
    mean_direction = (
        F.avg("direction").over(Window.partitionBy("title_id")).alias("leaning")
    )
    messages = join_null_safe(edges, state.select("term_id", "direction"), ["term_id"])
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("titles", "worth", "residual", "direction")
    ]
    matvec = F.max("direction") - damping * F.sum("leaning") / F.max("titles")
    return (
        state.unionByName(
            messages.select("term_id", mean_direction), allowMissingColumns=True
        )
        .groupBy("term_id")
        .agg(*passthrough_aggs, matvec.alias("image"))
    )
