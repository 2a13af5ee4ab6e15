"""Near-duplicate title detection: spelling variants, similar titles and story clustering."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.sentiment import keyword_score
from trendloom.functions.text import plain_form, terms
from trendloom.operators.readings import distinct_titles, count_title_sightings
from trendloom.plans.components import connected_components
from trendloom.plans.partitioning import join_null_safe, tiled_join
from trendloom.plans.similar_sets import connecting_pairs, similar_pairs
from trendloom.plans.workspace import materialize

# Minimum Jaccard similarity of term sets for two titles to count as near-duplicates.
REWORDING_THRESHOLD = Fraction(3, 5)


def find_spelling_variants(items: DataFrame) -> DataFrame:
    """Return titles that share a normalized form, each with the most frequent spelling."""
    titles = materialize(
        count_title_sightings(items).withColumn("plain_form", plain_form("title"))
    )
    variant_groups = (
        titles.groupBy("plain_form")
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("title", F.struct(-F.col("sightings"), "title")).alias(
                "main_title"
            ),
        )
        .filter((F.col("spellings") > 1) & (F.col("plain_form") != ""))
    )
    variants = join_null_safe(titles, variant_groups, ["plain_form"])
    return variants.select(
        "title", "plain_form", "sightings", "spellings", "main_title"
    )


def find_similar_titles(
    items: DataFrame, threshold: Fraction = REWORDING_THRESHOLD
) -> DataFrame:
    """Return all title pairs whose terms have a Jaccard similarity of at least `threshold`.

    The similarity join runs over distinct term sets. Only the matching set pairs are then
    expanded into title pairs, one per output row.
    """
    titles, term_sets = _group_by_terms(
        distinct_titles(items), F.count("*").alias("titles")
    )
    self_pairs = term_sets.filter(F.col("titles") > 1).selectExpr(
        "set_id AS id_a",
        "set_id AS id_b",
        "size(terms) AS shared",
        "size(terms) AS combined",
    )
    set_pairs = similar_pairs(term_sets, threshold).unionByName(self_pairs)

    endpoints = set_pairs.withColumn(
        "set_id", F.explode(F.array_distinct(F.array("id_a", "id_b")))
    )
    members = materialize(join_null_safe(titles, endpoints, ["set_id"]))
    in_set_a = F.col("set_id") == F.col("id_a")
    in_set_b = F.col("set_id") == F.col("id_b")
    return (
        tiled_join(members, ["id_a", "id_b"], "title", in_set_a, in_set_b)
        .filter("id_a != id_b OR a.title < b.title")
        .select(
            F.least("a.title", "b.title").alias("title_a"),
            F.greatest("a.title", "b.title").alias("title_b"),
            "a.shared",
            "a.combined",
            (F.col("a.shared") / F.col("a.combined")).alias("similarity"),
        )
    )


def cluster_stories(
    items: DataFrame, threshold: Fraction = REWORDING_THRESHOLD
) -> DataFrame:
    """Assign each title to a story, a connected component of the title similarity graph.

    A story is named after its lexicographically smallest title. `story_mood` is its mean
    sentiment score, weighted by `sightings`.
    """
    titles, term_sets = _group_by_terms(
        count_title_sightings(items),
        F.min("title").alias("title"),
        F.count("*").alias("titles"),
        F.sum("sightings").alias("sightings"),
        F.sum(F.col("sightings") * keyword_score("title")).alias("score_sum"),
    )
    components = connected_components(
        connecting_pairs(term_sets, threshold), "id_a", "id_b"
    )
    clustered_sets = term_sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    clustered_sets = clustered_sets.withColumn("root", F.coalesce("root", "set_id"))
    story_stats = clustered_sets.groupBy("root").agg(
        F.min("title").alias("story"),
        F.sum("titles").alias("story_titles"),
        F.sum("sightings").alias("story_sightings"),
        (F.sum("score_sum") / F.sum("sightings")).alias("story_mood"),
    )
    members = join_null_safe(
        titles.select("title", "set_id"),
        clustered_sets.select("set_id", "root"),
        ["set_id"],
    )
    return join_null_safe(members, story_stats, ["root"]).drop("set_id", "root")


def _group_by_terms(titles: DataFrame, *aggs: Column) -> tuple[DataFrame, DataFrame]:
    """Return the titles with a `set_id`, and one aggregated row per distinct set of `terms`.

    Deduplicating term sets lets the similarity join process each only once, however many titles
    share it.
    """
    sorted_terms = F.sort_array(terms("title"))
    # Give each title without terms a unique placeholder so that it matches no other title.
    placeholder_terms = F.array(F.concat(F.lit("#"), "title"))
    titles = materialize(
        titles.withColumn("terms", sorted_terms).withColumn(
            "terms",
            F.when(F.size("terms") > 0, F.col("terms")).otherwise(placeholder_terms),
        )
    )
    # Generated ids are nondeterministic across evaluations, so materialize them before use.
    term_sets = materialize(
        titles.groupBy("terms")
        .agg(*aggs)
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return (
        join_null_safe(titles, term_sets.select("terms", "set_id"), ["terms"]).drop(
            "terms"
        ),
        term_sets,
    )
