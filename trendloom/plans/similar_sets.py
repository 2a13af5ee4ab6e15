"""An exact Jaccard similarity self-join that avoids an all-pairs comparison.

Terms are sorted globally by ascending frequency. Two similar sets must then share a prefix term
(prefix filtering: Chaudhuri et al. 2006; positional filtering: Xiao et al. 2008). Short sets must
share two (Wang et al. 2012), and term pairs remain selective on large data with a small vocabulary.
Sets that share such a signature become candidate pairs and are verified by a full comparison.

Both public functions take distinct sets as rows of `set_id` and `terms`, and return rows of `id_a`,
`id_b`, `shared` (intersection size) and `combined` (union size).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.plans.partitioning import join_null_safe, tiled_join
from trendloom.plans.workspace import materialize

# The number of pair signatures is quadratic in set size, so larger sets use single-term signatures.
_MAX_SHORT_SET_SIZE = 40

# A signature shared by more than this many sets is treated as a hot key.
_CROWD = 64


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`."""
    return _verify_candidates(
        _candidates(_build_signatures(sets, threshold), threshold), sets, threshold
    )


def connecting_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough similar pairs to give the same connected components as `similar_pairs`.

    In a large cluster of near-duplicates, all pairs are similar and nearly all are redundant. Sets
    that share a hot signature are first compared with one representative, the hub. Two sets that
    both match the hub are already connected and need not be compared.
    """
    signatures = _build_signatures(sets, threshold)
    hubs = (
        signatures.groupBy("signature")
        .agg(
            F.min_by("set_id", F.xxhash64("set_id")).alias("hub"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > _CROWD)
        .drop("members")
    )
    if hubs.isEmpty():
        return _verify_candidates(_candidates(signatures, threshold), sets, threshold)

    with_hubs = join_null_safe(signatures, materialize(hubs), ["signature"], "left")
    hub_candidates = with_hubs.filter(F.isnotnull("hub")).selectExpr(
        "set_id AS id_a", "hub AS id_b"
    )
    hub_pairs = materialize(
        _verify_candidates(hub_candidates.distinct(), sets, threshold)
    )
    matched = hub_pairs.selectExpr("id_a AS set_id", "id_b AS hub", "true AS settled")
    flagged_signatures = join_null_safe(
        with_hubs.drop("settled"), matched, ["set_id", "hub"], "left"
    ).fillna(False)
    return hub_pairs.union(
        _verify_candidates(
            _candidates(materialize(flagged_signatures), threshold), sets, threshold
        )
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _rank_terms_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and hashed terms `ranked` by frequency, minus those unique to it."""
    postings = sets.selectExpr(
        "set_id", "size(terms) AS size", "explode(terms) AS term"
    )
    postings = postings.withColumn("term", F.xxhash64("term"))
    shared_terms = postings.groupBy("term").count().filter(F.col("count") > 1)
    return (
        join_null_safe(postings, shared_terms, ["term"])
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "term")))["term"].alias(
                "ranked"
            )
        )
    )


def _build_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's prefix signatures.

    `possible` is the upper bound on the overlap if that signature is the first one shared. Terms
    and signatures are hashed; a collision can only add a candidate.
    """
    size = F.col("size")
    suffix_length = F.size("ranked") - F.col("position")
    may_match_long = _meets_threshold(size, F.lit(_MAX_SHORT_SET_SIZE + 1), threshold)
    one_term_suffices = _meets_threshold(F.lit(1), size, threshold)
    # A term forms a signature with each earlier term. A null partner gives a single-term signature.
    partners = F.concat(
        F.slice(
            "ranked",
            1,
            F.when(size <= _MAX_SHORT_SET_SIZE, F.col("position")).otherwise(0),
        ),
        F.array_repeat(F.lit(None), (may_match_long | one_term_suffices).cast("int")),
    )
    return materialize(
        _rank_terms_by_frequency(sets)
        .select("*", F.posexplode("ranked").alias("position", "term"))
        .filter(_meets_threshold(suffix_length + 1, size, threshold))
        .withColumn("from_here", suffix_length)
        .select(
            "set_id", size, "term", "from_here", F.explode(partners).alias("partner")
        )
        .withColumn("possible", F.col("from_here") + F.isnotnull("partner").cast("int"))
        .filter(_meets_threshold(F.col("possible"), size, threshold))
        .select(
            "set_id", size, "possible", F.xxhash64("term", "partner").alias("signature")
        )
        .withColumn("settled", F.lit(False))
    )


def _candidates(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair sets that share a signature and pass the positional filter, unless both are `settled`."""
    max_overlap = F.least("a.possible", "b.possible")
    return (
        tiled_join(signatures, ["signature"], "set_id", left=~F.col("settled"))
        .filter("b.settled OR a.set_id < b.set_id")
        .filter(
            _meets_threshold(
                max_overlap, F.col("a.size") + F.col("b.size") - max_overlap, threshold
            )
        )
        .selectExpr("a.set_id AS id_a", "b.set_id AS id_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets `threshold`."""
    for side in "ab":
        terms = sets.selectExpr(f"set_id AS id_{side}", f"terms AS terms_{side}")
        candidates = join_null_safe(candidates, terms, [f"id_{side}"])
    return (
        candidates.withColumn("shared", F.size(F.array_intersect("terms_a", "terms_b")))
        .withColumn("combined", F.size("terms_a") + F.size("terms_b") - F.col("shared"))
        .filter(_meets_threshold(F.col("shared"), F.col("combined"), threshold))
        .select("id_a", "id_b", "shared", "combined")
    )
