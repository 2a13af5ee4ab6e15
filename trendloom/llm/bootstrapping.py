"""Learn context patterns from known identifiers, and new identifiers from those patterns.

This is mutual bootstrapping as in Agichtein and Gravano's Snowball (2000). A pattern is the one or
two words before a mention. Patterns and mentioned values form a bipartite graph, over which
confidence is propagated with joins and aggregations. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import bind
from trendloom.llm.frames import stored
from trendloom.plans.partitioning import join_null_safe

_WORD = r"[\p{L}\p{N}]+"

# A word's continuation is the next word, plus the one after it unless the phrase ends between them.
_CONTINUATION = rf"{_WORD}+(?=[^\p{{L}}\p{{N}}]*+((?:{_WORD}+(?: ++{_WORD}+)?)?))"

# One in this many texts is sampled first, to prune patterns before counting over the full corpus.
_PREVIEW_PARTS = 16


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and identifiers.

    A pattern's confidence is the proportion of personal data among everything that follows it in
    the corpus. Each distinct value counts once, adding its confidence as positive evidence and
    `doubt * (1 - confidence)` as negative evidence. Each distinct continuation of up to two
    ordinary words counts once as negative evidence, so duplicate texts or passages have no effect.
    A pattern needs `min_support` accepted values and must reach `min_confidence`. A value's
    confidence is the probability that at least one of its accepted patterns is correct. Learning
    stops after `iterations` rounds, or when no new values are found.

    Up to `broadcast_patterns` patterns, of eight bytes each, are broadcast to count their
    occurrences. Above that threshold the counts are shuffled.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    doubt: float = 0.25
    broadcast_patterns: int = 2_000_000


def extract_left_contexts(text: Column) -> Column:
    """Return the hashed patterns at the end of a text: its last unigram and bigram."""

    def hash_trailing_words(words: Column) -> Column:
        last, previous = (F.try_element_at(words, F.lit(index)) for index in (-1, -2))
        return F.array_compact(_hash_patterns(previous, last))

    return bind(_words(text), hash_trailing_words)


def discover_identifiers(
    mentions: DataFrame,
    texts: DataFrame,
    seeds: DataFrame | None,
    config: BootstrapConfig,
) -> DataFrame:
    """Return every accepted `value` with its `confidence`, which is 1 for seeds.

    `mentions` has a row for each occurrence of a `value` in `texts`, with its `contexts` and
    whether it is a `seed`. `texts` has each `text` and the `gaps` before, between and after its
    mentions. `seeds` optionally provides additional seed values.
    """
    seed_values = mentions.filter("seed").select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value").dropna())
    accepted = stored(seed_values.distinct().withColumn("confidence", F.lit(1.0)))
    graph = _build_pattern_graph(mentions, texts, config)

    count = accepted.count()
    for _ in range(config.iterations):
        prob_all_wrong = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        candidates = (
            join_null_safe(graph, _score_patterns(graph, accepted, config), ["pattern"])
            .groupBy("value")
            .agg((1 - prob_all_wrong).alias("confidence"))
        )
        grouped = accepted.union(candidates).groupBy("value")
        accepted = stored(grouped.agg(F.max("confidence").alias("confidence")))
        count, previous_count = accepted.count(), count
        if count == previous_count:
            break
    return accepted


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _hash_patterns(previous: Column, last: Column) -> Column:
    return F.array(
        F.when(last.isNotNull(), F.xxhash64(last)),
        F.when(previous.isNotNull(), F.xxhash64(previous, last)),
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the distinct (`pattern`, `value`) edges, with each pattern's `misses`.

    Patterns with too few values or too many misses to ever be accepted are pruned. A sample cannot
    have more misses than the full corpus, so the sampling pass drops no pattern that could qualify.
    """
    edges = mentions.select(F.explode("contexts").alias("pattern"), "value").distinct()
    patterns = stored(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("values"))
        .filter(F.col("values") >= config.min_support)
    )
    max_confidence = F.col("values") / (F.col("values") + F.col("misses") + 1)
    for subset in (texts.filter(F.xxhash64("text") % _PREVIEW_PARTS == 0), texts):
        patterns = stored(
            patterns.select("pattern", "values")
            .join(_count_misses(subset, patterns, config), "pattern", "left")
            .fillna({"misses": 0})
            .filter(max_confidence >= config.min_confidence)
        )
    return stored(join_null_safe(edges, patterns.drop("values"), ["pattern"]))


def _count_misses(
    texts: DataFrame, patterns: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Count the distinct non-mention continuations per `pattern`. End of text counts as one."""
    gaps = texts.select(
        F.size("gaps").alias("count"), F.posexplode("gaps").alias("place", "gap")
    )
    words = gaps.select(
        (F.col("place") == F.col("count") - 1).alias("ends_text"),
        _words(F.col("gap")).alias("last"),
        F.regexp_extract_all(F.lower("gap"), F.lit(_CONTINUATION), 1).alias("sequel"),
    )
    word_contexts = F.arrays_zip(
        F.array_prepend("last", None).alias("previous"), "last", "sequel"
    )
    occurrences = (
        words.select("ends_text", F.inline(word_contexts))
        .filter("last IS NOT NULL AND (sequel != '' OR ends_text)")
        .select(
            F.explode(_hash_patterns(F.col("previous"), F.col("last"))).alias(
                "pattern"
            ),
            "sequel",
        )
    )
    if patterns.count() <= config.broadcast_patterns:
        candidate_patterns = F.broadcast(patterns.select("pattern"))
        occurrences = occurrences.join(candidate_patterns, "pattern", "left_semi")
    return occurrences.groupBy("pattern").agg(
        F.count_distinct(F.xxhash64("sequel")).alias("misses")
    )


def _score_patterns(
    graph: DataFrame, accepted: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the accepted patterns and their `confidence`, smoothed by one miss to stay below 1."""
    positive_evidence = F.coalesce(F.sum("confidence"), F.lit(0.0))
    negative_evidence = (
        config.doubt * (F.count("*") - positive_evidence) + F.max("misses") + 1
    )
    confidence = positive_evidence / (positive_evidence + negative_evidence)
    return (
        join_null_safe(graph, accepted, ["value"], "left")
        .groupBy("pattern")
        .agg(F.count("confidence").alias("support"), confidence.alias("share"))
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("share") >= config.min_confidence)
        .select("pattern", F.col("share").alias("confidence"))
    )
