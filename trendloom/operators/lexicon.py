"""Score titles against a lexicon of built-in keywords and user-defined terms.

The lexicon is joined as a table, so it can be arbitrarily large. Titles are deduplicated before
matching, so each is matched only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.sentiment import POLARITIES, score_to_label, balance_to_score
from trendloom.functions.text import (
    has_ideograph,
    extract_matches,
    extract_overlapping_matches,
    tokenize,
)
from trendloom.plans.partitioning import join_null_safe

_IDEOGRAPH = r"\p{IsIdeographic}"


def builtin_entries(spark: SparkSession) -> DataFrame:
    """Return the built-in keywords as rows of `term` and `polarity`."""
    polarity_map = F.map_from_arrays(
        F.lit(list(POLARITIES)), F.lit(list(POLARITIES.values()))
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(polarity_map).alias("term", "polarity")
    )


def lexicon_entries(user_terms: DataFrame) -> DataFrame:
    """Union valid user terms with the built-in ones, deduplicated by `term` and `polarity`.

    `added_at` is when the entry first took effect; null means it has always applied.
    """
    valid_terms = user_terms.filter(
        (F.col("term") != "") & F.col("polarity").isin(1, -1)
    )
    effective_from = F.when(F.every(F.isnotnull("added_at")), F.min("added_at"))
    return (
        valid_terms.unionByName(
            builtin_entries(user_terms.sparkSession), allowMissingColumns=True
        )
        .groupBy("term", "polarity")
        .agg(effective_from.alias("added_at"))
    )


def score_with_lexicon(
    df: DataFrame, user_terms: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Set `pos_hits`, `neg_hits`, `sentiment_score` and `sentiment_label` from each row's title.

    Entries with an ideograph match as substrings and count once per title. Other entries count
    once per matching token. If `as_of` names a timestamp column, entries added later are ignored.
    """

    def count_hits(polarity: int) -> Column:
        def add_hit(acc: Column, hit: Column) -> Column:
            should_count = hit["polarity"] == polarity
            if as_of:
                should_count &= hit["added_at"].isNull() | (
                    hit["added_at"] <= F.col(as_of)
                )
            return acc + F.when(should_count, hit["times"]).otherwise(0)

        return F.coalesce(F.aggregate("hits", F.lit(0), add_hit), F.lit(0))

    hits = _hits_by_title(df.select("title").distinct(), lexicon_entries(user_terms))
    return (
        join_null_safe(df, hits, ["title"], "left")
        .withColumns({"pos_hits": count_hits(1), "neg_hits": count_hits(-1)})
        .withColumn(
            "sentiment_score", balance_to_score(F.col("pos_hits") - F.col("neg_hits"))
        )
        .withColumn("sentiment_label", score_to_label(F.col("sentiment_score")))
        .drop("hits")
    )


def _hits_by_title(titles: DataFrame, entries: DataFrame) -> DataFrame:
    """Collect the lexicon hits for each title, using an equi-join to avoid a cross join.

    An ideographic entry's join key is its first one or two adjacent ideographs. A title's join
    keys are its tokens and its ideograph unigrams and bigrams.
    """
    join_key = F.coalesce(F.regexp_substr("term", F.lit(_IDEOGRAPH + "{1,2}")), "term")
    keyed_entries = entries.withColumns(
        {"probe": join_key, "is_token": ~has_ideograph("term")}
    )
    ideograph_ngrams = F.array_union(
        extract_matches("title", _IDEOGRAPH),
        extract_overlapping_matches("title", _IDEOGRAPH + "{2}"),
    )
    return (
        titles.withColumn(
            "probe", F.explode(F.concat(tokenize("title"), ideograph_ngrams))
        )
        .join(keyed_entries, "probe")
        .filter(F.col("is_token") | F.contains("title", "term"))
        .groupBy("title", "polarity", "added_at")
        .agg(F.count("*").cast("int").alias("times"))
        .groupBy("title")
        .agg(F.collect_list(F.struct("polarity", "added_at", "times")).alias("hits"))
    )
