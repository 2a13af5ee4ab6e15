"""Unsupervised Chinese word segmentation, to stop keywords from matching inside other words.

For example, `差` (bad) is a suffix of `时差` (time difference). No dictionary is needed: an n-gram
is a word if it has many distinct neighbours (accessor variety, Feng et al. 2004) and is far more
frequent than expected if its parts were independent. Titles are then segmented into their most
probable word sequence.

The vocabulary is kept as a table and joined to the titles, so there is no limit on its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions import sentiment
from trendloom.functions.text import HAN, extract_matches
from trendloom.operators.readings import distinct_titles
from trendloom.plans.partitioning import join_null_safe, repartition_if_small
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import save_table

MAX_WORD_LENGTH = 4

_KEYWORDS = sentiment.POSITIVE_CHINESE + sentiment.NEGATIVE_CHINESE

# An out-of-vocabulary character is treated as a single-character word with low log probability.
_UNSEEN_WEIGHT = -50.0


def learn_words(
    titles: DataFrame,
    min_variety: int = 4,
    min_cohesion: float = 4.0,
    max_word_length: int = MAX_WORD_LENGTH,
) -> DataFrame:
    """Learn a Chinese vocabulary from the titles, as `word` and `weight` (log probability).

    A word must have at least `min_variety` distinct neighbours on each side. For every two-way
    split, it must be at least `min_cohesion` times as frequent as expected by chance. Single
    characters and sentiment keywords always count as words.
    """
    word, count = F.col("word"), F.col("count")
    is_known_word = (F.length(word) == 1) | word.isin(*_KEYWORDS)
    ngrams = materialize(
        _extract_candidate_words(titles, max_word_length)
        .groupBy(word)
        .agg(
            F.count("*").alias("count"),
            F.least(F.count_distinct("left"), F.count_distinct("right")).alias(
                "variety"
            ),
        )
        .filter(is_known_word | (count >= min_variety))
    )
    (total_chars,) = (
        ngrams.filter(F.length(word) == 1).select(F.zeroifnull(F.sum(count))).first()
    )

    split_pos = F.col("cut")
    splits = (
        ngrams.filter(~is_known_word & (F.col("variety") >= min_variety))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(word) - 1)))
        .withColumns(
            {"head": F.left(word, split_pos), "tail": F.substr(word, split_pos + 1)}
        )
    )
    for part in ("head", "tail"):
        part_counts = ngrams.select(word.alias(part), count.alias(f"{part}_count"))
        splits = join_null_safe(splits, part_counts, [part])
    expected_count = F.col("head_count") / total_chars * F.col("tail_count")
    candidates = splits.groupBy(word, count).agg(
        F.max(expected_count).alias("by_chance")
    )

    weight = F.log(count / total_chars).alias("weight")
    learned_words = candidates.filter(
        count >= min_cohesion * F.col("by_chance")
    ).select(word, weight)
    return learned_words.union(ngrams.filter(is_known_word).select(word, weight))


def segment(
    titles: DataFrame, vocab: DataFrame, max_word_length: int = MAX_WORD_LENGTH
) -> DataFrame:
    """Segment each distinct title's Chinese text into `words`, omitting titles that have none."""
    size = F.length("word")
    candidate = F.struct("end", size.alias("size"), "word", "weight")
    return (
        join_null_safe(
            _extract_candidate_words(titles, max_word_length), vocab, ["word"], "left"
        )
        .withColumn("weight", F.coalesce("weight", F.when(size == 1, _UNSEEN_WEIGHT)))
        .filter(F.isnotnull("weight"))
        .groupBy("title_key")
        .agg(
            F.max("title").alias("title"),
            F.sort_array(F.collect_list(candidate)).alias("options"),
        )
        .select(
            "title", _viterbi_decode(F.col("options"), max_word_length).alias("words")
        )
    )


def rescore_segmented(
    items: DataFrame, output: str, max_word_length: int = MAX_WORD_LENGTH
) -> DataFrame:
    """Learn a Chinese vocabulary, segment the titles, and rescore them using whole-word matches.

    Writes the `words` and `titles` tables under `output`, and returns `titles`. It holds each
    distinct title with its `words`, `keyword_score` and `segmented_score`, which counts a Chinese
    keyword only when it matches a whole word.
    """
    titles = repartition_if_small(materialize(distinct_titles(items)), "title")
    vocab = save_table(
        learn_words(titles, max_word_length=max_word_length), f"{output}/words"
    )

    def count_word_matches(keywords: tuple[str, ...]) -> Column:
        return F.size(F.array_intersect("words", F.lit(list(keywords))))

    hits = sentiment.keyword_hits("title")
    pos_hits = hits["pos_tokens"] + count_word_matches(sentiment.POSITIVE_CHINESE)
    neg_hits = hits["neg_tokens"] + count_word_matches(sentiment.NEGATIVE_CHINESE)
    rescored = (
        titles.join(segment(titles, vocab, max_word_length), "title", "left")
        .withColumn("words", F.coalesce("words", F.array()))
        .withColumn("keyword_score", sentiment.keyword_score("title"))
        .withColumn("segmented_score", sentiment.balance_to_score(pos_hits - neg_hits))
        .withColumn(
            "segmented_label", sentiment.score_to_label(F.col("segmented_score"))
        )
        .withColumn("changed", F.col("segmented_score") != F.col("keyword_score"))
    )
    return save_table(rescored, f"{output}/titles")


def _extract_candidate_words(titles: DataFrame, max_word_length: int) -> DataFrame:
    """Return every candidate `word` in a title with its `end` and `left` and `right` neighbours.

    A long title yields thousands of rows, so they are keyed by its hash and only the first row
    includes the title text.
    """
    text = F.concat(
        F.lit(" "), F.array_join(extract_matches("title", HAN + "+"), " "), F.lit(" ")
    )
    start, size = F.col("start"), F.col("size")
    # Each window holds the longest candidate at a position plus one context character on each side.
    windows = F.regexp_extract_all(text, F.lit(f"(?=(.{HAN}{{1,{max_word_length}}}.))"))
    return (
        titles.withColumn("title_key", F.unhex(F.sha2("title", 224)))
        .select("*", F.posexplode(windows).alias("start", "window"))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("window") - 2)))
        .select(
            "title_key",
            F.when(start + size == 1, F.col("title")).alias("title"),
            (start + size).alias("end"),
            F.substring("window", 2, size).alias("word"),
            F.substring("window", 1, 1).alias("left"),
            F.substring("window", size + 2, 1).alias("right"),
        )
    )


def _viterbi_decode(candidates: Column, max_word_length: int) -> Column:
    """Return the Viterbi path through candidate words sorted by end position and size.

    `paths` holds the best path to each of the last few positions, most recent first. The
    single-character candidate initializes each position; longer words may then improve its path.
    """

    def update_paths(paths: Column, candidate: Column) -> Column:
        is_new_position = candidate["size"] == 1
        prefix = F.get(paths, F.when(is_new_position, 0).otherwise(candidate["size"]))
        path = F.struct(
            (prefix["weight"] + candidate["weight"]).alias("weight"),
            F.concat_ws(" ", prefix["text"], candidate["word"]).alias("text"),
        )
        best_path = F.when(is_new_position, path).otherwise(F.greatest(path, paths[0]))
        return F.array_prepend(
            F.slice(paths, F.when(is_new_position, 1).otherwise(2), max_word_length),
            best_path,
        )

    initial_paths = F.expr(
        "CAST(array(struct(0, NULL)) AS array<struct<weight: double, text: string>>)"
    )
    return F.aggregate(
        candidates,
        initial_paths,
        update_paths,
        lambda paths: F.split(paths[0]["text"], " "),
    )
