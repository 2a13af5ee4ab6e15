"""Keyword-based sentiment scoring for titles.

English keywords count each time they occur as a whole word. Chinese has no spaces, so a Chinese
keyword counts once if it occurs as a substring. There is no negation handling, stemming or
segmentation: `not good` is positive. See the `models` package for more accurate scorers.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.functions.reuse import reusable

# Built-in sentiment keywords.
POSITIVE_ENGLISH = (
    "good",
    "great",
    "happy",
    "love",
    "like",
    "excellent",
    "positive",
    "awesome",
)
POSITIVE_CHINESE = ("支持", "赞", "好", "不错", "开心", "喜爱", "正面")
NEGATIVE_ENGLISH = (
    "bad",
    "sad",
    "hate",
    "dislike",
    "terrible",
    "poor",
    "negative",
    "angry",
)
NEGATIVE_CHINESE = ("差", "糟糕", "失望", "不满", "愤怒", "反对", "骂")

POLARITIES = {
    **dict.fromkeys(POSITIVE_ENGLISH + POSITIVE_CHINESE, 1),
    **dict.fromkeys(NEGATIVE_ENGLISH + NEGATIVE_CHINESE, -1),
}

# Labels for the scores -1, 0 and 1.
LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")

# `\b` would treat Chinese characters as letters and miss the keyword in `很good啊`. The
# first-letter lookahead is only an optimisation. Group 1 captures positive keywords only.
_ENGLISH_KEYWORD = r"(?=[{initials}])(?<!\w)(?:({positive})|{negative})(?!\w)".format(
    initials="".join(sorted({word[0] for word in POSITIVE_ENGLISH + NEGATIVE_ENGLISH})),
    positive="|".join(POSITIVE_ENGLISH),
    negative="|".join(NEGATIVE_ENGLISH),
)


def english_keywords(title: Column | str) -> Column:
    """Return every occurrence of an English keyword in the title."""
    return F.regexp_extract_all(F.lower(title), F.lit(_ENGLISH_KEYWORD), 0)


def chinese_keywords(title: Column | str) -> Column:
    """Return the distinct Chinese keywords in the title, in keyword list order."""
    words = POSITIVE_CHINESE + NEGATIVE_CHINESE
    return F.array_compact(
        F.array(*(F.when(F.contains(title, F.lit(w)), w) for w in words))
    )


def without_keywords(title: Column | str) -> Column:
    """Lowercase the title and replace every keyword with a space."""
    keyword_pattern = "|".join([_ENGLISH_KEYWORD, *POSITIVE_CHINESE, *NEGATIVE_CHINESE])
    return F.regexp_replace(F.lower(title), keyword_pattern, " ")


def keyword_hits(title: Column | str) -> dict[str, Column]:
    """Return the four match counts used for scoring, by column name. All are 0 for a null title."""
    text = F.coalesce(title, F.lit(""))
    english_matches = F.regexp_extract_all(F.lower(text), F.lit(_ENGLISH_KEYWORD), 1)
    positive_count = F.size(F.array_remove(english_matches, ""))
    return {
        "pos_tokens": positive_count,
        "neg_tokens": F.size(english_matches) - positive_count,
        "pos_substrings": _count_contained(text, POSITIVE_CHINESE),
        "neg_substrings": _count_contained(text, NEGATIVE_CHINESE),
    }


def has_keyword(title: Column | str) -> Column:
    """Return whether the title matches any keyword."""
    return F.greatest(*keyword_hits(title).values()) > 0


@reusable
def keyword_balance(title: Column | str) -> Column:
    """Return the positive match count minus the negative match count."""
    hits = keyword_hits(title)
    return (
        hits["pos_tokens"]
        + hits["pos_substrings"]
        - hits["neg_tokens"]
        - hits["neg_substrings"]
    )


def balance_to_score(net_hits: Column) -> Column:
    """Convert a net match count to a score of -1, 0 or 1."""
    return F.signum(net_hits).cast("int")


def score_to_label(score: Column) -> Column:
    """Map a score of -1, 0 or 1 to its label."""
    return F.get(F.array(*map(F.lit, LABELS)), score + 1)


def keyword_score(title: Column | str) -> Column:
    """Return the title's sentiment score: -1, 0 or 1."""
    return balance_to_score(keyword_balance(title))


def keyword_label(title: Column | str) -> Column:
    """Return the title's sentiment label: NEGATIVE, NEUTRAL or POSITIVE."""
    return score_to_label(keyword_score(title))


def _count_contained(text: Column, words: Iterable[str]) -> Column:
    return reduce(add, (F.contains(text, F.lit(word)).cast("int") for word in words))
