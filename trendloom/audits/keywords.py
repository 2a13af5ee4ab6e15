"""Audits of the built-in keyword lists: per-keyword impact and agreement with human labels."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions import sentiment
from trendloom.operators.judgements import filter_valid_judgements
from trendloom.operators.lexicon import builtin_entries
from trendloom.operators.readings import count_title_sightings


def compute_keyword_impact(items: DataFrame) -> DataFrame:
    """Count the titles and occurrences each keyword matches, and the labels that depend on it.

    A keyword is `decisive` for a title if removing it from the lexicon would change the label.
    """
    matched_keywords = F.concat(
        sentiment.english_keywords("title"), sentiment.chinese_keywords("title")
    )
    match_count = F.size("hits") - F.size(F.array_remove("hits", F.col("term")))
    balance = F.col("balance")
    balance_without_term = balance - F.col("polarity") * F.col("times")
    is_decisive = sentiment.balance_to_score(balance) != sentiment.balance_to_score(
        balance_without_term
    )
    match_stats = (
        count_title_sightings(items)
        .withColumns(
            {"hits": matched_keywords, "balance": sentiment.keyword_balance("title")}
        )
        .withColumn("term", F.explode(F.array_distinct("hits")))
        .groupBy("term", "balance", match_count.alias("times"))
        .agg(F.count("*").alias("titles"), F.sum("sightings").alias("sightings"))
    )
    return (
        builtin_entries(items.sparkSession)
        .join(match_stats, "term", "left")
        .groupBy(F.col("term").alias("entry"), "polarity")
        .agg(
            F.sum("titles").alias("titles"),
            F.sum("sightings").alias("sightings"),
            F.sum(F.when(is_decisive, F.col("titles"))).alias("decisive"),
        )
        .fillna(0)
    )


def build_confusion_matrix(labels: DataFrame) -> DataFrame:
    """Build the full 3x3 confusion matrix of human labels against keyword labels.

    On the diagonal, `share_of_human` is the recall and `share_of_keyword` is the precision.
    """
    label_cols = ["human_label", "keyword_label"]
    label_pairs = filter_valid_judgements(labels).select(
        "human_label",
        sentiment.keyword_label("title").alias("keyword_label"),
        F.lit(1).alias("weight"),
    )
    cells = [
        F.struct(*map(F.lit, (*cell, 0)))
        for cell in product(sentiment.LABELS, repeat=2)
    ]
    empty_cells = labels.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*cells))
    )
    share_cols = {
        f"share_of_{axis}": F.try_divide(
            "judgements", F.sum("judgements").over(Window.partitionBy(f"{axis}_label"))
        )
        for axis in ("human", "keyword")
    }
    matrix = (
        label_pairs.union(empty_cells)
        .groupBy(label_cols)
        .agg(F.sum("weight").alias("judgements"))
    )
    return matrix.withColumns(share_cols)
