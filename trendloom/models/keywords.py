"""Proposing new keywords from readers' judgements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.sentiment import has_keyword
from trendloom.functions.text import terms
from trendloom.operators.judgements import filter_valid_judgements


def propose_keywords(
    labels: DataFrame, min_rows: int = 3, min_ratio: int = 3
) -> DataFrame:
    """The terms that are `min_ratio` times likelier on one side, and that no keyword covers yet.

    `weight` is the logarithm of the ratio with add-one smoothing, positive for the positive side.
    """
    is_positive = F.col("human_label") == "POSITIVE"
    pos_rows = F.count_if(is_positive)
    neg_rows = F.count_if(~is_positive)
    polar = filter_valid_judgements(labels).filter(F.col("human_label") != "NEUTRAL")
    positives = polar.select(pos_rows).scalar()
    negatives = polar.select(neg_rows).scalar()

    # The ratio is kept as a fraction, so that the comparison with the limit is exact.
    above, below = F.col("above"), F.col("below")
    return (
        polar.withColumn("term", F.explode(terms("title")))
        .groupBy("term")
        .agg(pos_rows.alias("pos_rows"), neg_rows.alias("neg_rows"))
        # As one condition, the costly keyword test is not pushed below the aggregation.
        .filter(
            F.when(
                F.col("pos_rows") + F.col("neg_rows") >= min_rows, ~has_keyword("term")
            )
        )
        .withColumn(
            "above", (F.col("pos_rows") + 1).cast("decimal(18,0)") * (negatives + 2)
        )
        .withColumn(
            "below", (F.col("neg_rows") + 1).cast("decimal(18,0)") * (positives + 2)
        )
        .filter((above >= min_ratio * below) | (below >= min_ratio * above))
        .select(
            "term",
            F.when(above > below, 1).otherwise(-1).alias("polarity"),
            "pos_rows",
            "neg_rows",
            F.log(above.cast("double") / below.cast("double")).alias("weight"),
        )
    )
