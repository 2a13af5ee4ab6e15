"""Human-annotated sentiment labels for titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.sentiment import LABELS


def filter_valid_judgements(labels: DataFrame) -> DataFrame:
    """Keep judgements with a non-null title and an exact match for one of the three labels."""
    return labels.filter(F.isnotnull("title") & F.col("human_label").isin(*LABELS))
