"""Migrate a stored topic table to the current id and scoring rules.

`target` may be the table that `stored` was read from: it is replaced only after the job succeeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.enrich import with_id
from trendloom.operators.lexicon import score_with_lexicon
from trendloom.schemas import TOPIC_COLUMNS
from trendloom.sinks.keyed_table import save_table


def migrate_ids(stored: DataFrame, target: str) -> DataFrame:
    """Move rows from the older URL and UUID ids to title-and-rank ids.

    Of the rows that then share an id, the one that had it already wins, or else the one with the
    newest event time and then the smallest old id. `merged_rows` counts them.
    """
    # Bitwise NOT reverses the sort order of bigints and, unlike negation, cannot overflow.
    precedence = F.struct(
        F.col("old_id") != F.col("id"), F.bitwise_not("event_time"), "old_id"
    )
    values = F.struct(*(name for name in TOPIC_COLUMNS if name != "id"))
    migrated = (
        with_id(stored.withColumnRenamed("id", "old_id"))
        .groupBy("id")
        .agg(
            F.min_by(values, precedence).alias("winner"),
            F.count("*").alias("merged_rows"),
        )
        .select("id", "winner.*", "merged_rows")
    )
    return save_table(migrated, target)


def rescore(stored: DataFrame, user_terms: DataFrame, target: str) -> DataFrame:
    """Rescore every stored title using the user lexicon and the built-in keywords.

    Other columns are unchanged. `pos_hits` and `neg_hits` are the match counts for the new score,
    and `changed` flags rows whose score or label differs from the stored value.
    """
    sentiment = F.struct("sentiment_score", "sentiment_label")
    scored = score_with_lexicon(stored.withColumn("earlier", sentiment), user_terms)
    changed = (sentiment != F.col("earlier")).alias("changed")
    return save_table(
        scored.select(*TOPIC_COLUMNS, "pos_hits", "neg_hits", changed), target
    )
