"""Input tables in a data directory. Each is stored as `NAME.parquet`, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from trendloom import schemas
from trendloom.plans.partitioning import repartition_if_small

TABLE_SCHEMAS = {
    "feed_messages": schemas.MESSAGES_SCHEMA,
    "trend_items": schemas.ITEMS_SCHEMA,
    "stored_topics": schemas.TOPICS_SCHEMA,
    "title_labels": schemas.LABELS_SCHEMA,
    "lexicon_terms": schemas.LEXICON_SCHEMA,
}

# Queries over a data directory pin the fallback clock so that their results are reproducible.
PINNED_CLOCK_MS = 1_800_000_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded trending items."""
    return read_table(spark, data_dir, "trend_items")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message log, repartitioning if needed so that decoding uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "feed_messages"), "seq")
