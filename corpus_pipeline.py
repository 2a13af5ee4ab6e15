"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the `labels` and `benchmark` tables. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.decontamination import decontaminate
from trendloom.llm.frames import preserve_columns, stored
from trendloom.llm.mixing import mix_sources
from trendloom.llm.queries import SHARD_COUNT, read_corpus_table, training_labels
from trendloom.llm.sharding import assign_shards
from trendloom.llm.simhash import drop_near_duplicates
from trendloom.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document it flags."""
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return preserve_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return preserve_columns(
        docs, lambda df: decontaminate(df, benchmark).filter(is_clean)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return preserve_columns(docs, mix_sources)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards balanced by bytes, adding `size`, `shard` and `slot` columns."""
    return assign_shards(docs, shard_count=SHARD_COUNT)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
