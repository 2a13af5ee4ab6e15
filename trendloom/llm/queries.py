"""Queries that run the corpus operators with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.columns import digest, to_utf8
from trendloom.llm.decontamination import decontaminate
from trendloom.llm.embedding_dedup import link_embeddings
from trendloom.llm.line_dedup import remove_repeated_lines
from trendloom.llm.mixing import mix_sources
from trendloom.llm.personal_data import KINDS, find_personal_data
from trendloom.llm.sharding import assign_shards
from trendloom.llm.simhash import near_duplicate_groups
from trendloom.llm.substring_dedup import remove_repeated_passages
from trendloom.llm.toxicity import score_toxicity, train_toxicity
from trendloom.llm.url_filter import hosts_with_words, apply_url_rules
from trendloom.sources.tables import table_path

SHARD_COUNT = 8

# Crawl policy rules: (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# If no rule matches, a host is blocked when its name contains one of these words.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the items it matches and the matching spans."""
    contamination = decontaminate(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts.

    `law` names the balancing metric. `grown_shard` is null, because bin packing does not determine
    where a document would be assigned if one more shard were added.
    """
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8("text")) + 1).alias("size"),
        F.crc32(to_utf8("text")).alias("text_crc32"),
        F.hex(digest(to_utf8("text"))).alias("content"),
    )
    assignments = assign_shards(
        entries, shard_count=SHARD_COUNT, size=F.col("size"), group=F.col("content")
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        F.col("clean_text").alias("text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page allowed or blocked by the crawl policy, falling back to the host blocklist."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(
        pages, rules, hosts_with_words(pages, UNWANTED_HOST_WORDS)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings and flag the representative kept for each group."""
    components = link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the rule-based kinds."""
    annotated_docs = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return annotated_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier ones, and hash the remaining text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split. A quarter of the ids are held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
