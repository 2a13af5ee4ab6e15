"""File-based sources for messages and items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trendloom.plans.partitioning import core_count, is_underpartitioned
from trendloom.sources.tables import TABLE_SCHEMAS, read_table

# Approximate micro-batch input size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 64 * 2**20

# Spark ignores files that are this much older than the newest one. Its default is a week.
_MAX_FILE_AGE = "3650000d"


def file_stream(
    spark: SparkSession, schema: str, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age, oldest first, about `batch_bytes` per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
        .option(
            "maxBytesPerTrigger",
            batch_bytes or _BATCH_BYTES_PER_CORE * core_count(spark),
        )
    )


def stream_folder(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream all existing and new Parquet files under `path`, recursively."""
    return (
        file_stream(spark, schema, batch_bytes)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table directly from its files, with no ordering guarantee.

    Jobs that depend on arrival order should use `replay` instead.
    """
    # The file source requires a directory or a glob. The braces turn a file name into a glob.
    return file_stream(spark, TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def stream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the decoded trending items."""
    return stream_table(spark, data_dir, "trend_items")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw message log, repartitioning if needed so that decoding uses all cores."""
    messages = stream_table(spark, data_dir, "feed_messages")
    if is_underpartitioned(read_table(spark, data_dir, "feed_messages")):
        return messages.repartition(core_count(spark), "seq")
    return messages


def read_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of plain or compressed text files as `file_name`, `seq` and `msg_value`.

    `seq` sorts by file name, then by line. A large file is read as parallel splits; within a split,
    Spark's row ids increase in line order. A leading byte order mark is not treated as part of the
    first line.
    """
    file_name = F.col("_metadata.file_name")
    position = F.struct(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    return spark.read.text(folder).select(
        file_name.alias("file_name"),
        position.alias("seq"),
        F.col("value").alias("msg_value"),
    )
