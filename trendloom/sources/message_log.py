"""Kafka source for the raw message log. Requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.replay_order import replay_order
from trendloom.plans.partitioning import core_count
from trendloom.plans.workspace import materialize
from trendloom.sources.files import file_stream
from trendloom.storage import Location

# Schema of a mirrored record: its arrival order, plus the columns of Spark's Kafka source.
RECORD_SCHEMA = "seq bigint, key binary, value binary, partition bigint, offset bigint, timestamp timestamp"

# Maximum records per micro-batch when processing a backlog.
DEFAULT_BATCH_RECORDS = 5_000_000

_PARTITION_SLOTS = 2**16


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic and the consumer group used to read it.

    A hot key skews the topic toward one partition, so large offset ranges are split across
    multiple tasks.
    """

    brokers: str
    topic: str
    group: str
    max_batch_records: int = DEFAULT_BATCH_RECORDS

    def options(self) -> dict[str, str]:
        """Return the connection options for Spark's Kafka source."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "kafka.group.id": self.group,
        }

    def stream_options(self) -> dict[str, str]:
        """Return the streaming read options. A checkpoint overrides `startingOffsets`."""
        limit = str(self.max_batch_records)
        return {
            **self.options(),
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": limit,
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the latest offsets, or resume from the checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.stream_options())
        return as_messages(reader.option("minPartitions", core_count(spark)).load())

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch, interleaving partitions by record time."""
        reader = spark.read.format("kafka").options(**self.options())
        return resequence_by_time(
            as_messages(reader.option("minPartitions", core_count(spark)).load())
        )


@dataclass(frozen=True)
class MirroredLog:
    """A file-based mirror of the log, for environments without broker access.

    `folder` has one `segment=N` subfolder per delivery, with increasing N, holding Kafka records
    as Parquet. `progress` is the consuming job's progress folder. `batch_bytes` is passed to
    `file_stream`.
    """

    folder: str
    progress: str
    batch_bytes: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the current end of the log, or resume from the checkpoint."""

        def get_latest_segment() -> str:
            return str(
                max(Location(spark, self.folder).numbers("segment="), default=-1)
            )

        start_after = int(
            (Location(spark, self.progress) / "joined-after").remember(
                get_latest_segment
            )
        )
        reader = file_stream(
            spark, f"{RECORD_SCHEMA}, segment bigint", self.batch_bytes
        )
        records = reader.parquet(self.folder)
        return as_messages(records.filter(F.col("segment") > start_after))


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, decoding keys and values as UTF-8.

    Kafka orders records only within a partition. If `seq` is missing, a unique one is derived
    that preserves that order.
    """
    offset_seq = F.col("offset") * _PARTITION_SLOTS + F.col("partition")
    return records.select(
        "seq" if "seq" in records.columns else offset_seq.alias("seq"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
    )


def resequence_by_time(messages: DataFrame) -> DataFrame:
    """Renumber `seq` by record time, so a busy partition's high offsets don't rank as the latest.

    The messages are materialized first, because a live log can change between scans.
    """
    messages = materialize(messages)
    numbered = messages.join(replay_order(messages).select("seq", "replay_no"), "seq")
    return numbered.withColumn("seq", F.col("replay_no")).select(messages.columns)
