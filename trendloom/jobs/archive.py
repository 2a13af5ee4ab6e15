"""Archive of enriched items, partitioned by day.

Each `crawl_day=DATE` partition holds numbered versions (`edition=N`), and the highest is current.
Rerunning a day publishes a new version with a single rename. Unlike with an overwrite, a failed run
loses no data, and `read_archive` never sees a partition emptied or duplicated. Older versions are
left for a retention job.
"""

import logging
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.functions.times import DAY, utc_day
from trendloom.operators.enrich import enrich
from trendloom.storage import Location

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = ("seq", "crawl_day", "crawled_at", "source", *schemas.TOPIC_COLUMNS)

_SCHEMA = f"seq bigint, crawled_at timestamp, source string, {schemas.TOPICS_SCHEMA}, crawl_day date"


def archive_items(
    items: DataFrame, archive: str, day: date | None = None, clock_ms: int | None = None
) -> list[date]:
    """Archive enriched items partitioned by UTC crawl date, and return the dates written.

    If `day` is given, only that day is read and replaced. Input rows are deduplicated.
    """
    if day is not None:
        start = datetime.combine(day, time(), timezone.utc)
        items = items.filter(
            (F.col("crawled_at") >= start) & (F.col("crawled_at") < start + DAY)
        )
    deduplicated = items.distinct().withColumn("crawl_day", utc_day("crawled_at"))
    if day is None:
        # Avoid writing a small file per task per day. Large days are still split across tasks.
        deduplicated = deduplicated.repartitionByRange("crawl_day", "seq")

    root = Location(items.sparkSession, archive)
    staging_dir = root.hidden_child()
    enriched = enrich(deduplicated, clock_ms).select(*ARCHIVE_COLUMNS)
    enriched.write.partitionBy("crawl_day").parquet(str(staging_dir))
    if day is not None:
        # Replace the partition even if the day no longer has any rows.
        (staging_dir / f"crawl_day={day}").make_folder()

    partition_names = staging_dir.names("crawl_day=")
    for name in partition_names:
        version_dir = root / f"{name}/edition={_get_latest_edition(root / name) + 1}"
        (staging_dir / name).move_to(version_dir)
        log.info("archived %s", version_dir)
    return [
        date.fromisoformat(name.removeprefix("crawl_day=")) for name in partition_names
    ]


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains any archive partitions."""
    return bool(Location(spark, path).names("crawl_day="))


def read_archive(
    spark: SparkSession, archive: str, day: date | None = None
) -> DataFrame:
    """Read the latest version of every partition, or only of `day` if given."""
    root = Location(spark, archive)
    versions = {
        name: _get_latest_edition(root / name)
        for name in root.names(f"crawl_day={day or ''}")
    }
    paths = [
        f"{root}/{name}/edition={version}"
        for name, version in versions.items()
        if version
    ]
    df = spark.read.schema(_SCHEMA).option("basePath", str(root)).parquet(*paths)
    return df.select(*ARCHIVE_COLUMNS)


def _get_latest_edition(partition_dir: Location) -> int:
    return max(partition_dir.numbers("edition="), default=0)
