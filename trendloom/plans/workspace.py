"""Shared storage for intermediate results that must survive executor loss.

Everything is written under `spark.checkpoint.dir`, in one subdirectory per application. Results
are read lazily, so the library never deletes them; the subdirectory can be cleaned up once its
application has finished.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendloom.session import temporary_settings

# Without this, a small cached batch keeps all its shuffle partitions and is written as one tiny
# file per partition.
_COALESCE_WHEN_CACHED = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_checkpoint_root(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to Parquet and read them back.

    Downstream steps benefit from column pruning, and their joins are planned from the actual data
    size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of iterative state. Cheaper per iteration than `materialize`."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse in a `with` block, giving joins accurate size statistics.

    The rows are stored on the executors and keep their lineage, so lost partitions are recomputed.
    """
    with temporary_settings(rows.sparkSession, _COALESCE_WHEN_CACHED):
        rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def _checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which only a single process may leave unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="trendloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")
