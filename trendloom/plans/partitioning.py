"""Join and repartitioning helpers that balance load across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate number of rows from each side in one tile of `tiled_join`.
TILE_SIZE = 256


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that most cores would be idle."""
    return 2 * df.rdd.getNumPartitions() < core_count(df.sparkSession)


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small scan to parallelize costly per-row work. Large scans are not shuffled."""
    return (
        df.repartition(core_count(df.sparkSession), unique_key)
        if is_underpartitioned(df)
        else df
    )


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to a possibly skewed DataFrame using null-safe equality.

    Null keys match each other. The null-safe comparison also gives the join its own exchanges.
    Adaptive query execution (AQE) can then broadcast `lookup` if its runtime size allows, or else
    split a hot key's skewed partition. AQE cannot split a plain equi-join that inherits its
    partitioning from the aggregation that produced `lookup`.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def tiled_join(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    left: Column | None = None,
    right: Column | None = None,
) -> DataFrame:
    """Self-join on `keys`, pairing rows that satisfy `left` with rows that satisfy `right`.

    The result has the join keys, with each side's other columns in the structs `a` and `b`.

    This is the last step of a similarity search, after filtering has made the keys selective. Any
    remaining hot key is salted into a grid of tiles by a hash of `id_col`. Each tile is a separate
    join key, so no single task processes the entire hot key.
    """
    left, right = (
        F.lit(True) if predicate is None else predicate for predicate in (left, right)
    )
    grid_sizes = df.groupBy(*keys).agg(
        F.ceil(F.count_if(left) / TILE_SIZE).alias("_rows"),
        F.ceil(F.count_if(right) / TILE_SIZE).alias("_columns"),
        F.count("*").alias("_entries"),
    )
    with_grid_sizes = join_null_safe(
        df, grid_sizes.filter("_entries > 1 AND _rows > 0 AND _columns > 0"), keys
    )
    payload = F.struct(*(name for name in df.columns if name not in keys))
    tile_keys = [*keys, "_rows", "_columns"]

    def build_salted_side(
        alias: str, predicate: Column, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        replicated = with_grid_sizes.filter(predicate).select(
            *keys,
            payload.alias(alias),
            (F.pmod(F.xxhash64(id_col), salt_axis) + 1).alias(salt_axis),
            F.explode(F.sequence(F.lit(1), replication_axis)).alias(replication_axis),
        )
        # The join fans out, so AQE must not coalesce its partitions based on input size.
        return replicated.repartition(
            shuffle_partition_count(df.sparkSession), *tile_keys
        )

    left_df = build_salted_side("a", left, "_rows", "_columns")
    right_df = build_salted_side("b", right, "_columns", "_rows")
    return left_df.join(right_df, tile_keys).select(*keys, "a", "b")
