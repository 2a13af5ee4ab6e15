"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.plans.partitioning import join_null_safe, shuffle_partition_count
from trendloom.plans.workspace import materialize
from trendloom.session import temporary_settings

_STORAGE_SETTINGS = {
    # A materialized table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, clean up its shuffle files and read it back."""
    with temporary_settings(rows.sparkSession, _STORAGE_SETTINGS):
        return materialize(rows)


@contextmanager
def on_executor_disks(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a large DataFrame to disk for reuse in a `with` block, and unpersist it on exit.

    Lineage is preserved, so partitions on a lost executor can be recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist(blocking=True)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def preserve_columns(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or duplicate rows with `transform`, then restore their original columns and values."""
    struct_col = unique_column_name(rows, "given")
    return transform(rows.withColumn(struct_col, F.struct("*"))).select(
        f"{struct_col}.*"
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column."""
    struct_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def left_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `lookup_df` onto `rows`, with nulls for unmatched rows.

    `keys` maps join key columns of `lookup_df` to expressions over `rows`. As in `join_null_safe`,
    null keys match, and adaptive query execution either broadcasts based on runtime size or splits
    skewed partitions.
    """
    left_aliases = {key: unique_column_name(rows, f"own_{key}") for key in keys}
    right_aliases = {
        name: unique_column_name(rows, f"their_{name}") for name in lookup_df.columns
    }
    joined_df = rows.withColumns(
        {left_aliases[key]: expr for key, expr in keys.items()}
    ).join(
        lookup_df.toDF(*right_aliases.values()),
        [
            F.col(left_aliases[key]).eqNullSafe(F.col(right_aliases[key]))
            for key in keys
        ],
        "left",
    )
    lookup_cols = {
        name: F.col(alias) for name, alias in right_aliases.items() if name not in keys
    }
    return joined_df.withColumns(lookup_cols).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def with_row_index(
    rows: DataFrame, name: str, within: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add a contiguous, zero-based row index for each non-null value of `within`.

    Rows are ordered by a hash of `id_cols`. Each hash range is indexed independently and offset by
    the row count of the preceding ranges, so a group does not have to fit in a single task.
    """
    block_col = unique_column_name(rows, "block")
    offset_col = unique_column_name(rows, "before")
    row_hash = F.xxhash64(*id_cols)
    block_bits = shuffle_partition_count(rows.sparkSession).bit_length() + 2
    blocked_df = rows.withColumn(block_col, F.shiftright(row_hash, 64 - block_bits))
    running_total = F.sum(offset_col).over(
        Window.partitionBy(within).orderBy(block_col)
    )
    offsets_df = (
        blocked_df.groupBy(within, block_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, running_total - F.col(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(within, block_col).orderBy(row_hash, *id_cols)
    )
    indexed_df = blocked_df.join(offsets_df, [within, block_col]).withColumn(
        name, F.col(offset_col) + row_number - 1
    )
    quoted_cols = [
        f"`{column.replace('`', '``')}`" for column in rows.drop(name).columns
    ]
    return indexed_df.select(*quoted_cols, name)


def assign_tiles(
    entries_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    tile_side: int,
    is_row: Column | None = None,
) -> DataFrame:
    """Split pairwise comparisons in each `keys` bucket into tiles of about `tile_side` per side.

    Every entry is a column of its bucket's comparison grid, and entries satisfying `is_row` are
    also rows. Each entry is replicated to every tile it spans, with `tile_row`, `tile_column` and
    `is_row` added. Single-entry buckets have nothing to compare and produce no tiles.
    """
    is_row = F.lit(True) if is_row is None else is_row
    # Materialize the grids so Spark can broadcast them when small and avoid shuffling the entries.
    grids_df = stored(
        entries_df.groupBy(*keys)
        .agg(F.count_if(is_row).alias("high"), F.count("*").alias("wide"))
        .filter("high > 0 AND wide > 1")
        .withColumns(
            {axis: F.ceil(F.col(axis) / tile_side) for axis in ("high", "wide")}
        )
    )

    def select_by_role(row_value: Column, column_value: Column) -> Column:
        return F.when(F.col("is_row"), row_value).otherwise(column_value)

    roles = F.when(is_row, F.lit([True, False])).otherwise(F.lit([False]))
    height = F.col("high")
    width = F.col("wide")
    replica_idx = F.col("crossed")
    salt = F.pmod(F.xxhash64(id_col), select_by_role(height, width))
    return (
        join_null_safe(entries_df, grids_df, keys)
        .withColumn("is_row", F.explode(roles))
        .withColumn(
            "crossed",
            F.explode(F.sequence(F.lit(0), select_by_role(width, height) - 1)),
        )
        .withColumns(
            {
                "tile_row": select_by_role(salt, replica_idx),
                "tile_column": select_by_role(replica_idx, salt),
            }
        )
        .drop("high", "wide", "crossed")
    )
