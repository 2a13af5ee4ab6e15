"""Bin-pack document groups into fixed-capacity shards without splitting any group.

The result matches best-fit-decreasing over all groups in the corpus, but only the histogram of
group sizes is collected to the driver. Distinct sizes sum to at most the corpus size, so a corpus
of n bytes has fewer than sqrt(2n) of them, regardless of the number of documents.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.bin_packing import Run, best_fit_decreasing, find_bin_capacity
from trendloom.llm.columns import digest, null_to_empty
from trendloom.llm.frames import (
    with_row_index,
    stored,
    unique_column_name,
    left_join_lookup,
)
from trendloom.plans.partitioning import join_null_safe, shuffle_partition_count

# Same-sized groups join to their run in pages of this many, so a common size does not cause skew.
_PAGE = 1024


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, zero-based `shard`, and contiguous zero-based `slot` within it.

    Pass `capacity` to use as few shards as best-fit-decreasing allows, or `shard_count` to use the
    smallest capacity that needs at most that many, which gives nearly equal shard sizes. Documents
    with the same `group` (default: `text`) share a shard. A group that exceeds the capacity gets
    its own shard. `size` defaults to the text's UTF-8 byte length plus one for a separator.

    A null group is treated as an empty string, and a null or non-positive size as 1. Every row gets
    a slot, ordered by a hash of the group and `doc_id`. If ids are null or duplicated, e.g. after
    mixing, the row's input position is also hashed, which spreads out copies of a document.
    """
    limits = [limit for limit in (capacity, shard_count) if limit is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise ValueError("give either a positive capacity or a positive shard_count")
    size = F.octet_length(null_to_empty("text")) + 1 if size is None else size
    group = F.col("text") if group is None else group
    group_col = unique_column_name(docs, "group")
    sized_docs = docs.withColumns(
        {
            "size": F.greatest(size.cast("bigint"), F.lit(1)),
            group_col: digest(null_to_empty(group.cast("string"))),
        }
    )
    has_ambiguous_ids = (F.count("*") > F.count_distinct("doc_id")).alias("ambiguous")
    by_group = sized_docs.groupBy(F.col(group_col).alias("group"))
    groups = stored(by_group.agg(F.sum("size").alias("size"), has_ambiguous_ids))
    temp_cols = [group_col]
    if not groups.filter("ambiguous").isEmpty():
        # Materialize the row ids: they are nondeterministic and could change on a task retry.
        temp_cols.append(unique_column_name(docs, "place"))
        sized_docs = stored(
            sized_docs.withColumn(temp_cols[-1], F.monotonically_increasing_id())
        )

    histogram = groups.groupBy("size").count().toArrow().to_pydict()
    counts = dict(zip(histogram["size"], histogram["count"]))
    runs = best_fit_decreasing(
        counts, capacity or find_bin_capacity(counts, shard_count)
    )
    sharded_docs = left_join_lookup(
        sized_docs, stored(_apply_shard_plan(groups, runs)), {"group": F.col(group_col)}
    )
    return with_row_index(sharded_docs, "slot", "shard", [*temp_cols, "doc_id"]).drop(
        *temp_cols
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned by `shard` and sorted by `slot`."""
    num_partitions = shuffle_partition_count(sharded_docs.sparkSession)
    partitioned_docs = sharded_docs.repartitionByRange(num_partitions, "shard", "slot")
    partitioned_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _apply_shard_plan(groups: DataFrame, runs: list[Run]) -> DataFrame:
    """Map each `group` to the `shard` of the run covering its index among same-sized groups."""
    runs_table = pa.table(
        {
            name: pa.array([getattr(run, name) for run in runs], pa.int64())
            for name in Run._fields
        }
    )
    pages = F.sequence(F.expr(f"first DIV {_PAGE}"), F.expr(f"last DIV {_PAGE}"))
    plan = groups.sparkSession.createDataFrame(runs_table).withColumn(
        "page", F.explode(pages)
    )
    indexed_groups = with_row_index(groups, "number", "size", ["group"])
    return (
        join_null_safe(
            indexed_groups.withColumn("page", F.expr(f"number DIV {_PAGE}")),
            plan,
            ["size", "page"],
        )
        .filter("number BETWEEN first AND last")
        .select("group", F.col("bin").cast("int").alias("shard"))
    )
