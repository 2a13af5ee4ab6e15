"""Order-dependent calculations that avoid sending all rows of a key to a single task.

A window partitioned only by source, title or id sorts each key's entire history in one task, and
a hot key can hold a third of the data. These helpers split each history into blocks and process
the blocks in parallel:

* `with_running_aggregates` aggregates over all preceding or following rows, e.g. a running maximum.
* `TimeBlocks` is for windows with a bounded lookback or lookahead.
* `top_n_per_group` and `merge_spans` are for rows that can be reduced before sorting.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import floor_div, to_micros, micros_between
from trendloom.plans.partitioning import shuffle_partition_count

_BLOCKS_PER_PARTITION = 4

# With this many samples per block, block sizes vary by about 10%.
_SAMPLES_PER_BLOCK = 100


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a key.

    `combine` is a window aggregate that can be applied to its own partial results. If it selects a
    row by position, `pick` must do the same for an unsorted block, given the sort key.
    """

    value: Column
    combine: Callable[[str], Column]
    pick: Callable[[str, Column], Column] | None = None

    def of_block(self, col_name: str, sort_key: Column) -> Column:
        """Return the expression that aggregates `col_name` to one value per block."""
        return self.pick(col_name, sort_key) if self.pick else self.combine(col_name)


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum of `value`."""
    return RunningAggregate(value, F.max)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum of `value`."""
    return RunningAggregate(value, F.min)


def running_count() -> RunningAggregate:
    """Return a running row count, which is null for an empty window frame."""
    return RunningAggregate(F.lit(1).cast("bigint"), F.sum)


def previous_value(value: Column) -> RunningAggregate:
    """Return the previous row's value, like `lag`. Only valid in `before`."""
    return RunningAggregate(value, F.last, F.max_by)


def with_blocks(
    df: DataFrame,
    order_col: str,
    num_blocks: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add `block` by bucketing a numeric column into consecutive ranges with similar row counts.

    Defaults to a few blocks per shuffle partition. The boundaries are quantiles, so they are robust
    to gaps and outliers. They are estimated from a sample whose size depends only on the number of
    blocks, and affect only partitioning, never results.
    """
    num_blocks = num_blocks or _BLOCKS_PER_PARTITION * shuffle_partition_count(
        df.sparkSession
    )
    sample_size = _SAMPLES_PER_BLOCK * num_blocks
    sample = df.select(order_col).sample(
        sample_size / max(row_count or df.count(), sample_size), seed=1
    )
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    boundaries = (
        sorted(set(sample.approxQuantile(order_col, probabilities, 0.1 / num_blocks)))
        if probabilities
        else []
    )
    if not boundaries:
        return df.withColumn("block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order_col, outputCol="block"
    )
    return bucketizer.transform(df).withColumn("block", F.col("block").cast("int"))


def find_hot_keys(df: DataFrame, key: Column, row_count: int) -> list:
    """Return the `key` values with enough rows to fill about half a `with_blocks` block or more.

    There are at most two per block. Like the block boundaries, they are estimated from a bounded
    sample, so use them only for partitioning decisions.
    """
    sample_size = (
        _SAMPLES_PER_BLOCK
        * _BLOCKS_PER_PARTITION
        * shuffle_partition_count(df.sparkSession)
    )
    sample = df.sample(sample_size / max(row_count, sample_size), seed=1).select(
        key.alias("key")
    )
    hot_keys = (
        sample.groupBy("key").count().filter(2 * F.col("count") >= _SAMPLES_PER_BLOCK)
    )
    return [row.key for row in hot_keys.collect()]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over all rows of the same key strictly before, or strictly after, each row.

    `df` needs a `block` column that is non-decreasing in `order_cols`. This is a parallel prefix
    scan in three steps:

    1. Compute partial aggregates for each key and block.
    2. Run a window over those few rows to aggregate the preceding and following blocks.
    3. Prepend the result to each block as a context row, then run a window by key and block.

    `carried` is the state from an earlier scan, such as the previous micro-batch. It has one row
    per key, with that scan's final values of the `before` aggregates.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)

    def build_window_columns(
        partition_by: Sequence[str], order_by: Sequence[str], *sort_prefix: Column
    ) -> dict[str, Column]:
        columns = {}
        for frame_aggs, direction in ((before, F.asc), (after, F.desc)):
            window = Window.partitionBy(*partition_by).orderBy(
                *sort_prefix, *map(direction, order_by)
            )
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            columns |= {
                name: agg.combine(name).over(frame) for name, agg in frame_aggs.items()
            }
        return columns

    with_values = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    partial_aggs = with_values.groupBy(*keys, "block").agg(
        *(agg.of_block(name, sort_key).alias(name) for name, agg in aggregates.items())
    )
    if carried is not None:
        # State rows get a null block, which sorts before all others.
        partial_aggs = partial_aggs.unionByName(carried, allowMissingColumns=True)
    context_rows = (
        partial_aggs.withColumns(build_window_columns(keys, ["block"]))
        .filter(F.isnotnull("block"))
        .withColumn("_is_context", F.lit(True))
    )
    return (
        with_values.unionByName(context_rows, allowMissingColumns=True)
        .withColumns(
            build_window_columns(
                [*keys, "block"], order_cols, F.asc_nulls_last("_is_context")
            )
        )
        .filter(F.isnull("_is_context"))
        .drop("_is_context")
    )


@dataclass(frozen=True)
class TimeBlocks:
    """Overlapping time blocks for a window with a bounded lookback and lookahead.

    Partition the window by key and `block`, then filter with `owns` to drop the replicated rows.
    """

    behind: timedelta = timedelta(0)
    ahead: timedelta = timedelta(0)

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add `block`, replicating rows near a boundary into the adjacent block as context."""
        epoch_micros = F.unix_micros(time_col)
        first_block = self._block(epoch_micros - to_micros(self.ahead))
        last_block = self._block(epoch_micros + to_micros(self.behind))
        return df.withColumn("block", F.explode(F.sequence(first_block, last_block)))

    def owns(self, time_col: str) -> Column:
        """Return whether the row is in its own block, rather than replicated as context."""
        return F.col("block") == self._block(F.unix_micros(time_col))

    def _block(self, epoch_micros: Column) -> Column:
        # With this block length, one row in six is replicated.
        return floor_div(epoch_micros, 6 * to_micros(self.behind + self.ahead))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit on the map side too, so a large group sends few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge each key's time spans (`start`, `end`) that are at most `max_gap` apart.

    A single task processes all spans of a key, so pre-aggregate them to one per time slot or
    include a time block in the key.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_opens", micros_between(prev_max_end, "start") > to_micros(max_gap)
        )
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("_span")
    )
