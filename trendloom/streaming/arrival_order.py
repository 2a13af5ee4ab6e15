"""Jobs that compare each item with earlier items. The input stream must be ordered by `seq`.

A per-key stateful function would send all of a hot key's rows in a batch to one task. Instead, each
batch goes through a blockwise ordered scan, and the running state of each key is persisted in a
keyed table for the next batch.

A row whose `seq` is lower than one from an earlier batch for the same key can no longer be
processed in order. Jobs that count rows quarantine it in `out-of-order` under the progress folder.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.heat import heat
from trendloom.functions.sentiment import keyword_score
from trendloom.functions.times import MINUTE, to_micros, micros_between, period_start
from trendloom.operators.enrich import with_id, with_numeric_columns
from trendloom.operators.readings import filter_ranked_items
from trendloom.plans.ordered import running_max, with_running_aggregates, with_blocks
from trendloom.plans.workspace import cached
from trendloom.sinks.append_folder import AppendFolder
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_foreach_batch

log = logging.getLogger(__name__)

LATE_ROWS_LAYOUT = TableLayout(
    "id string, hot_count bigint, event_time bigint, newest_event_time bigint, late_rows bigint, "
    "went_back boolean, last_seq bigint",
    keys=["id"],
    add_up=["late_rows"],
    looked_up_by=["id"],
)
CLOSING_WINDOWS_LAYOUT = TableLayout(
    "source string, window_start timestamp, on_time bigint, too_late bigint, negative bigint, "
    "heat_max bigint",
    keys=["source", "window_start"],
    add_up=["on_time", "too_late", "negative"],
    keep_greatest=["heat_max"],
)
RANK_JUMPS_SCHEMA = "seq bigint, source string, title string, crawled_at timestamp, old_rank int, new_rank int"

_SOURCE_CLOCKS_LAYOUT = TableLayout(
    "source string, newest timestamp, last_seq bigint", keys=["source"]
)
_LAST_RANKS_LAYOUT = TableLayout(
    "source string, title string, crawled_at timestamp, seq bigint, rank_num int",
    keys=["source", "title"],
    looked_up_by=["source", "title"],
)


def start_late_rows(
    items: DataFrame,
    target: str,
    progress: str,
    clock_ms: int | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Track, per id, late items that overwrite a newer event time with an older one.

    The topic table is last-write-wins by arrival order. `late_rows` counts the items older than a
    previous arrival, and `went_back` flags the ids whose current values come from such an item.
    """
    table = KeyedTable(items.sparkSession, target, LATE_ROWS_LAYOUT)
    event_time = F.col("event_time")
    aggs = [
        F.max_by("hot_count", "seq").alias("hot_count"),
        F.max_by(event_time, "seq").alias("event_time"),
        F.max(F.greatest(event_time, "newest")).alias("newest_event_time"),
        F.count_if(event_time < F.col("newest")).alias("late_rows"),
        F.max("seq").alias("last_seq"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            existing = table.lookup(batch_df)
            state = existing.select(
                "id", F.col("newest_event_time").alias("newest"), "last_seq"
            )
            with cached(
                _with_high_water_marks(batch_df, "id", "event_time", state)
            ) as scanned:
                updated = (
                    _quarantine_out_of_order(scanned, progress, batch_id)
                    .groupBy("id")
                    .agg(*aggs)
                )
                has_regressed = event_time < F.col("newest_event_time")
                table.upsert(updated.withColumn("went_back", has_regressed), batch_id)

    stream = with_id(with_numeric_columns(items, clock_ms)).select(
        "id", "seq", "hot_count", "event_time"
    )
    return start_foreach_batch(stream, process_batch, progress, pacing)


def start_closing_windows(
    items: DataFrame,
    target: str,
    late_output: str,
    progress: str,
    wait: timedelta = 10 * MINUTE,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Maintain one-minute window statistics per source, finalized after a grace period.

    A window closes once its source's crawl time reaches `wait` past the window end. Later rows are
    only counted and written to `late_output`. Spark's watermark is unsuitable here: it is shared
    by all sources, advances only between batches and drops late rows.
    """
    spark = items.sparkSession
    windows_table = KeyedTable(spark, target, CLOSING_WINDOWS_LAYOUT)
    late_sink = AppendFolder(spark, late_output)
    state_table = KeyedTable(spark, f"{progress}/source-clocks", _SOURCE_CLOCKS_LAYOUT)

    window_start = period_start("crawled_at", MINUTE)
    is_open = F.isnull("newest") | (
        micros_between(window_start, "newest") < to_micros(MINUTE + wait)
    )
    window_aggs = [
        F.count_if(is_open).alias("on_time"),
        F.count_if(~is_open).alias("too_late"),
        F.count_if(is_open & (keyword_score("title") < 0)).alias("negative"),
        F.max(F.when(is_open, heat("hot_count"))).alias("heat_max"),
    ]
    state_aggs = [
        F.max(F.greatest("crawled_at", "newest")).alias("newest"),
        F.max("seq").alias("last_seq"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            _with_high_water_marks(batch_df, "source", "crawled_at", state_table.read())
        ) as scanned:
            in_order = _quarantine_out_of_order(scanned, progress, batch_id)
            per_window = in_order.groupBy("source", window_start.alias("window_start"))
            late_sink.append(
                in_order.filter(~is_open).select(batch_df.columns), batch_id
            )
            windows_table.upsert(per_window.agg(*window_aggs), batch_id)
            state_table.upsert(in_order.groupBy("source").agg(*state_aggs), batch_id)

    return start_foreach_batch(
        items.filter(F.isnotnull("source")), process_batch, progress, pacing
    )


def start_rank_jumps(
    items: DataFrame,
    output: str,
    progress: str,
    min_places: int = 5,
    within: timedelta = 30 * MINUTE,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Append an alert when a topic's rank in a source improves by at least `min_places`.

    Only rows crawled later than all previous arrivals for their source and title are considered.
    Each is compared with the previous such row, provided the gap is at most `within`.
    """
    alerts = AppendFolder(items.sparkSession, output)
    last_ranks = KeyedTable(
        items.sparkSession, f"{progress}/last-ranks", _LAST_RANKS_LAYOUT
    )

    keys = ["source", "title"]
    # The max of this struct over preceding rows is the first arrival of the latest crawl.
    observation = F.struct(
        "crawled_at", F.bitwise_not("seq").alias("earliness"), "rank_num"
    )
    is_newer = F.isnull("last") | (F.col("crawled_at") > F.col("last.crawled_at"))
    is_recent = micros_between("last.crawled_at", "crawled_at") <= to_micros(within)
    is_jump = is_recent & (F.col("last.rank_num") - F.col("rank_num") >= min_places)

    first_arrival_aggs = [
        F.min_by(name, "seq").alias(name) for name in ("seq", "block", "rank_num")
    ]
    state_cols = ("crawled_at", "seq", "rank_num")
    state_aggs = [F.max_by(name, "crawled_at").alias(name) for name in state_cols]
    rank_cols = [
        F.col("last.rank_num").alias("old_rank"),
        F.col("rank_num").alias("new_rank"),
    ]

    def filter_newer_rows(first_arrivals: DataFrame) -> DataFrame:
        state = last_ranks.lookup(first_arrivals).select(
            *keys, observation.alias("last")
        )
        running_aggs = {"last": running_max(observation)}
        return with_running_aggregates(
            first_arrivals, keys, ["seq"], running_aggs, carried=state
        ).filter(is_newer)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        first_arrivals = (
            with_blocks(batch_df, "seq")
            .groupBy(*keys, "crawled_at")
            .agg(*first_arrival_aggs)
        )
        with cached(first_arrivals), cached(
            filter_newer_rows(first_arrivals)
        ) as updates:
            alerts.append(
                updates.filter(is_jump).select("seq", *keys, "crawled_at", *rank_cols),
                batch_id,
            )
            last_ranks.upsert(updates.groupBy(keys).agg(*state_aggs), batch_id)

    stream = filter_ranked_items(items).select("seq", *keys, "crawled_at", "rank_num")
    return start_foreach_batch(stream, process_batch, progress, pacing)


def _with_high_water_marks(
    df: DataFrame, key: str, time_col: str, state: DataFrame
) -> DataFrame:
    """Deduplicate a batch and add `newest` and `last_seq`, the per-key maxima over preceding rows.

    `state` holds both values for each key as of the previous batch.
    """
    running_aggs = {
        "newest": running_max(F.col(time_col)),
        "last_seq": running_max(F.col("seq")),
    }
    deduplicated = with_blocks(df, "seq").distinct()
    return with_running_aggregates(
        deduplicated, [key], ["seq"], before=running_aggs, carried=state
    )


def _quarantine_out_of_order(df: DataFrame, progress: str, batch_id: str) -> DataFrame:
    """Return the in-order rows and quarantine those with a `seq` below their key's `last_seq`.

    A row whose `seq` equals `last_seq` duplicates a row from an earlier batch and is dropped.
    """
    out_of_order = df.filter("seq < last_seq").drop("newest", "last_seq")
    if not out_of_order.isEmpty():
        quarantine_path = f"{progress}/out-of-order"
        AppendFolder(df.sparkSession, quarantine_path).append(out_of_order, batch_id)
        log.warning(
            "%s has rows that came out of order; they are in %s",
            batch_id,
            quarantine_path,
        )
    return df.filter("last_seq IS NULL OR seq > last_seq").drop("last_seq")
