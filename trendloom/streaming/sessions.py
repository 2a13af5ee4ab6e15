"""Streaming sessionization: topic sessions (waves) and crawler inactivity gaps (silences).

`session_window` only emits after the watermark passes or by rewriting its entire result. Instead,
each batch is pre-aggregated to one span per key and time bucket, then merged with the stored spans
it can affect. Open sessions are therefore visible immediately, and a topic that appears in every
source needs only one row per bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.heat import heat
from trendloom.functions.times import (
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    micros_between,
    period_index,
)
from trendloom.plans.ordered import merge_spans
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import cached
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.lateness import deduplicate_by_seq
from trendloom.streaming.runner import (
    LIVE,
    TriggerPolicy,
    start_foreach_batch,
    start_stateful,
)

WAVES_LAYOUT = TableLayout(
    "title string, wave_start timestamp, wave_end timestamp, sightings bigint, peak_heat bigint",
    keys=["title", "wave_start"],
    looked_up_by=["title"],
)
SILENCES_LAYOUT = TableLayout(
    "source string, silent_from timestamp, resumed_at timestamp, silent_seconds bigint",
    keys=["source", "silent_from"],
)

# Each activity span is keyed by the start of the next span. The open span has no successor and
# sorts after all closed spans, so a batch only reads the tail of this table.
_ACTIVE_SPANS_LAYOUT = TableLayout(
    "source string, start timestamp, end timestamp, until timestamp",
    keys=["source", "until"],
    looked_up_by=["until"],
)
_END_OF_TIME_MICROS = 2**62


def start_topic_waves(
    items: DataFrame,
    target: str,
    progress: str,
    max_gap: timedelta = 15 * MINUTE,
    max_lateness: timedelta | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Sessionize each topic's events across all sources, splitting on gaps longer than `max_gap`.

    A late row can extend a session or merge two, in which case the affected sessions are replaced.
    """
    table = KeyedTable(items.sparkSession, target, WAVES_LAYOUT)
    agg_exprs = [
        F.sum("sightings").alias("sightings"),
        F.max("peak_heat").alias("peak_heat"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        earliest = batch_df.groupBy("title").agg(F.min("crawled_at").alias("earliest"))
        is_within_gap = micros_between("wave_end", "earliest") <= to_micros(max_gap)
        existing = (
            table.lookup(batch_df)
            .join(earliest, "title")
            .filter(is_within_gap)
            .drop("earliest")
        )
        spans = _aggregate_slot_spans(
            batch_df, "title", max_gap, *agg_exprs
        ).unionByName(
            existing.withColumnsRenamed({"wave_start": "start", "wave_end": "end"})
        )
        sessions = merge_spans(
            spans, ["title"], max_gap, *agg_exprs
        ).withColumnsRenamed({"start": "wave_start", "end": "wave_end"})
        table.upsert(sessions, batch_id, replacing=existing)

    events = items.filter(F.isnotnull("title")).select(
        "seq", "title", "crawled_at", heat("hot_count").alias("peak_heat")
    )
    stream = deduplicate_by_seq(events, max_lateness).withColumn("sightings", F.lit(1))
    return start_stateful(stream, upsert_batch, progress, pacing)


def start_silences(
    items: DataFrame,
    target: str,
    progress: str,
    max_gap: timedelta = 15 * MINUTE,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Maintain a table of crawler inactivity gaps per source, with their start and resume times.

    An ongoing gap has a null `resumed_at` and is measured up to the latest crawl in the feed rather
    than wall-clock time. A late-arriving crawl can shorten, split or remove a gap.
    """
    gaps_table = KeyedTable(items.sparkSession, target, SILENCES_LAYOUT)
    state_table = KeyedTable(
        items.sparkSession, f"{progress}/active-spans", _ACTIVE_SPANS_LAYOUT
    )
    next_start = F.lead("start").over(Window.partitionBy("source").orderBy("start"))
    end_of_time = F.timestamp_micros(F.lit(_END_OF_TIME_MICROS))

    def read_affected_spans(batch_spans: DataFrame) -> DataFrame:
        """Read all open spans, plus closed spans that a late crawl of the same source can affect."""
        (min_start_micros,) = batch_spans.select(
            F.unix_micros(F.coalesce(F.min("start"), end_of_time))
        ).first()
        recent = state_table.read().filter(
            F.col("until") >= F.timestamp_micros(F.lit(min_start_micros))
        )
        earliest = batch_spans.groupBy("source").agg(F.min("start").alias("earliest"))
        joined = join_null_safe(recent, earliest, ["source"], "left")
        return joined.filter(
            F.col("until") >= F.coalesce("earliest", end_of_time)
        ).drop("earliest")

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(_aggregate_slot_spans(batch_df, "source", max_gap)) as batch_spans:
            existing = read_affected_spans(batch_spans)
            merged = merge_spans(
                batch_spans.unionByName(existing.drop("until")), ["source"], max_gap
            )
            with cached(merged.withColumn("resumed_at", next_start)) as spans:
                stale_gaps = existing.withColumnRenamed("end", "silent_from")
                gaps_table.upsert(
                    _find_inactivity_gaps(spans, max_gap),
                    batch_id,
                    replacing=stale_gaps,
                )
                keyed_spans = spans.withColumn(
                    "until", F.coalesce("resumed_at", end_of_time)
                )
                state_table.upsert(keyed_spans, batch_id, replacing=existing)

    # Keep rows with a null source, since they still advance the latest event time.
    return start_foreach_batch(
        items.select("source", "crawled_at"), upsert_batch, progress, pacing
    )


def _aggregate_slot_spans(
    df: DataFrame, key_col: str, max_gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Return one span per key and `max_gap`-wide bucket, which cannot contain a session boundary."""
    return (
        df.groupBy(key_col, period_index("crawled_at", max_gap).alias("slot"))
        .agg(
            F.min("crawled_at").alias("start"),
            F.max("crawled_at").alias("end"),
            *agg_exprs,
        )
        .drop("slot")
    )


def _find_inactivity_gaps(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    gap_end = F.coalesce("resumed_at", spans.select(F.max("end")).scalar())
    is_inactive = F.isnotnull("source") & (
        micros_between("end", gap_end) > to_micros(max_gap)
    )
    return spans.filter(is_inactive).withColumns(
        {"silent_from": F.col("end"), "silent_seconds": elapsed("end", gap_end, SECOND)}
    )
