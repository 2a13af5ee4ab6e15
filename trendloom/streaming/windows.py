"""Windowed aggregations. Spark's state store holds the totals, and each batch upserts the changes."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.heat import exact_sum, heat
from trendloom.functions.sentiment import keyword_score
from trendloom.functions.times import MINUTE, to_interval_string
from trendloom.operators.decode import parse_messages
from trendloom.operators.enrich import with_numeric_columns
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.lateness import with_optional_watermark, deduplicate_by_seq
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_stateful

WINDOW_STATS_LAYOUT = TableLayout(
    "window_start bigint, messages bigint, heat_sum decimal(38,0), heat_max bigint, "
    "positive bigint, neutral bigint, negative bigint",
    keys=["window_start"],
)
NEGATIVE_ALERTS_LAYOUT = TableLayout(
    "source string, window_start timestamp, sightings bigint, heat_sum decimal(38,0), "
    "negative_heat decimal(38,0)",
    keys=["source", "window_start"],
)
FEED_MATCHES_LAYOUT = TableLayout(
    "title string, window_start timestamp, feed_rows bigint, item_rows bigint, "
    "feed_heat bigint, item_heat bigint",
    keys=["title", "window_start"],
)


def start_window_stats(
    messages: DataFrame,
    target: str,
    progress: str,
    window_ms: int = 60_000,
    clock_ms: int | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Aggregate message counts, heat and sentiment per tumbling event-time window.

    No watermark is used: a single message with a far-future event time would advance it past
    all other messages. The state is one small row per window.
    """
    if window_ms <= 0:
        raise ValueError(f"the window length must be positive, not {window_ms}")
    # Event times can overflow the timestamp type, so compute windows from epoch milliseconds.
    event_time = F.col("event_time")
    score = F.col("score")
    stats = (
        with_numeric_columns(parse_messages(messages), clock_ms)
        .withColumn("score", keyword_score("title"))
        .groupBy(
            (event_time - F.pmod(event_time, F.lit(window_ms))).alias("window_start")
        )
        .agg(
            F.count("*").alias("messages"),
            exact_sum(F.col("hot_count")).alias("heat_sum"),
            F.max("hot_count").alias("heat_max"),
            F.count_if(score > 0).alias("positive"),
            F.count_if(score == 0).alias("neutral"),
            F.count_if(score < 0).alias("negative"),
        )
    )
    table = KeyedTable(messages.sparkSession, target, WINDOW_STATS_LAYOUT)
    return start_stateful(stats, table.upsert, progress, pacing)


def start_negative_alerts(
    items: DataFrame,
    target: str,
    progress: str,
    length: timedelta = 10 * MINUTE,
    min_share: Fraction = Fraction(1, 4),
    min_sightings: int = 20,
    max_lateness: timedelta | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Alert on sliding windows where negative topics have at least `min_share` of a source's heat.

    Windows slide by one minute. An alert is deleted if later rows push the share below the threshold.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_share}")
    table = KeyedTable(items.sparkSession, target, NEGATIVE_ALERTS_LAYOUT)
    events = items.filter(F.isnotnull("source")).select(
        "seq", "source", "crawled_at", "title", "hot_count"
    )
    window_totals = (
        deduplicate_by_seq(events, max_lateness)
        .withColumn("heat", heat("hot_count"))
        .withColumn(
            "negative", F.when(keyword_score("title") < 0, F.col("heat")).otherwise(0)
        )
        .groupBy(
            "source",
            F.window(
                "crawled_at", to_interval_string(length), to_interval_string(MINUTE)
            ),
        )
        .agg(
            F.count("*").alias("sightings"),
            exact_sum(F.col("heat")).alias("heat_sum"),
            exact_sum(F.col("negative")).alias("negative_heat"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    total_heat = F.col("heat_sum")
    negative_heat = F.col("negative_heat")
    is_alert = negative_heat * min_share.denominator >= total_heat * min_share.numerator

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(
            batch_df.filter(is_alert), batch_id, replacing=batch_df.filter(~is_alert)
        )

    # Totals never decrease, so a window excluded by this filter has no earlier alert to delete.
    candidates = window_totals.filter(
        (F.col("sightings") >= min_sightings) & (negative_heat > 0)
    )
    return start_stateful(candidates, upsert_batch, progress, pacing)


def start_feed_match(
    messages: DataFrame,
    items: DataFrame,
    target: str,
    progress: str,
    length: timedelta = 10 * MINUTE,
    max_lateness: timedelta | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Compare row counts and peak heat between the message and item feeds, per title and window.

    The streams are unioned and aggregated. A stream-stream outer join would fan out rows for
    popular titles and delay unmatched rows until the watermark passed.
    """

    def select_events(df: DataFrame, time_col: str, heat_alias: str) -> DataFrame:
        events = df.filter(F.isnotnull("title")).select(
            "title",
            F.col(time_col).alias("seen_at"),
            heat("hot_count").alias(heat_alias),
        )
        return with_optional_watermark(events, "seen_at", max_lateness)

    matches = (
        select_events(parse_messages(messages), "sent_at", "feed_heat")
        .unionByName(
            select_events(items, "crawled_at", "item_heat"), allowMissingColumns=True
        )
        .groupBy("title", F.window("seen_at", to_interval_string(length)))
        .agg(
            F.count("feed_heat").alias("feed_rows"),
            F.count("item_heat").alias("item_rows"),
            F.max("feed_heat").alias("feed_heat"),
            F.max("item_heat").alias("item_heat"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    table = KeyedTable(items.sparkSession, target, FEED_MATCHES_LAYOUT)
    return start_stateful(matches, table.upsert, progress, pacing)
