"""Streaming rankings. Each micro-batch is merged with the existing rows of the affected groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.heat import heat
from trendloom.functions.sentiment import keyword_label
from trendloom.functions.times import MINUTE, period_start
from trendloom.plans.ordered import top_n_per_group
from trendloom.plans.workspace import cached
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_foreach_batch

LEADERBOARD_LAYOUT = TableLayout(
    "source string, rank_num int, crawled_at timestamp, title string, heat bigint, "
    "sentiment_label string, seq bigint",
    keys=["source", "rank_num"],
    looked_up_by=["source"],
)
MINUTE_TOP_LAYOUT = TableLayout(
    "window_start timestamp, place int, title string, peak_heat bigint, sentiment_label string",
    keys=["window_start", "place"],
    looked_up_by=["window_start"],
)


def start_leaderboard(
    items: DataFrame, target: str, progress: str, pacing: TriggerPolicy = LIVE
) -> StreamingQuery:
    """Maintain each source's current ranking, based on its latest crawl.

    The topic table cannot provide this because it never deletes rows. Ranks missing from the
    latest crawl are deleted, and late-arriving older crawls are ignored.
    """
    table = KeyedTable(items.sparkSession, target, LEADERBOARD_LAYOUT)
    label = keyword_label("title")
    recency_rank = F.rank().over(
        Window.partitionBy("source").orderBy(F.desc("crawled_at"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(_get_latest_per_rank(batch_df)) as incoming:
            existing = table.lookup(incoming)
            merged = _get_latest_per_rank(
                incoming.unionByName(existing.drop("sentiment_label"))
            )
            latest = merged.withColumn("age", recency_rank).filter(F.col("age") == 1)
            table.upsert(
                latest.withColumn("sentiment_label", label),
                batch_id,
                replacing=existing,
            )

    stream = items.filter(F.isnotnull("source") & (F.col("rank_num") > 0)).select(
        "source",
        "rank_num",
        "crawled_at",
        "seq",
        "title",
        heat("hot_count").alias("heat"),
    )
    return start_foreach_batch(stream, upsert_batch, progress, pacing)


def start_minute_top(
    items: DataFrame,
    target: str,
    progress: str,
    places: int = 10,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Maintain the top `places` topics by peak heat for each minute, across all sources.

    Peak heat never decreases, so a topic can only enter the top N through a new row. The output
    table is therefore the only state needed, and results stay exact when rows arrive late.
    """
    table = KeyedTable(items.sparkSession, target, MINUTE_TOP_LAYOUT)
    label = keyword_label("title")

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        peaks = (
            batch_df.unionByName(table.lookup(batch_df).select(batch_df.columns))
            .groupBy("window_start", "title")
            .agg(F.max("peak_heat").alias("peak_heat"))
        )
        top_topics = top_n_per_group(
            peaks, ["window_start"], [F.desc("peak_heat"), "title"], places
        )
        table.upsert(top_topics.withColumn("sentiment_label", label), batch_id)

    stream = items.filter(F.isnotnull("title")).select(
        period_start("crawled_at", MINUTE).alias("window_start"),
        "title",
        heat("hot_count").alias("peak_heat"),
    )
    return start_foreach_batch(stream, upsert_batch, progress, pacing)


def _get_latest_per_rank(df: DataFrame) -> DataFrame:
    latest = F.max(F.struct("crawled_at", "seq", "title", "heat")).alias("line")
    return (
        df.groupBy("source", "rank_num")
        .agg(latest)
        .select("source", "rank_num", "line.*")
    )
