"""Streaming deduplication jobs that drop resent messages and detect new topics.

`dropDuplicates` keeps an arbitrary duplicate within a batch, not the first to arrive. These jobs
instead reduce each batch to its first arrivals and anti-join them against a table of emitted keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.heat import heat
from trendloom.functions.sentiment import keyword_label
from trendloom.operators.decode import parse_messages
from trendloom.plans.workspace import cached
from trendloom.sinks.append_folder import AppendFolder
from trendloom.sinks.keyed_table import KeyedTable, TableLayout
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_foreach_batch

FIRST_COPIES_SCHEMA = "seq bigint, sent_at timestamp, msg_value string"
ANNOUNCEMENTS_SCHEMA = (
    "title string, seq bigint, sent_at timestamp, source string, rank_num int, heat bigint, "
    "sentiment_label string"
)

SEEN_MESSAGES_LAYOUT = TableLayout(
    "sent_at timestamp, digest binary",
    keys=["sent_at", "digest"],
    looked_up_by=["sent_at"],
)
_KNOWN_TITLES_LAYOUT = TableLayout(
    "title string", keys=["title"], looked_up_by=["title"]
)


def filter_unseen_messages(records: DataFrame, seen_table: KeyedTable) -> DataFrame:
    """Return the first arrival of each message not in `seen_table`, with its `digest`.

    `seen_table` must use `SEEN_MESSAGES_LAYOUT`.
    """
    return (
        records.groupBy("sent_at", "msg_value")
        .agg(F.min("seq").alias("seq"))
        .withColumn("digest", F.unhex(F.coalesce(F.sha2("msg_value", 256), F.lit(""))))
        .join(seen_table.lookup(records), ["sent_at", "digest"], "left_anti")
    )


def start_dropping_resends(
    messages: DataFrame, output: str, progress: str, pacing: TriggerPolicy = LIVE
) -> StreamingQuery:
    """Append the first arrival of each message, so that resends do not inflate downstream counts.

    Duplicates share the same `sent_at` and `msg_value`. The state table stores SHA-256 digests
    instead of payloads, and each batch reads only the digests in its own time range.
    """
    sink = AppendFolder(messages.sparkSession, output)
    seen_table = KeyedTable(
        messages.sparkSession, f"{progress}/seen-messages", SEEN_MESSAGES_LAYOUT
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(filter_unseen_messages(batch_df, seen_table)) as unseen:
            sink.append(unseen.select(batch_df.columns), batch_id)
            seen_table.upsert(unseen, batch_id)

    return start_foreach_batch(
        messages.select("seq", "sent_at", "msg_value"), process_batch, progress, pacing
    )


def start_new_topics(
    messages: DataFrame,
    stored: DataFrame,
    output: str,
    progress: str,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Emit the first message for each title that is not already in `stored`.

    `stored` is only read on the first start, to seed the job's state. The job then tracks titles
    itself, so it is unaffected by the main job concurrently adding the same topics to that table.
    """
    announcements = AppendFolder(messages.sparkSession, output)
    known_titles = KeyedTable(
        messages.sparkSession, f"{progress}/known-titles", _KNOWN_TITLES_LAYOUT
    )
    if not known_titles.version:
        known_titles.replace(stored.select("title").distinct())

    detail_cols = ["seq", "sent_at", "source", "rank_num", "heat"]
    label = keyword_label("title")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        first_arrivals = batch_df.groupBy("title").agg(
            F.min_by(F.struct(*detail_cols), "seq").alias("first")
        )
        with (
            cached(first_arrivals.select("title", "first.*")) as candidates,
            cached(
                candidates.join(known_titles.lookup(candidates), "title", "left_anti")
            ) as new_topics,
        ):
            announcements.append(
                new_topics.withColumn("sentiment_label", label), batch_id
            )
            known_titles.upsert(new_topics, batch_id)

    titled_messages = parse_messages(messages).filter(F.col("title") != "")
    stream = titled_messages.withColumn("heat", heat("hot_count")).select(
        "title", *detail_cols
    )
    return start_foreach_batch(stream, process_batch, progress, pacing)
