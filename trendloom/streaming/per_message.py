"""Streaming jobs that append one row per message: the raw tap and the sentiment streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendloom import schemas
from trendloom.operators.decode import (
    filter_accepted,
    decode_messages,
    parse_messages,
    filter_rejected,
    without_accepted_text,
)
from trendloom.operators.enrich import sentiment_results
from trendloom.operators.lexicon import score_with_lexicon
from trendloom.operators.raw import TAP_PREFIX, tap_lines
from trendloom.plans.workspace import cached
from trendloom.sinks.append_folder import AppendFolder
from trendloom.streaming.runner import (
    LIVE,
    TriggerPolicy,
    start_parquet_append,
    start_foreach_batch,
)

VALUES_SCHEMA = "seq bigint, msg_value string"
TAP_LINES_SCHEMA = "seq bigint, line string"
SENTIMENT_EVENTS_SCHEMA = (
    "seq bigint, id string, score int, label string, event_ts bigint"
)
LEXICON_SCORES_SCHEMA = "seq bigint, pos_hits int, neg_hits int, sentiment_label string"


def start_forwarding(
    messages: DataFrame, output: str, progress: str, pacing: TriggerPolicy = LIVE
) -> StreamingQuery:
    """Forward each message value unchanged, dropping the message key."""
    return start_parquet_append(
        messages.select("seq", "msg_value"), output, progress, pacing
    )


def start_raw_tap(
    messages: DataFrame,
    output: str,
    progress: str,
    prefix: str = TAP_PREFIX,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Append a prefixed copy of every message, including malformed ones."""
    return start_parquet_append(tap_lines(messages, prefix), output, progress, pacing)


def start_sentiment_events(
    messages: DataFrame,
    output: str,
    quarantine: str,
    progress: str,
    clock_ms: int | None = None,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Append the ID, sentiment and event time of each valid message.

    This is a lightweight alternative to the topic table: it is append-only and needs no shuffle.
    Malformed messages are written to `quarantine` with their raw payload.
    """
    output_sink = AppendFolder(messages.sparkSession, output)
    quarantine_sink = AppendFolder(messages.sparkSession, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            quarantine_sink.append(filter_rejected(batch_df), batch_id)
            output_sink.append(
                sentiment_results(filter_accepted(batch_df), clock_ms), batch_id
            )

    return start_foreach_batch(
        without_accepted_text(decode_messages(messages)), write_batch, progress, pacing
    )


def start_lexicon_scores(
    messages: DataFrame,
    lexicon: str,
    output: str,
    progress: str,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Score each message against the user lexicon as of its `sent_at` time.

    The Parquet table at `lexicon` is reloaded for each micro-batch, so new terms take effect
    without a restart.
    """
    spark = messages.sparkSession
    sink = AppendFolder(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        user_terms = spark.read.schema(schemas.LEXICON_SCHEMA).parquet(lexicon)
        with cached(batch_df):
            scored = score_with_lexicon(batch_df, user_terms, as_of="sent_at")
            sink.append(
                scored.select("seq", "pos_hits", "neg_hits", "sentiment_label"),
                batch_id,
            )

    stream = parse_messages(messages).select("seq", "sent_at", "title")
    return start_foreach_batch(stream, write_batch, progress, pacing)
