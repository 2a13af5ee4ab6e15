"""Explicit schemas for the input tables. Schemas are never inferred from data."""

# The raw message log. `seq` is the global arrival order.
MESSAGES_SCHEMA = (
    "seq bigint, partition_id bigint, msg_offset bigint, sent_at timestamp, "
    "msg_key string, msg_value string"
)

# Decoded trending items. A source is one trending list and a crawl is one snapshot of it.
ITEMS_SCHEMA = (
    "seq bigint, crawled_at timestamp, rank_num int, title string, hot_count string, "
    "first_crawled bigint, source string"
)

# The topic table, keyed by `id`. `event_time` is in epoch milliseconds.
TOPICS_SCHEMA = (
    "id string, rank_num int, title string, hot_count bigint, sentiment_score int, "
    "sentiment_label string, event_time bigint"
)

# Human-assigned labels for titles.
LABELS_SCHEMA = "label_id bigint, title string, human_label string"

# User-defined sentiment terms that extend the built-in lexicon.
LEXICON_SCHEMA = "term string, polarity int, added_at timestamp"

TOPIC_COLUMNS = (
    "id",
    "rank_num",
    "title",
    "hot_count",
    "sentiment_score",
    "sentiment_label",
    "event_time",
)

# Columns overwritten on upsert. The title is only set on insert.
TOPIC_MEASURES = (
    "rank_num",
    "hot_count",
    "sentiment_score",
    "sentiment_label",
    "event_time",
)
