"""Test queries on small synthetic datasets against manually computed results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx

from tests.odd_tables import reference_topic_id
from tests.rows import time_at, make_item, make_message, values, write_rows
from trendloom.catalog import QUERIES
from trendloom.sources.tables import PINNED_CLOCK_MS, TABLE_SCHEMAS

# Test timestamps start three hours before midnight.
DAY_1 = time_at(0).date()
DAY_2 = time_at(180).date()

# The built-in keywords are duplicated here to catch accidental changes to the library's lists.
POSITIVE = "good great happy love like excellent positive awesome 支持 赞 好 不错 开心 喜爱 正面"
NEGATIVE = (
    "bad sad hate dislike terrible poor negative angry 差 糟糕 失望 不满 愤怒 反对 骂"
)
KEYWORDS = dict.fromkeys(POSITIVE.split(), 1) | dict.fromkeys(NEGATIVE.split(), -1)

# The titles "Aa" and "BB" hash to the same id at the same rank.
COLLIDING_ID = reference_topic_id("Aa", 1)

EXAMPLES = {}


def register_example(query_name, expected, columns=(), **tables):
    EXAMPLES[query_name] = tables, columns, expected


def labels(*labeled_titles):
    return [
        (index, *labeled_title) for index, labeled_title in enumerate(labeled_titles)
    ]


register_example(
    "sentiment_score",
    list(enumerate(KEYWORDS.values())),
    columns=["seq", "sentiment_score"],
    trend_items=[
        make_item(seq, title=word.upper()) for seq, word in enumerate(KEYWORDS)
    ],
)
register_example(
    "lexicon_entry_impact",
    [
        (word, polarity, *{"good": (2, 3, 1), "好": (1, 1, 0)}.get(word, (0, 0, 0)))
        for word, polarity in sorted(KEYWORDS.items())
    ],
    trend_items=[
        make_item(1, title="good"),
        make_item(2, title="good"),
        make_item(3, title="good 好"),
    ],
)
register_example(
    "window_stats",
    [
        (0, 2, 30, 20, 1, 0, 1),
        (60_000, 1, 0, 0, 0, 1, 0),
        (PINNED_CLOCK_MS, 1, 5, 5, 0, 1, 0),
    ],
    feed_messages=[
        make_message(1, title="good", hot_count=10, first_crawled=1),
        make_message(2, title="bad", hot_count=20, first_crawled=59),
        make_message(3, first_crawled=60),
        make_message(4, hot_count=5),
        make_message(5, text="{"),
    ],
)
register_example(
    "stream_leaderboard",
    [("list", 1, time_at(5), "bad", 7, "NEGATIVE")],
    trend_items=[
        make_item(1, 0, "gone", rank=2),
        make_item(2, 5, "replaced"),
        make_item(3, 5, "bad", heat="7"),
        make_item(4, 1, "late"),
        make_item(5, 9, "pinned", rank=0),
    ],
)
register_example(
    "stream_minute_top_topics",
    [(time_at(0), 1, "good", 9, "POSITIVE")]
    + [
        (time_at(0), place, title, 1, "NEUTRAL")
        for place, title in enumerate("abcdefghi", 2)
    ],
    trend_items=[
        make_item(seq, 0, title) for seq, title in enumerate([*"jihgfedcba", "good"])
    ]
    + [make_item(20, 0.9, "good", heat="9")],
)
register_example(
    "rank_movements",
    [
        ("list", time_at(5), "a", 1, 2, "DOWN"),
        ("list", time_at(5), "b", 2, 1, "UP"),
        ("list", time_at(5), "c", 3, None, "LEFT"),
        ("list", time_at(5), "e", None, 3, "ENTERED"),
    ],
    trend_items=[
        make_item(minutes + rank, minutes, title, rank)
        for minutes, titles in [(0, "abcd"), (5, "baed")]
        for rank, title in enumerate(titles, 1)
    ],
)
register_example(
    "heat_chart_series",
    [
        (time_at(0), 10, False, 10),
        (time_at(1), 10, True, 10),
        (time_at(2), 40, False, 20),
        (time_at(3), 40, True, 25),
    ]
    + [(time_at(4), 40, True, 28), (time_at(5), 40, True, 34)]
    + [(time_at(minute), 40, True, 40) for minute in range(6, 12)],
    columns=["minute_start", "heat", "carried", "smoothed"],
    trend_items=[make_item(1, 0, heat="10"), make_item(2, 2.5, heat="40")],
)
register_example(
    "opinion_rollup",
    [
        (None, None, 2, 2, 0, 1, 40, 0.5),
        (None, "a", 1, 2, 0, 0, 30, 1),
        (None, "b", 1, 0, 0, 1, 10, -1),
        (DAY_1, None, 2, 1, 0, 1, 40, 0.5),
        (DAY_1, "a", 1, 1, 0, 0, 30, 1),
        (DAY_1, "b", 1, 0, 0, 1, 10, -1),
        (DAY_2, None, 1, 1, 0, 0, 0, None),
        (DAY_2, "a", 1, 1, 0, 0, 0, None),
    ],
    trend_items=[
        make_item(1, 0, "good", heat="30", source="a"),
        make_item(2, 0, "bad", heat="10", source="b"),
        make_item(3, 180, "good", heat="", source="a"),
    ],
)
register_example(
    "rising_terms",
    [(DAY_2, 1, "snow", 3, 0, 4), (DAY_2, 2, "rain", 3, 1, 2)],
    trend_items=[
        make_item(0, 0, "rain"),
        *(make_item(n, 180, f"Rain snow {n % 3}") for n in range(1, 5)),
    ],
)
register_example(
    "cross_source_spread",
    [("topic", "a", time_at(2.5), 2, "b", 90), ("topic", "b", time_at(1), 1, "b", 0)],
    trend_items=[
        make_item(1, 2.5, source="a"),
        make_item(2, 1, source="b"),
        make_item(3, 0, "alone"),
    ],
)
register_example(
    "lexicon_induction",
    [("mud", -1, 0, 3, approx(-math.log(4))), ("sun", 1, 3, 0, approx(math.log(4)))],
    title_labels=labels(*[("good sun day", "POSITIVE"), ("mud day", "NEGATIVE")] * 3),
)
register_example(
    "lexicon_accuracy",
    [
        ("NEGATIVE", "NEGATIVE", 1, 0.25, 1),
        ("NEGATIVE", "NEUTRAL", 0, 0, None),
        ("NEGATIVE", "POSITIVE", 3, 0.75, 0.75),
        ("NEUTRAL", "NEGATIVE", 0, None, 0),
        ("NEUTRAL", "NEUTRAL", 0, None, None),
        ("NEUTRAL", "POSITIVE", 0, None, 0),
        ("POSITIVE", "NEGATIVE", 0, 0, 0),
        ("POSITIVE", "NEUTRAL", 0, 0, None),
        ("POSITIVE", "POSITIVE", 1, 1, 0.25),
    ],
    title_labels=labels(
        ("bad", "NEGATIVE"),
        ("good", "POSITIVE"),
        ("x", "UNSURE"),
        *[("not good", "NEGATIVE")] * 3,
    ),
)
register_example(
    "id_collision_report",
    [
        (COLLIDING_ID, "Aa", 1, 2, 1, True, False),
        (COLLIDING_ID, "BB", 1, 2, 2, False, True),
    ],
    trend_items=[
        make_item(1, title="Aa"),
        make_item(2, title="BB"),
        make_item(3, title="BB"),
        make_item(4),
    ],
)
register_example(
    "topic_table_growth",
    [(time_at(0), 0, 2, 2, 1), (time_at(60), 1, 0, 1, 2)],
    trend_items=[make_item(1, 0, "BB"), make_item(2, 60), make_item(3, 59)],
    stored_topics=[(COLLIDING_ID, 1, "Aa", 0, 0, "NEUTRAL", 0)],
)
register_example(
    "stored_table_audit",
    [
        (COLLIDING_ID, COLLIDING_ID, 0, False, True, False),
        ("old", COLLIDING_ID, 0, True, False, True),
    ],
    stored_topics=[
        (COLLIDING_ID, 1, "Aa", 0, 1, "POSITIVE", 0),
        ("old", 1, "BB", 0, 0, "neutral", 0),
        (reference_topic_id("bad", 2), 2, "bad", 0, -1, "NEGATIVE", 0),
    ],
)
register_example(
    "feed_quality_hourly",
    [(time_at(0), 3, 1, 1, 1, 1, 1), (time_at(60), 1, 0, 0, 1, 0, 1)],
    feed_messages=[
        make_message(1, 0, title="a", rank=1, hot_count=1, first_crawled=1),
        make_message(2, 1, text="{}"),
        make_message(3, 59, text="{"),
        make_message(4, 60, title=" ", rank=-1, hot_count="1万"),
    ],
)
register_example(
    "feed_schema_drift",
    [
        ("Rank", "array", 1, time_at(2), time_at(2), False),
        ("rank", "number", 2, time_at(1), time_at(2), True),
    ],
    feed_messages=[
        make_message(1, 1, text='{"rank": "x", "rank": 1}'),
        make_message(2, 2, rank=2.5, Rank=[]),
    ],
)
register_example(
    "log_partition_audit",
    [(0, 3, 1, 6, 3, 1, 1, 4, None, 0)],
    feed_messages=[
        make_message(1, 5, text="好"),
        make_message(2, 4, text="a"),
        make_message(6, 4),
    ],
)
register_example(
    "heat_with_units",
    [
        ("1,200", 1, 1200, 1200, False),
        ("4.8万+", 2, 48, 48_000, True),
        ("hot", 1, 0, None, False),
    ],
    trend_items=[
        make_item(n, heat=heat)
        for n, heat in enumerate(["1,200", "4.8万+", "4.8万+", "hot"])
    ],
)
register_example(
    "crawl_completeness",
    [("list", time_at(0), 2, 2, 0, 2, False), ("list", time_at(1), 2, 1, 1, 2, True)],
    trend_items=[
        make_item(1, 0, "a"),
        make_item(2, 0, "b", rank=2),
        make_item(3, 1, "a"),
        make_item(4, 1, "b"),
    ],
)
register_example(
    "arrival_lateness",
    [("fast", 1, 0, 0, 0, 0), ("list", 3, 2, 1, 0, 3600)],
    trend_items=[
        make_item(1, 60, source="fast"),
        make_item(2, 59),
        make_item(3, 50),
        make_item(4, 0),
    ],
)
register_example(
    "log_replay_order",
    [
        (1, time_at(5), False, 2),
        (2, time_at(5), True, 3),
        (3, time_at(3), False, 1),
        (4, time_at(5), False, 4),
    ],
    columns=["seq", "replay_at", "held_back", "replay_no"],
    feed_messages=[
        (1, 0, 7, time_at(5), None, None),
        (2, 0, 9, time_at(1), None, None),
        (3, 1, 900, time_at(3), None, None),
        (4, 1, 901, time_at(5), None, None),
    ],
)
register_example(
    "dead_letter_replay",
    [
        (1, "SUPERSEDED", COLLIDING_ID, "Aa", 30, "NEUTRAL", PINNED_CLOCK_MS),
        (3, "APPLIED", COLLIDING_ID, "Aa", 30, "NEUTRAL", PINNED_CLOCK_MS),
        (4, "UNREPAIRED", None, None, None, None, None),
        (5, "UNREPAIRED", None, None, None, None, None),
    ],
    feed_messages=[
        make_message(1, title="Aa", rank=1, hot_count=[10]),
        make_message(2, title="BB", rank=1, hot_count=20),
        make_message(3, title="BB", rank=1, hot_count=30, first_crawled="soon"),
        make_message(4, title="BB", rank="top"),
        make_message(5, title={}, first_crawled="soon"),
    ],
)
register_example(
    "external_scorer_run",
    [
        ("ab", 1, "POSITIVE", "KEPT"),
        ("abc", -1, "NEGATIVE", "ASKED"),
        ("good " * 60, 1, "POSITIVE", "FALLBACK"),
    ],
    stored_topics=[
        (str(n), 1, t, 0, 0, "NEUTRAL", 0) for n, t in enumerate(["ab", "good " * 60])
    ],
    trend_items=[
        make_item(n, title=t)
        for n, t in enumerate(["ab", "abc", "good " * 60, "", None])
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query_name, data_dir):
        tables, columns, _ = EXAMPLES[query_name]
        for name, rows in tables.items():
            write_rows(rows, TABLE_SCHEMAS[name], data_dir / f"{name}.parquet")
        return values(QUERIES[query_name](spark, str(data_dir)), *columns)

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == EXAMPLES[query][2]
