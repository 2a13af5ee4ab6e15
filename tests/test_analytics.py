"""Tests for analytics on hand-computed cases, with thresholds other than the query defaults."""

from fractions import Fraction

import pytest

from tests.rows import time_at, make_item, items, values
from trendloom.analytics import heat, mood, ranks
from trendloom.functions.times import MINUTE


def test_sentiment_shift_requires_minimum_topic_count(spark):
    words_by_hour = [["good"] * 10, ["good"] * 10, ["bad"] * 10, ["bad"] * 3]
    rows = [
        make_item(0, minutes=60 * hour + crawl, title=f"{word} {i}")
        for hour, words in enumerate(words_by_hour)
        for i, word in enumerate(words)
        for crawl in range(hour + 1)
    ]
    actual = values(
        mood.detect_sentiment_shifts(items(spark, rows)),
        "hour_start",
        "mood",
        "z",
        "is_shift",
    )
    assert actual == [
        (time_at(0), 1, None, False),
        (time_at(60), 1, None, False),
        (time_at(120), -1, pytest.approx(-(30**0.5)), True),
        (time_at(180), -1, None, False),
    ]


def test_burst_baseline_uses_only_lookback_window(spark):
    heat_by_minute = {0: "1000", 1: "10", 3: "30", 6: "30"}
    items_df = items(
        spark,
        [
            make_item(minute, minute, heat=raw_heat)
            for minute, raw_heat in heat_by_minute.items()
        ],
    )
    bursts_df = heat.detect_bursts(
        items_df, look_back=5 * MINUTE, min_history=2, min_ratio=Fraction(3, 2)
    )
    assert values(bursts_df, "crawled_at", "history", "baseline") == [
        (time_at(6), 2, 20)
    ]


def test_session_spans_multiple_time_buckets(spark):
    minutes = range(0, 1500, 5)
    rows = [make_item(0, minute, "lasting") for minute in minutes]
    rows += [
        make_item(0, minute, "twice")
        for minute in minutes
        if 50 < minute < 900 and minute != 600
    ]
    sessions_df = ranks.sessionize_topics(items(spark, rows), max_pause=5 * MINUTE)
    assert values(sessions_df, "title", "first_at", "last_at", "ended") == [
        ("lasting", time_at(0), time_at(1495), False),
        ("twice", time_at(55), time_at(595), True),
        ("twice", time_at(605), time_at(895), True),
    ]
