"""Tests for column functions on hand-computed cases."""

import time

from pyspark.sql import functions as F

from tests.rows import create_df, values
from trendloom.functions.heat import heat, shown_heat
from trendloom.functions.identity import topic_id
from trendloom.functions.sentiment import keyword_hits, keyword_label
from trendloom.functions.text import plain_form, terms
from trendloom.functions.times import HOUR, event_time, period_start, utc_day

MAX_LONG = 2**63 - 1


def assert_function_results(spark, column_fn, cases: dict, input_type: str = "string"):
    input_df = create_df(spark, [(value,) for value in cases], f"given {input_type}")
    assert dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases


def test_keyword_label_classifies_sentiment(spark):
    cases = {
        "What a great and happy day": "POSITIVE",
        "大家都支持": "POSITIVE",
        "A sad and terrible day": "NEGATIVE",
        "观众不满": "NEGATIVE",
        "Just another day": "NEUTRAL",
        "明天有雨": "NEUTRAL",
        "好 bad": "NEUTRAL",
        "not good": "POSITIVE",
        "   ": "NEUTRAL",
        None: "NEUTRAL",
    }
    assert_function_results(spark, keyword_label, cases)


def test_keyword_hits_count_tokens_per_occurrence_and_substrings_once(spark):
    cases = {
        "good GOOD! bad": [2, 1, 0, 0],
        "好好好 差": [0, 0, 1, 1],
        "goodness dislike good_day good1": [0, 1, 0, 0],
        "很good啊 égood": [2, 0, 0, 0],
        "li\N{KELVIN SIGN}e ｇｏｏｄ": [1, 0, 0, 0],
        "İgood": [1, 0, 0, 0],
        "不错 不满 失望": [0, 0, 1, 2],
        None: [0, 0, 0, 0],
    }
    assert_function_results(
        spark, lambda title: F.array(*keyword_hits(title).values()), cases
    )


def test_heat_keeps_only_ascii_digits(spark):
    cases = {"007": 7, "1,234": 1234, "1.5万": 15, "-5": 5, "剧集 4567": 4567}
    cases |= dict.fromkeys([None, "", "热", "１２３"], 0)
    boundary_cases = {str(MAX_LONG): MAX_LONG, str(MAX_LONG + 1): 0, "0" * 50 + "9": 9}
    assert_function_results(spark, heat, cases | boundary_cases)


def test_shown_heat_parses_decimals_and_unit_suffixes(spark):
    cases = {"4.8万+": 48000, "1,234.9": 1234, "0.29 亿": 29000000, "3.万": 3, "9e5": 9}
    cases |= {"万": None, None: None}
    boundary_cases = {
        "1." + "9" * 60 + "万": 19999,
        "92233720368.54775807亿": MAX_LONG,
        "92233720369亿": None,
    }
    assert_function_results(spark, shown_heat, cases | boundary_cases)


def test_topic_id_matches_known_hashes(spark):
    cases = [
        (None, 0, "c2588434"),
        ("", 0, "46d"),
        ("Aa", 1, "1efcae"),
        ("BB", 1, "1efcae"),
        ("a", -1, "2ca106"),
        ("很好", 1, "2cbd0623"),
        ("😀", 3, "658d4513"),
    ]
    topics_df = create_df(spark, cases, "title string, rank int")
    assert values(topics_df.withColumn("id", topic_id("title", "rank"))) == cases


def test_event_time_falls_back_to_processing_time(spark):
    max_seconds = MAX_LONG // 1000
    cases = {1: 1000, 1700000000000: 1700000000000000, max_seconds: max_seconds * 1000}
    cases |= dict.fromkeys([0, -1, max_seconds + 1], 77)
    assert_function_results(
        spark, lambda seconds: event_time(seconds, clock_ms=77), cases, "bigint"
    )


def test_event_time_fallback_defaults_to_current_time(spark):
    start_time = time.time()
    (now_ms,) = spark.range(1).select(event_time(F.col("id"))).first()
    assert start_time - 1 <= now_ms / 1000 <= time.time() + 1


def test_periods_use_utc_and_handle_pre_epoch_timestamps(spark):
    def truncate_to_day(seconds):
        return utc_day(F.timestamp_seconds(seconds)).cast("string")

    def truncate_to_hour(seconds):
        return F.unix_seconds(period_start(F.timestamp_seconds(seconds), HOUR))

    assert_function_results(
        spark, truncate_to_day, {-1: "1969-12-31", 86399: "1970-01-01"}, "bigint"
    )
    assert_function_results(
        spark, truncate_to_hour, {-1: -3600, 3599: 0, 3600: 3600}, "bigint"
    )


def test_terms_extracts_distinct_words_and_chinese_bigrams(spark):
    cases = {
        "Big big_1 BIG天气好, 雨": ["big", "big_1", "天气", "气好"],
        "a\N{KELVIN SIGN}b": ["a", "b"],
        "!": [],
    }
    assert_function_results(spark, lambda title: F.sort_array(terms(title)), cases)


def test_plain_form_normalizes_text(spark):
    assert_function_results(
        spark,
        plain_form,
        {"＃Ｇｏ\N{IDEOGRAPHIC SPACE}OD！#\t\r\n É": "good!É", "# #": ""},
    )
