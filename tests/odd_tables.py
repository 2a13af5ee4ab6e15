"""Small input tables covering edge cases.

All data, including the malformed messages, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import START_TIME, create_arrow_table
from trendloom.sources.tables import TABLE_SCHEMAS, table_path

MAX_LONG = 2**63 - 1

_HOT_TITLE = "全场叫好 again"
_WORDS = [f"w{number}" for number in range(80)]
_TITLES = [
    *(None, "", " ", "\N{IDEOGRAPHIC SPACE}", "null", "#", "!!"),
    *("Aa", "BB", "AaAa", "BBBB", "AaBB"),
    *(
        "😀 开心",
        "ｚ 开心",
        "Good day",
        "#good  day#",
        "ＧＯＯＤ　ｄａｙ",
        "good\tday\n",
        'it\'s "bad" ',
    ),
    *(
        "很good啊",
        "good_day good1",
        "bad bad good",
        "好好好 差",
        "not good",
        "不错 不满 失望",
        "𠮷野 灯.",
    ),
    *(
        "出差时差很大",
        "出差时差很大吗",
        "时差很大吗呢",
        "sad 天气 讨论",
        "天气 讨论 day",
        "[a]",
        "{b}",
        "1.50",
    ),
    *(" ".join(_WORDS[start : start + 5]) for start in range(14)),
    *(" ".join(_WORDS[10:end]) for end in (34, 35, 50, 51, 78)),
]
_HEATS = [None, "", "爆", "0", "１２", "-31", "4.8万+", "1.00005 亿"]
_HEATS += ["1,2,3.4", "3.万", "剧 007", "0" * 30 + "5"]
_HUGE_HEATS = [str(MAX_LONG), str(MAX_LONG - 1), str(MAX_LONG + 1)]
_CRAWL_INTERVALS = [
    *[timedelta(seconds=seconds) for seconds in (20, 30, 60, 60, 60, 120, 299.5)] * 5,
    *(
        timedelta(minutes=minutes, microseconds=offset)
        for minutes in (10, 11, 15, 30)
        for offset in (-1, 0, 0, 1)
    ),
]
_MALFORMED_MESSAGES = [
    *(
        None,
        "",
        "  ",
        "null",
        "42",
        "[]",
        '[{"rank":1}]',
        "{'rank':1}",
        '{"rank":1',
        '{"rank":1,}',
    ),
    *(
        '{"rank":true}',
        '{"rank":"1.5"}',
        '{"rank":3000000000}',
        '{"title":["a"]}',
        '{"x":NaN}',
    ),
    *('{"title":"a\nb"}', '{"rank":01}', '{"source":{}}'),
    '{"first_crawled":"9223372036854775808"}',
]
_EDGE_CASE_MESSAGES = [
    "{}",
    ' \n{"rank":"+7"} tail',
    '{"rank":1.9,"hot_count":1.50,"title":1e5}',
    '{"title":true}',
    '{"rank":[],"rank":2,"":null}',
    '{"ti\\u0074le":"\\ud83d\\ude00","x":{"rank":"a:1"}}',
    '{"rank":-0.5}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables and return their directory."""
    rng = random.Random(seed)
    items = _generate_items(rng)
    items += rng.choices(items, k=150) + [items[len(items) // 2]] * 40
    rng.shuffle(items)
    tables = {
        "trend_items": items,
        "feed_messages": _generate_messages(rng),
        "stored_topics": _generate_stored_topics(rng),
        "title_labels": _generate_labels(rng),
        "lexicon_terms": _generate_lexicon(rng),
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    """Write all input tables with no rows and return their directory."""
    return _write_tables(output_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def reference_topic_id(title: str | None, rank: int) -> str:
    """Compute the topic ID by hashing one UTF-16 code unit at a time."""
    encoded = f"{'null' if title is None else title}#{rank}".encode("utf-16-be")
    hash_code = 0
    for high, low in zip(encoded[::2], encoded[1::2]):
        hash_code = (31 * hash_code + 256 * high + low) % 2**32
    return f"{hash_code:x}"


def _write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def _generate_items(rng: random.Random) -> list[tuple]:
    """Generate changing rankings over three days, skipping one, with late and duplicate rows."""
    arrivals = []
    for source in ("a", "b", "c", "😀", "ｚ", "", None):
        crawled_at = START_TIME
        ranked_titles = [_HOT_TITLE, *rng.sample(_TITLES, 7)]
        for crawl in range(rng.randint(45, 70)):
            crawled_at += (
                timedelta(days=2) if crawl == 40 else rng.choice(_CRAWL_INTERVALS)
            )
            if rng.random() < 0.5:
                ranked_titles[rng.randrange(1, 8)] = rng.choice(_TITLES)
            if rng.random() < 0.2:
                ranked_titles.insert(1, ranked_titles.pop())
            for rank, title in enumerate(ranked_titles, 1):
                for _ in range(rng.choices([0, 1, 2], [1, 22, 1])[0]):
                    delay = timedelta(
                        minutes=rng.choices([0, 11, 40, 3000], [30, 1, 1, 1])[0]
                    )
                    arrivals.append(
                        (
                            crawled_at + delay,
                            _generate_item(rng, crawled_at, rank, title, source),
                        )
                    )
    arrivals.sort(key=lambda arrival: arrival[0])
    # Sequence numbers start negative and have a large gap near the end.
    gap_index = len(arrivals) - 30
    seqs = [3 * n - 500 + (2**60 if n > gap_index else 0) for n in range(len(arrivals))]
    return [(seq, *row) for seq, (_, row) in zip(seqs, arrivals)]


def _generate_item(
    rng: random.Random,
    crawled_at: datetime,
    rank: int,
    title: str | None,
    source: str | None,
) -> tuple:
    def sample_value(default, edge_cases):
        return default if rng.random() < 0.92 else rng.choice(edge_cases)

    heat = sample_value(
        str(rng.choice([100, 100, 100, 110, 300, 330])), _HEATS + _HUGE_HEATS
    )
    edge_case_seconds = [0, -1, 1, MAX_LONG // 1000, MAX_LONG]
    first_crawled = sample_value(
        int(crawled_at.timestamp()) // 600 * 600, edge_case_seconds
    )
    return (
        crawled_at,
        sample_value(rank, [0, -1, 2, 2**31 - 1]),
        title,
        heat,
        first_crawled,
        source,
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    offsets = {0: 0, 1: 10**12, 5: 7}
    messages = []
    for seq, timestamp, *fields in _generate_items(rng)[::2]:
        field_names = ("rank", "title", "hot_count", "first_crawled", "source")
        value = json.dumps(
            dict(zip(field_names, fields)), ensure_ascii=rng.random() < 0.3
        )
        if rng.random() < 0.15:
            value = rng.choice(_MALFORMED_MESSAGES + _EDGE_CASE_MESSAGES)
        if messages and rng.random() < 0.1:
            *_, timestamp, _, value = rng.choice(messages)
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 2, 1000])
        key = None if partition == 5 else fields[1]
        messages.append((seq, partition, offsets[partition], timestamp, key, value))
    rng.shuffle(messages)
    return messages


def _generate_stored_topics(rng: random.Random) -> list[tuple]:
    rows_by_key = {}
    for i in range(150):
        title = rng.choice(_TITLES[:30])
        rank = rng.randint(0, 4)
        key = (
            reference_topic_id(title, rank)
            if rng.random() < 0.6
            else f"https://lists.example/{i}"
        )
        label = rng.choice(["NEGATIVE", "NEUTRAL", "POSITIVE", "neutral"])
        event_time = rng.choice([-MAX_LONG - 1, 5, 5, MAX_LONG])
        rows_by_key[key] = (
            key,
            rank,
            title,
            rng.randrange(1000),
            rng.randint(-1, 2),
            label,
            event_time,
        )
    return list(rows_by_key.values())


def _generate_labels(rng: random.Random) -> list[tuple]:
    labels = ["NEGATIVE", "NEUTRAL", "POSITIVE", "positive", "UNSURE", "", None]
    default_labels = {title: rng.choice(labels[:3]) for title in _TITLES}
    return [
        (
            label_id,
            title,
            default_labels[title] if rng.random() < 0.7 else rng.choice(labels),
        )
        for label_id, title in enumerate(rng.choices(_TITLES, k=250), -20)
    ]


def _generate_lexicon(rng: random.Random) -> list[tuple]:
    words = [None, "", "day", "DAY", "day ", "good", "w12", ".*", "😀"]
    words += ["𠮷", "灯.", "时差很", "很good", " 开心", "好"]
    polarities = [1, -1, 1, -1, 0, None]
    timestamps = [
        None,
        START_TIME,
        START_TIME + timedelta(hours=1),
        START_TIME + timedelta(days=1),
    ]
    return [
        (rng.choice(words), rng.choice(polarities), rng.choice(timestamps))
        for _ in range(50)
    ]
