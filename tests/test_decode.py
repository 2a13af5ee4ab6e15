"""Tests for message decoding against a reference implementation using Python's JSON parser.

All messages, including the deliberately corrupted ones, are synthetic.
"""

import json
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tests.rows import make_message, messages, values
from trendloom.audits.message_log import audit_schema_drift
from trendloom.jobs.rebuild import write_dead_letters
from trendloom.operators.decode import ITEM_COLUMNS, KNOWN_FIELDS, parse_messages

_KEYS = [
    f'"{name}"'
    for name in (*KNOWN_FIELDS, "Rank", "_unparsed", "r\\u0061nk", 'a:\\"1', "")
]
_VALUES = r"""
    0 -0 7 -3 1.9 -0.5 1.50 100.0 1e2 1E+2 25e-1 0e99 1e400 1e-400 0.99999999999999999999999
    2147483647 2147483648 -2147483648.9 9223372036854775807.5 9223372036854775808 true false null
    "" "7" "+7" "-007" "1.9" "1e2" "7\n" "٣" "null" "true" "[a]" "{b}" "\"q\"" "|" "a|b|"
    "0" "1.0E10" "a\\" "x:1" "\ud83d\ude00" "很好" [] [1,"a"] {} {"a":1,"a":"2"}
""".split()


class RawJsonNumber(str):
    """The original source text of a JSON number."""


def parse_leading_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber,
        parse_float=RawJsonNumber,
        parse_constant=reject_constant,
    )
    try:
        fields, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return fields if isinstance(fields, dict) else None


def parse_integer(value, bits):
    if value is None or value == "":
        return 0
    if (
        isinstance(value, RawJsonNumber)
        or isinstance(value, str)
        and re.fullmatch(r"[+-]?[0-9]+", value)
    ):
        if -(2 ** (bits - 1)) - 1 < Decimal(value) < 2 ** (bits - 1):
            return int(Decimal(value))
    raise ValueError(value)


def as_text(value):
    if isinstance(value, (dict, list)):
        raise ValueError(value)
    return json.dumps(value) if isinstance(value, bool) else value


def decode(text):
    if (fields := parse_leading_object(text)) is None:
        return None
    try:
        title, hot_count, source = map(
            as_text, map(fields.get, ["title", "hot_count", "source"])
        )
        rank = parse_integer(fields.get("rank"), 32)
        first_crawled = parse_integer(fields.get("first_crawled"), 64)
    except ValueError:
        return None
    return rank, title, hot_count, first_crawled, source


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    payloads = [None, "", " ", "null", "42", '"{}"', "[]", "[{}]"]
    payloads += ["\ufeff{}", "{'a':1}", '{"a":NaN}', "{}{"]
    for _ in range(12_000):
        whitespace = rng.choice(["", "", " ", "\n\t"])
        num_members = rng.randrange(5)
        members = [
            f"{rng.choice(_KEYS)}{whitespace}:{whitespace}{rng.choice(_VALUES)}"
            for _ in range(num_members)
        ]
        text = (
            whitespace
            + "{"
            + ",".join(members)
            + "}"
            + rng.choice(["", "", ' "x', ":1", "}"])
        )
        if rng.random() < 0.3 and "\\ud" not in text:
            pos = rng.randrange(len(text))
            replacement = rng.choice(
                ['"', ",", ":", "\\", ".", "-", "\t", "", "}", "0"]
            )
            text = text[:pos] + replacement + text[pos + 1 :]
        payloads.append(text)
    return payloads


@pytest.fixture(scope="module")
def log(spark, texts):
    return messages(
        spark, [make_message(seq, text=text) for seq, text in enumerate(texts)]
    )


def test_parsed_items_match_reference_implementation(log, texts):
    expected = [
        (seq, *fields) for seq, text in enumerate(texts) if (fields := decode(text))
    ]
    assert len(texts) / 4 < len(expected) < len(texts) * 3 / 4
    assert values(parse_messages(log), "seq", *ITEM_COLUMNS) == expected


def test_invalid_messages_become_dead_letters(log, texts, tmp_path):
    dead_letters_df = write_dead_letters(log, str(tmp_path))
    expected = [(seq, text) for seq, text in enumerate(texts) if not decode(text)]
    assert values(dead_letters_df, "seq", "msg_value") == expected
    assert all(reason for (reason,) in values(dead_letters_df, "reason"))


def test_schema_drift_reports_json_type_of_every_value(log, texts):
    json_types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (name, json_types.get(type(value), "null"))
        for text in texts
        for name, value in (parse_leading_object(text) or {}).items()
    )
    actual = values(audit_schema_drift(log), "field_name", "kind", "messages")
    assert {(name, json_type): count for name, json_type, count in actual} == expected


def test_large_messages_are_not_truncated(spark):
    title = '[\\"很' * 100_000
    large_message = make_message(1, title=title, rank=1.5, tags=[{"a": None}] * 50_000)
    assert values(
        parse_messages(messages(spark, [large_message])), "rank_num", "title"
    ) == [(1, title)]
