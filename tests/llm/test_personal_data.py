"""All addresses, numbers and names here are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm import corpus
from trendloom.llm.bootstrapping import BootstrapConfig
from trendloom.llm.personal_data import find_personal_data


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def reference_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_identifiers(result_df):
    return {
        text[span["start"] : span["end"]]
        for text, spans in corpus.collect_sorted_rows(result_df, "text", "spans")
        for span in spans
        if span["kind"] == "identifier"
    }


def test_builtin_pii_types_match_reference_regexes(spark):
    rng = random.Random(9)
    parts = [
        "a@b.test",
        "_",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "é",
        "😀",
        "\n",
        "1",
        "x",
        "256",
        "00",
    ]
    parts += ["10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "9" * 12]
    docs = [(doc_id, "".join(rng.choices(parts, k=25))) for doc_id in range(600)]
    docs += [
        (700, "a@b.c_d@e.f"),
        (701, "1.2.3.4 x " * 5000),
        *corpus.make_edge_case_documents(800),
    ]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), "spans", "redacted"
    )
    result_df = find_personal_data(input_df, settings=BootstrapConfig(iterations=0))
    expected = corpus.sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in docs
    )
    assert corpus.collect_sorted_rows(result_df, "doc_id", "spans") == expected
    corpus.assert_passthrough_columns_unchanged(result_df)


def test_redacts_pii_without_regex_backtracking_overflow(spark):
    expected_redactions = {
        "😀 a@b.test, 10.0.0.1": "😀 [EMAIL], [IP]",
        "to 10.0.0.1@b.test.": "to [IP].",
        "1" * 300_000: "1" * 300_000,
        "x" * 300_000 + " a@b" + ".c" * 100_000: "x" * 300_000 + " [EMAIL]",
        "": "",
        None: None,
    }
    result_df = find_personal_data(
        corpus.create_df(spark, enumerate(expected_redactions))
    )
    assert (
        dict(corpus.collect_sorted_rows(result_df, "text", "redacted"))
        == expected_redactions
    )


@pytest.mark.parametrize(
    ("settings", "reaches_second_pattern"),
    [
        (BootstrapConfig(iterations=1), False),
        (BootstrapConfig(broadcast_patterns=0), True),
    ],
)
def test_bootstrapping_learns_patterns_iteratively(
    spark, settings, reaches_second_pattern
):
    rng = random.Random(10)
    local_numbers = [f"555-01{n:02}" for n in range(6)]
    handles = ["kim_77", "lee_1990"]
    phrases = [f"Reach me: user{n}@mail.test" for n in range(12)]
    phrases += [
        f"{cue} {number}."
        for number in local_numbers
        for cue in ("reach me", "my line")
    ]
    phrases += [f"my line = {handle}" for handle in handles]
    # "the" is a low-precision pattern: it precedes some seeds, but mostly ordinary words.
    phrases += (
        [f"the other{n}@mail.test" for n in range(5)]
        + ["the end"] * 40
        + ["the ISO-9001"]
    )
    # Duplicates of a single seed must not increase a pattern's support.
    phrases += ["build 10.0.0.1"] * 30 + ["build 20240101"]
    texts = [
        f"{corpus.random_text(rng, 5)} {phrase} {corpus.random_text(rng, 5)}"
        for phrase in phrases
    ]

    result_df = find_personal_data(
        corpus.create_df(spark, enumerate(texts)), settings=settings
    )
    assert collect_identifiers(result_df) == {
        *local_numbers,
        *(handles if reaches_second_pattern else []),
    }


def test_duplicate_passages_count_as_one_negative_match(spark):
    rng = random.Random(11)
    texts = [
        f"{cue} user{n}@mail.test"
        for n in range(12)
        for cue in ("reach me", "ask", "try")
    ]
    texts += ["reach me 555-0100", "ask 555-0101", "try 555-0102"]
    texts += ["reach me tomorrow"] * 30
    texts += [
        f"{corpus.random_text(rng, 5)}. Reach me soon. {corpus.random_text(rng, 5)}"
        for _ in range(30)
    ]
    # A pattern matching 12 seeds is accepted with 6 distinct negative matches, but not with 7.
    texts += [f"ask {corpus.make_word(n)}" for n in range(6)] * 2
    texts += [f"try {corpus.make_word(n)}" for n in range(7)]

    result_df = find_personal_data(corpus.create_df(spark, enumerate(texts)))
    assert collect_identifiers(result_df) == {"555-0100", "555-0101"}


def test_custom_seeds_bootstrap_new_identifier_type(spark):
    patient_ids = [f"PT-{n:05}" for n in range(8)]
    docs_df = corpus.create_df(
        spark, enumerate(f"patient no {patient_id} left" for patient_id in patient_ids)
    )
    seeds_df = corpus.create_df(
        spark, zip([*patient_ids[:5], None]), pa.schema([("value", pa.string())])
    )
    assert collect_identifiers(find_personal_data(docs_df, seeds_df)) == set(
        patient_ids
    )


def test_handles_empty_input(spark):
    assert (
        corpus.collect_sorted_rows(
            find_personal_data(corpus.create_df(spark, [])), "spans"
        )
        == []
    )
