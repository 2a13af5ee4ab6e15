import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from trendloom.llm.decontamination import decontaminate
from trendloom.llm.fm_index import FmIndex, suffix_array

BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "spans", "clean_text", "contaminated"]


def find_words(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_decontaminate(text, items, window_words):
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        n = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_item_ids.add(item_id)
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    data = (text or "").encode()
    clean_text = b"".join(
        data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])
    ).decode()
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_item_ids if item_id is not None),
        [{"start": start, "end": end} for start, end in zip(starts, ends)],
        None if text is None else clean_text,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 40])
def test_fm_index_matches_linear_scan(alphabet):
    rng = np.random.default_rng(alphabet)
    symbols = rng.integers(1, alphabet + 1, 500)
    sequence = [*symbols, 0]
    assert list(suffix_array(np.array(sequence))) == sorted(
        range(501), key=lambda i: sequence[i:]
    )

    index = FmIndex(symbols, sample_rate=7)
    query = rng.integers(1, alphabet + 1, 60)
    lengths = rng.integers(1, 5, 50)
    ends = rng.integers(4, 61, 50)
    for end, length, (low, high) in zip(
        ends, lengths, index.search(query, ends, lengths).T
    ):
        pattern = list(query[end - length : end])
        expected = [i for i in range(500) if sequence[i : i + length] == pattern]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "options", [{}, {"window_words": 3, "shard_bytes": 300, "broadcast_bytes": 900}]
)
def test_decontaminate_matches_reference(spark, options):
    rng = random.Random(1)
    items = [
        (item_id, corpus.random_text(rng, rng.randint(8, 30), 40))
        for item_id in range(12)
    ]
    items += [
        (12, items[0][1]),
        items[1],
        (13, "ONE"),
        (14, None),
        (15, "?!"),
        (None, "中文"),
    ]
    docs = [(0, corpus.random_text(rng, 6000, 40) + " " + items[2][1])]
    for doc_id in range(1, 60):
        excerpt_words = rng.choice(items[:12])[1].split()[rng.randrange(5) :]
        excerpt = rng.choice([" ", ", ", "\n_"]).join(excerpt_words).title()
        docs.append(
            (
                doc_id,
                f"{corpus.random_text(rng, rng.randrange(500), 40)} {excerpt}. one",
            )
        )
    words = items[3][1].split()
    docs += [
        (60, " ".join(words[:5])),
        (61, " ".join(words[5:])),
        *corpus.make_edge_case_documents(100),
    ]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), *RESULT_COLUMNS
    )
    result_df = decontaminate(
        input_df, corpus.create_df(spark, items, BENCHMARK_SCHEMA), **options
    )
    window_words = options.get("window_words", 13)
    expected = [
        (doc_id, *reference_decontaminate(text, items, window_words))
        for doc_id, text in docs
    ]
    assert corpus.collect_sorted_rows(
        result_df, "doc_id", *RESULT_COLUMNS
    ) == corpus.sort_rows(expected)
    corpus.assert_passthrough_columns_unchanged(result_df)


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = corpus.create_df(
        spark, [(1, "hit" + " miss" * 19), (2, "hit" + " miss" * 20)]
    )
    result_df = decontaminate(
        docs_df, corpus.create_df(spark, [(1, "Hit")], BENCHMARK_SCHEMA)
    )
    assert corpus.collect_sorted_rows(result_df, "doc_id", "contaminated") == [
        (1, True),
        (2, False),
    ]


def test_handles_empty_inputs_and_shards_without_words(spark):
    benchmark_df = corpus.create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    empty_benchmark_df = corpus.create_df(spark, [], BENCHMARK_SCHEMA)
    assert (
        corpus.collect_sorted_rows(
            decontaminate(corpus.create_df(spark, []), benchmark_df), "n_hit"
        )
        == []
    )
    assert corpus.collect_sorted_rows(
        decontaminate(corpus.create_df(spark, [(1, None)]), benchmark_df), "n_hit"
    ) == [(0,)]
    result_df = decontaminate(corpus.create_df(spark, [(1, "a b")]), empty_benchmark_df)
    assert corpus.collect_sorted_rows(result_df, "n_words", "n_hit") == [(2, 0)]
