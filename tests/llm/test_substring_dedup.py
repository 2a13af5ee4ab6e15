import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from trendloom.llm import prefix_free
from trendloom.llm.prefix_free import build_suffix_order, parse, extract_substrings
from trendloom.llm.substring_dedup import remove_repeated_passages

RESULT_COLUMNS = ["n_bytes", "n_removed", "spans", "kept"]


def reference_substring_dedup(docs, min_bytes):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[pos : pos + min_bytes], doc_id)
    for doc_id, data in encoded:
        removed = set()
        for pos in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[pos : pos + min_bytes]] < doc_id
            ):
                removed.update(range(pos, pos + min_bytes))
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        yield doc_id, len(data), len(removed), spans, retained_bytes


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"ab", b"\xff" * 9, b"banana"])).map(
            b"".join
        )
    ),
    st.integers(1, 24),
)
def test_prefix_free_parse_yields_sorted_suffixes(texts, depth):
    parsed = parse(pa.array(texts, pa.binary()), depth)
    phrase_ids, offsets, order, boundaries = build_suffix_order(
        extract_substrings(parsed.data, parsed.start, parsed.end, depth),
        extract_substrings(parsed.data, parsed.end, parsed.reach, depth),
        depth,
    )
    positions = list(
        zip(
            parsed.text[phrase_ids][order],
            (parsed.position[phrase_ids] + offsets)[order],
        )
    )
    assert sorted(positions) == [
        (text_id, pos)
        for text_id, text in enumerate(texts)
        for pos in range(len(text) - depth + 1)
    ]
    prefixes = [texts[text_id][pos : pos + depth] for text_id, pos in positions]
    groups = [set(prefixes[start:end]) for start, end in pairwise(boundaries)]
    assert groups == [{prefix} for prefix in sorted(set(prefixes))]


@pytest.mark.parametrize("options", [{}, {"crowd": 2}, {"min_bytes": 9, "crowd": 20}])
def test_dedup_matches_brute_force_reference(spark, options):
    rng = random.Random(11)
    source_texts = [corpus.random_text(rng, 60) for _ in range(6)] + [
        "ab" * 80,
        "\0" * 150,
        "😀é" * 40,
    ]

    def random_passage():
        source = rng.choice(source_texts)
        start = rng.randrange(60)
        return source[start : start + rng.choice([30, 48, 49, 50, 51, 75, 200])]

    texts = [
        "".join(
            random_passage() + corpus.random_text(rng, rng.randrange(4))
            for _ in range(rng.randrange(5))
        )
        for _ in range(150)
    ]
    long_text = corpus.random_text(rng, 8000)
    texts += [*texts[:20], long_text, long_text[1000:] + long_text[:900]]
    docs = [
        *zip(rng.sample(range(-50, 500), len(texts)), texts),
        *corpus.make_edge_case_documents(600),
    ]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), *RESULT_COLUMNS
    )
    cleaned_df = remove_repeated_passages(input_df, **options)
    expected = corpus.sort_rows(
        reference_substring_dedup(docs, options.get("min_bytes", 50))
    )
    assert corpus.collect_sorted_rows(cleaned_df, "doc_id", *RESULT_COLUMNS) == expected
    corpus.assert_passthrough_columns_unchanged(cleaned_df)


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    docs_df = corpus.create_df(spark, [(1, "x" * 60 + "é"), (2, "x" * 60 + "è!")])
    cleaned_df = remove_repeated_passages(docs_df).filter("doc_id = 2")
    assert corpus.collect_sorted_rows(cleaned_df, "kept", "clean_text") == [
        (b"\xa8!", "\ufffd!")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        corpus.collect_sorted_rows(
            remove_repeated_passages(corpus.create_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )


@pytest.mark.parametrize("stretch", [1, 7, 100])
def test_parse_is_independent_of_chunk_size(monkeypatch, stretch):
    rng = random.Random(5)
    texts = pa.array([rng.randbytes(size) for size in (0, 49, 50, 0, 601, 300)])
    expected = prefix_free.parse(texts, 50)
    monkeypatch.setattr(prefix_free, "_STRETCH", stretch)
    assert len(expected.trigger) > 0
    assert list(map(list, prefix_free.parse(texts, 50))) == list(map(list, expected))
