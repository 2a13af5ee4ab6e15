import random
import re
from fractions import Fraction

import pytest

from tests.llm import corpus
from trendloom.llm import line_dedup
from trendloom.llm.line_dedup import remove_repeated_lines
from trendloom.session import temporary_settings

RESULT_COLUMNS = ["n_lines", "removed_lines", "clean_text"]


def reference_line_dedup(docs, threshold):
    def tokenize(line):
        return frozenset(re.findall(r"\S+", line.lower(), re.ASCII))

    min_jaccard = Fraction(str(threshold))
    doc_lines = [
        (doc_id, [] if text is None else text.split("\n")) for doc_id, text in docs
    ]
    tokenized_lines = {
        ((doc_id, line_no), tokenize(line))
        for doc_id, lines in doc_lines
        for line_no, line in enumerate(lines)
        if doc_id is not None
    }

    def is_duplicate(position, words):
        return any(
            other_position < position
            and len(words & other_words) * min_jaccard.denominator
            >= len(words | other_words) * min_jaccard.numerator
            for other_position, other_words in tokenized_lines
        )

    for doc_id, lines in doc_lines:
        removed = [
            line_no
            for line_no, line in enumerate(lines)
            if doc_id is not None
            and tokenize(line)
            and is_duplicate((doc_id, line_no), tokenize(line))
        ]
        clean_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        yield doc_id, len(lines), removed, "\n".join(clean_lines) if lines else None


def perturb_line(rng, line):
    words = [word for word in line.split() if rng.random() > 0.08]
    words += corpus.random_text(rng, rng.randrange(3), 100_000).split()
    rng.shuffle(words)
    return rng.choice([" ", "\t "]).join(words).capitalize()


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_removed_lines_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "_CROWD", 6)
    monkeypatch.setattr(line_dedup, "_TILE", 5)
    rng = random.Random(2)
    base_lines = [
        corpus.random_text(rng, rng.choice([1, 2, 4, 5, 9, 10, 20, 90]), 150)
        for _ in range(50)
    ]

    def make_line():
        base = rng.choice(base_lines)
        return rng.choice([base, perturb_line(rng, base), perturb_line(rng, base), ""])

    docs = [
        (doc_id, "\n".join(make_line() for _ in range(6)))
        for doc_id in rng.sample(range(500), 90)
    ]
    long_line = corpus.random_text(rng, 20_000, 50_000)
    docs += [
        (600, long_line),
        (601, long_line + " more"),
        *corpus.make_edge_case_documents(700),
    ]
    docs += [(800, "a b c d\na b c d e\nf g h\nf g h i")]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), *RESULT_COLUMNS
    )
    deduped_df = remove_repeated_lines(input_df, threshold)
    expected = corpus.sort_rows(reference_line_dedup(docs, threshold))
    assert corpus.collect_sorted_rows(deduped_df, "doc_id", *RESULT_COLUMNS) == expected
    corpus.assert_passthrough_columns_unchanged(deduped_df)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = line_dedup._verified

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    base = corpus.random_text(random.Random(3), 20, 10**6)
    docs_df = corpus.create_df(
        spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(3000)]
    )
    unchanged_df = remove_repeated_lines(docs_df).filter("size(removed_lines) = 0")
    assert corpus.collect_sorted_rows(unchanged_df, "doc_id") == [(0,)]
    assert sum(candidate_counts) <= 5 * 3000


def test_hash_collisions_do_not_merge_distinct_words(spark):
    (word_a, word_b), *_ = spark.sql(
        "SELECT min(word), max(word) FROM (SELECT concat('w', id) AS word FROM range(400000)) "
        "GROUP BY hash(word) HAVING count(*) > 1"
    ).collect()
    lines = [word_a, word_b, f"{word_a} {word_b} a b", f"{word_a} {word_b} a b c"]
    deduped_df = remove_repeated_lines(corpus.create_df(spark, enumerate(lines)))
    assert corpus.collect_sorted_rows(
        deduped_df.filter("size(removed_lines) > 0"), "doc_id"
    ) == [(3,)]


def test_tokens_are_32_bit_and_ordered_by_exact_frequency(spark):
    counts = [1, 2, line_dedup._CROWD, line_dedup._CROWD + 1, 200, 201, 202]
    docs = [(count, "\n".join([corpus.make_word(count)] * count)) for count in counts]
    hashed_df = line_dedup._hash_lines(
        line_dedup._explode_lines(corpus.create_df(spark, docs))
    )
    word_order = line_dedup._build_word_order(hashed_df)
    signatures_df = line_dedup._build_signatures(hashed_df, word_order, Fraction(4, 5))
    assert dict(signatures_df.dtypes)["prefix"] == "array<int>"

    prefixes = dict(corpus.collect_sorted_rows(signatures_df, "doc_id", "prefix"))
    tokens = [prefixes[count][0] for count in counts]
    assert tokens == sorted(set(tokens))
    assert tokens[0] < word_order.least_shared <= tokens[1]
    assert tokens[2] < word_order.least_common <= tokens[3]


def test_packed_postings_round_trip(spark):
    int_max = 2**31 - 1
    postings = [
        (-(2**63), 0, 1, 1, -1),
        (2**63 - 1, int_max, int_max, int_max - 1, 2**63 - 1),
    ]
    postings_df = spark.createDataFrame(
        [(token, 3, -1, *posting) for token in range(-4, 4) for posting in postings],
        "token int, class int, tile int, doc_id long, number int, size int, rest int, parity long",
    )
    columns = [
        prefix + name
        for prefix in ("", "other_")
        for name in line_dedup._POSTING_COLUMNS
    ]
    expected = [left + right for left in postings for right in postings] * 8
    assert corpus.collect_sorted_rows(
        line_dedup._join_postings(postings_df, postings_df), *columns
    ) == corpus.sort_rows(expected)


@pytest.mark.parametrize("fits", [True, False])
def test_postings_use_sort_merge_join_only_if_too_large_to_hash(
    spark, monkeypatch, capsys, fits
):
    original_candidates = line_dedup._candidates

    def explain_candidates(*args):
        pairs_df = original_candidates(*args)
        pairs_df.collect()
        pairs_df.explain()
        return pairs_df

    monkeypatch.setattr(line_dedup, "_candidates", explain_candidates)
    spark_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    if not fits:
        monkeypatch.setattr(
            line_dedup, "_HASH_JOINS", dict.fromkeys(line_dedup._HASH_JOINS, "1")
        )
        spark_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "1"
    with temporary_settings(spark, spark_conf):
        deduped_df = remove_repeated_lines(
            corpus.create_df(spark, [(1, "a b c d"), (2, "a b c d e")])
        )
    final_plan = capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]
    assert ("ShuffledHashJoin" in final_plan, "SortMergeJoin" in final_plan) == (
        fits,
        not fits,
    )
    assert corpus.collect_sorted_rows(deduped_df, "doc_id", "clean_text") == [
        (1, "a b c d"),
        (2, ""),
    ]


def test_lines_differing_only_in_whitespace_are_duplicates(spark):
    docs_df = corpus.create_df(
        spark, [(1, "a\tb\n\r\f \na\vb"), (2, "a b\na\fb\na\rb")]
    )
    hashed_df = line_dedup._hash_lines(line_dedup._explode_lines(docs_df))
    assert hashed_df.select("line_key").distinct().count() == 1
    expected = [(1, 3, [2], "a\tb\n\r\f "), (2, 3, [0, 1, 2], "")]
    assert (
        corpus.collect_sorted_rows(
            remove_repeated_lines(docs_df), "doc_id", *RESULT_COLUMNS
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        corpus.collect_sorted_rows(
            remove_repeated_lines(corpus.create_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
