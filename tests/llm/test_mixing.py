import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from trendloom.llm.mixing import mix_sources, source_rates

DOCUMENT_WITH_SOURCE_SCHEMA = corpus.DOCUMENT_SCHEMA.append(
    pa.field("source", pa.string())
)


def make_documents(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(doc_id, "text", source) for doc_id, source in enumerate(sources)]


def test_source_shares_match_weights_and_copy_counts_are_poisson(spark):
    docs_df = corpus.create_df(
        spark,
        make_documents(web=16_000, books=4000, spam=500),
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, {"web": 1, "books": 1, "absent": 5}, size=F.lit(1))
    rows = mixed_df.toArrow().to_pylist()
    source_counts = Counter(row["source"] for row in rows)
    assert dict(source_counts) == pytest.approx(
        {"web": 10_250, "books": 10_250}, rel=0.03
    )

    rate = 10_250 / 4000
    copies_per_doc = Counter(row["doc_id"] for row in rows if row["source"] == "books")
    for count, observed in Counter(copies_per_doc.values()).items():
        expected = 4000 * math.exp(-rate) * rate**count / math.factorial(count)
        assert abs(observed - expected) < 4 * math.sqrt(expected) + 2
    assert all(row["copy"] < row["n_copies"] for row in rows)
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)

    shuffle_keys = [row["shuffle_key"] for row in rows]
    assert shuffle_keys == sorted(shuffle_keys)
    assert 400 < sum(row["source"] == "books" for row in rows[:1000]) < 600


def test_handles_sampling_rate_that_underflows_exp(spark):
    mixed_df = mix_sources(
        corpus.create_df(spark, make_documents(tiny=100), DOCUMENT_WITH_SOURCE_SCHEMA),
        epochs=2000,
    )
    counts_df = mixed_df.groupBy("doc_id", "n_copies").agg(
        F.count_distinct("copy").alias("made")
    )
    sampled_counts, output_counts = np.array(
        corpus.collect_sorted_rows(counts_df, "n_copies", "made")
    ).T
    assert list(sampled_counts) == list(output_counts)
    assert sampled_counts.mean() == pytest.approx(2000, abs=15)
    assert sampled_counts.std() == pytest.approx(math.sqrt(2000), rel=0.25)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample(num_partitions, seed):
        docs_df = corpus.create_df(
            spark,
            make_documents(a=150, b=50),
            DOCUMENT_WITH_SOURCE_SCHEMA,
            num_partitions,
        )
        return mix_sources(docs_df, seed=seed).select("doc_id", "copy").collect()

    assert sample(1, seed=0) == sample(5, seed=0) != sample(5, seed=1)


def test_default_shares_are_proportional_to_sqrt_of_byte_size(spark):
    docs_df = corpus.create_df(
        spark,
        [(1, "x" * 899, "large"), (2, "é" * 49 + "x", None)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    rates = corpus.collect_sorted_rows(
        source_rates(docs_df), "source", "size", "target_share", "rate"
    )
    assert rates == [("large", 900, 0.75, 750 / 900), (None, 100, 0.25, 2.5)]


def test_samples_all_edge_case_rows(spark):
    rows = [
        (*row, None if i % 2 else "")
        for i, row in enumerate(corpus.make_edge_case_documents(0))
    ]
    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        "rate",
        "Copy",
        "size",
    )
    mixed_df = mix_sources(input_df, {None: 1, "": 1}, epochs=40)
    assert set(corpus.collect_sorted_rows(mixed_df, "doc_id", "text", "source")) == set(
        rows
    )
    corpus.assert_passthrough_columns_unchanged(mixed_df)


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert (
        mix_sources(corpus.create_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)).count()
        == 0
    )
    assert (
        mix_sources(
            corpus.create_df(spark, make_documents(a=5), DOCUMENT_WITH_SOURCE_SCHEMA),
            {},
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        mix_sources(corpus.create_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), {"a": -1})
