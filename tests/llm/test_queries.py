"""Tests for the built-in queries and the pipeline, using synthetic data and the sample corpus."""

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus
from trendloom.llm import frames, queries
from trendloom.llm.__main__ import main
from trendloom.llm.decontamination import decontaminate
from trendloom.llm.simhash import near_duplicate_groups

PASSAGE = "x" * 50
TABLES = {
    "documents": {
        "doc_id": [1, 2, 3],
        "text": [f"{PASSAGE}\nÉ a@b.test", f"{PASSAGE}\nHello", None],
        "source": ["web", None, "web"],
    },
    "benchmark": {"item_id": [9, 10], "text": ["hello", "HELLO!"]},
    "labels": {"doc_id": [1], "toxic": [0]},
    "pages": {
        "page_id": [1, 2],
        "url": ["http://A.example.net/en/?q", "http://spam.test"],
    },
    "embeddings": {"vec_id": [1, 2], "embedding": [[1.0, 0.0], [2.0, 0.1]]},
}


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def single_shingle_fingerprint(shingle):
    return xxhash.xxh64(shingle.encode(), seed=42).hexdigest()


FIRST, SECOND, _ = TABLES["documents"]["text"]
EXPECTED = {
    "benchmark_contamination": [
        (1, 5, 0, 0, sha256_hex(""), False, "[]"),
        (2, 2, 1, 2, sha256_hex("10,9"), True, '[{"start":51,"end":56}]'),
        (3, 0, 0, 0, sha256_hex(""), False, "[]"),
    ],
    "repeated_lines": [
        (1, 2, 0, "", FIRST),
        (2, 2, 1, "0", "Hello"),
        (3, 0, 0, "", None),
    ],
    "simhash_groups": [
        (1, single_shingle_fingerprint(f"{PASSAGE} É a@b.test"), 1),
        (2, single_shingle_fingerprint(f"{PASSAGE} hello"), 2),
        (3, "0" * 16, 3),
    ],
    "url_verdicts": [
        (1, "a.example.net", "/en/", "example.net/en/", "allow"),
        (2, "spam.test", "", None, "block"),
    ],
    "embedding_groups": [(1, 1, 1, True), (2, 1, 1, False)],
    "personal_data_spans": [
        (1, 1, 0, 0, 0, sha256_hex("email:53:61"), "email:53:61"),
        *[(doc_id, 0, 0, 0, 0, sha256_hex(""), "") for doc_id in (2, 3)],
    ],
    "repeated_passages": [
        (1, 62, 0, 0, sha256_hex(FIRST)),
        (2, 56, 51, 1, sha256_hex("Hello")),
        (3, 0, 0, 0, sha256_hex("")),
    ],
    "shard_manifest": [
        (1, 63, zlib.crc32(FIRST.encode()), "bytes", 0, 0, None),
        (2, 57, zlib.crc32(SECOND.encode()), "bytes", 1, 0, None),
        (3, 1, 0, "bytes", 2, 0, None),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_cli_job_writes_expected_output(spark, small_dir, tmp_path, job):
    main([job, small_dir, f"{tmp_path}/result"])
    assert (
        corpus.collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"), "*")
        == EXPECTED[job]
    )


@pytest.mark.parametrize(
    "job", ["repeated_lines", "source_mixture", "personal_data_spans"]
)
def test_query_does_not_run_python_on_executors(
    spark, small_dir, monkeypatch, capsys, job
):
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    getattr(queries, job)(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_each_pipeline_stage_transforms_sample_corpus(spark, sample_dir):
    data_dir = sample_dir(0.01)
    stage_dfs = [queries.read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(frames.stored(stage(spark, stage_dfs[-1], data_dir)))
    docs_df, non_toxic_df, deduped_df, clean_df, mixed_df, sharded_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert (
        docs_df.count()
        > non_toxic_df.count()
        > deduped_df.count()
        > clean_df.count()
        > docs_df.count() * 0.7
    )

    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    dropped_df = labels_df.join(non_toxic_df, "doc_id", "left_anti")
    assert dropped_df.agg(F.avg("toxic")).first()[0] > 0.9
    component_ids_df = (
        near_duplicate_groups(non_toxic_df).select("component_id").distinct()
    )
    assert corpus.collect_sorted_rows(
        deduped_df, "doc_id"
    ) == corpus.collect_sorted_rows(component_ids_df, "*")
    contamination_df = decontaminate(
        deduped_df, queries.read_corpus_table(spark, data_dir, "benchmark")
    )
    uncontaminated_df = contamination_df.where("NOT contaminated")
    assert corpus.collect_sorted_rows(clean_df, "doc_id") == corpus.collect_sorted_rows(
        uncontaminated_df, "doc_id"
    )
    assert mixed_df.subtract(clean_df).isEmpty()
    assert mixed_df.count() == pytest.approx(clean_df.count(), rel=0.15)
    assert corpus.collect_sorted_rows(
        sharded_df, *docs_df.columns
    ) == corpus.collect_sorted_rows(mixed_df, "*")
    assert corpus.collect_sorted_rows(sharded_df.select("shard").distinct(), "*") == [
        *zip(range(8))
    ]


@pytest.mark.parametrize(
    "rows", [[], corpus.make_edge_case_documents(0) + [(50, "long " * 50_000)]]
)
def test_stages_pass_through_edge_case_rows_and_conflicting_columns(
    spark, small_dir, rows
):
    docs_df = corpus.create_df(spark, rows).withColumn(
        "source", F.lit(None).cast("string")
    )
    docs_df = input_df = corpus.with_conflicting_columns(
        docs_df, "score", "contaminated", "copy", "_given"
    )
    *upstream_stages, (_, shard_stage) = corpus_pipeline.STAGES
    for _, stage in upstream_stages:
        docs_df = frames.stored(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == input_df.dtypes
    result = corpus.collect_sorted_rows(
        shard_stage(spark, docs_df, small_dir).drop("size", "shard", "slot"), "*"
    )
    assert bool(result) == bool(rows) and set(result) <= set(
        corpus.collect_sorted_rows(input_df, "*")
    )
