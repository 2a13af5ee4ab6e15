import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm import corpus
from trendloom.llm import simhash


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_roots(fingerprints):
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(fingerprints), 2)
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]
    return corpus.reference_component_roots(len(fingerprints), edges)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    base_docs = [corpus.random_text(rng, 150).split() for _ in range(12)]
    rows = [(0, corpus.random_text(rng, 70_000))]
    for doc_id in range(1, 150):
        words = list(rng.choice(base_docs))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(150)] = corpus.make_word(doc_id).upper()
        rows.append((doc_id, rng.choice([" ", "\x0b\n"]).join(words)))
    return (
        rows
        + corpus.make_edge_case_documents(200)
        + [(None, "the only text of its kind")]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    flips = np.fromiter(
        map(sum, combinations([1 << b for b in range(64)], radius)), np.uint64
    )
    assert np.logical_or.reduce([flips & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_near_duplicate_groups_match_brute_force(spark, docs):
    ids = [row[0] for row in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    expected = zip(
        ids,
        fingerprints,
        corpus.min_ids_by_component(ids, reference_roots(fingerprints)),
    )
    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), "fingerprint"
    )
    assert corpus.collect_sorted_rows(
        simhash.near_duplicate_groups(input_df), "*"
    ) == corpus.sort_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, docs):
    roots = reference_roots([reference_fingerprint(text) for _, text in docs])
    min_id_by_root = dict(
        zip(roots, corpus.min_ids_by_component([row[0] for row in docs], roots))
    )
    input_df = corpus.with_conflicting_columns(corpus.create_df(spark, docs))
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    actual = [
        (roots[docs.index(row)], row[0])
        for row in corpus.collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert sorted(actual) == sorted(min_id_by_root.items())


def test_large_cluster_is_tiled_and_yields_sparse_edges(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 16)
    rng = random.Random(5)
    fingerprints = list(
        {-1 ^ sum(1 << b for b in rng.sample(range(63), k)) for k in [2, 2, 7] * 300}
    )
    fingerprints_df = corpus.create_df(
        spark, zip(fingerprints), pa.schema([("fingerprint", pa.int64())])
    )
    edges = corpus.collect_sorted_rows(
        simhash.connecting_links(fingerprints_df, 4), "one", "other"
    )
    indexed_edges = [
        (fingerprints.index(src), fingerprints.index(dst)) for src, dst in edges
    ]
    assert corpus.reference_component_roots(
        len(fingerprints), indexed_edges
    ) == reference_roots(fingerprints)
    assert len(edges) < 8 * len(fingerprints)


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(corpus.create_df(spark, [])).count() == 0
