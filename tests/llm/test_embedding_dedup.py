import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from trendloom.llm import embedding_dedup
from trendloom.llm.embedding_dedup import link_embeddings

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
)
RESULT_COLUMNS = ["n_links", "component_id", "kept"]


def is_linked(left, right):
    values = [*(left or [None]), *(right or [None])]
    if None in values or not all(map(math.isfinite, values)) or len(left) != len(right):
        return False
    norms = math.hypot(*left), math.hypot(*right)
    return (
        all(norms)
        and np.dot(np.divide(left, norms[0]), np.divide(right, norms[1])) >= 0.95
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_degrees(spark, vectors, **options):
    linked_df = link_embeddings(
        corpus.create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), **options
    )
    return (
        linked_df.select("vec_id", "n_links")
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )


def reference_degrees(vectors, threshold=0.95):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= threshold).sum(
        axis=1
    ) - 1


def test_links_match_brute_force_when_all_cells_are_probed(spark):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(8, 6))
    points = centroids[rng.integers(0, 8, 200)] + rng.normal(0, 0.3, (200, 6))
    rows = list(enumerate(points.tolist()))
    base = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [None, *base[1:]],
        [math.nan] * 6,
        [math.inf] * 6,
    ]
    edge_cases += [
        base,
        [1e300 * value for value in base],
        base[:3],
        base[:3],
        [*base, 0.0],
    ]
    rows += [
        *enumerate(edge_cases, 300),
        rows[5],
        (None, rows[6][1]),
        (None, [1.0]),
        (None, None),
    ]

    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(rows), 2)
        if is_linked(a[1], b[1])
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    min_ids = corpus.min_ids_by_component(
        ids, corpus.reference_component_roots(len(rows), edges)
    )
    expected = [
        (i, int(n), min_id, i == min_id) for i, n, min_id in zip(ids, degrees, min_ids)
    ]

    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, VECTOR_SCHEMA), *RESULT_COLUMNS
    )
    linked_df = link_embeddings(input_df, cells=4, probes=4, tile_side=30)
    assert corpus.collect_sorted_rows(
        linked_df, "vec_id", *RESULT_COLUMNS
    ) == corpus.sort_rows(expected)
    corpus.assert_passthrough_columns_unchanged(linked_df)


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(8)
    bases = normalize_rows(rng.normal(size=(10_000, 64)))
    noise = rng.normal(size=(10_000, 64))
    orthogonal = normalize_rows(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.950001], [0.949999]], 5000, axis=0)
    vectors = np.vstack([bases, cosines * bases + np.sqrt(1 - cosines**2) * orthogonal])

    linked_df = link_embeddings(
        corpus.create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    degrees = (
        linked_df.select("vec_id", "n_links")
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert list(degrees[:10_000]) == list(degrees[10_000:])
    assert degrees.max() == 1 and degrees[5000:10_000].sum() == 0
    assert degrees[:5000].mean() > 0.97


@pytest.mark.parametrize("spread", [0.1, 0.23])
def test_finds_all_links_in_large_near_duplicate_cluster(spark, spread):
    vectors = np.random.default_rng(9).normal(size=(4500, 64))
    vectors[:1500] = 1 + spread * vectors[:1500]
    np.testing.assert_array_equal(
        compute_degrees(spark, vectors), reference_degrees(vectors)
    )


def test_prunes_distant_cells_without_losing_links(spark, monkeypatch):
    tile_ratios = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(blocks_df):
        tile_ratios.append(
            original_tiles(blocks_df).count() / math.comb(blocks_df.count() + 1, 2)
        )
        return original_tiles(blocks_df)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    vectors = np.random.default_rng(10).normal(size=(1000, 3))
    degrees = compute_degrees(spark, vectors, tile_side=10)
    np.testing.assert_array_equal(degrees, reference_degrees(vectors))
    assert tile_ratios[0] < 0.3


def test_handles_inputs_without_candidate_pairs(spark):
    assert link_embeddings(corpus.create_df(spark, [], VECTOR_SCHEMA)).count() == 0
    linked_df = link_embeddings(
        corpus.create_df(spark, [(1, None), (2, [1.0, 2.0])], VECTOR_SCHEMA)
    )
    assert corpus.collect_sorted_rows(linked_df, "vec_id", *RESULT_COLUMNS) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
