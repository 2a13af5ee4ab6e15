"""Tests for sketch error bounds and the convergence of iterative algorithms to exact solutions."""

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.rows import create_df, make_item, items, values
from trendloom import plain_sql
from trendloom.analytics import queries, sketches, spread
from trendloom.plans.page_rank import page_rank
from trendloom.streaming.queries import approx_word_cloud


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_dir):
    return odd_dir if request.param == "odd" else sample_dir(0.01)


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(plain_sql.expand_placeholders(sql), data_dir).to_pylist()
    ]


def test_approx_distinct_topics_within_error_bound(spark, data_dir):
    sql = """SELECT @crawl_day_value AS d, source, count(*) AS n, count(DISTINCT title) AS titles
        FROM trend_items WHERE source IS NOT NULL AND title IS NOT NULL GROUP BY CUBE (d, source)"""
    exact_counts = {row[:3]: row[3] for row in run_reference_sql(sql, data_dir)}
    estimates = {
        row[:3]: row[3]
        for row in values(queries.approx_distinct_topics(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_empty_title_counts_as_distinct_topic(spark):
    sketches_df = sketches.build_title_sketches(items(spark, [make_item(1, title="")]))
    assert (
        values(sketches.estimate_distinct_titles(sketches_df), "titles") == [(1,)] * 4
    )


@pytest.mark.parametrize("scale", [0.001, 0.1])
def test_approx_heat_quantiles_within_rank_error_bound(spark, sample_dir, scale):
    sql = """SELECT @crawl_day_value AS d, @label_value AS l, list_sort(list(@heat_value)) AS heats
        FROM trend_items WHERE @heat_value > 0 GROUP BY d, l"""
    sorted_heats = {
        row[:2]: row[2] for row in run_reference_sql(sql, sample_dir(scale))
    }
    estimates = values(queries.approx_heat_quantiles(spark, sample_dir(scale)))
    group_sizes = {group: len(heats) for group, heats in sorted_heats.items()}
    assert {row[:2]: row[2] for row in estimates} == group_sizes
    for day, label, n, *quantiles in estimates:
        for probability, heat in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = sorted_heats[day, label].index(heat) + 1
            max_rank = min_rank + sorted_heats[day, label].count(heat) - 1
            assert min_rank - n / 1000 - 1 <= probability * n <= max_rank + n / 1000 + 1


def test_quantiles_preserve_precision_of_large_heat_values(spark):
    large_heat = 2**62 + 1
    estimates_df = sketches.estimate_heat_quantiles(
        items(spark, [make_item(1, heat=str(large_heat))])
    )
    assert values(estimates_df, "p50", "p99") == [(large_heat, large_heat)]


def assert_close_word_cloud(word_cloud_df, data_dir):
    sql = """SELECT d, term, n, count(*) AS seen FROM (
            SELECT @crawl_day_value AS d, count(*) OVER (PARTITION BY d) AS n,
                unnest(@title_terms) AS term
            FROM trend_items WHERE title IS NOT NULL) GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_reference_sql(sql, data_dir)}
    rows = values(word_cloud_df, "crawl_day", "term", "day_rows", "sightings")
    estimates = {row[:3]: row[3] for row in rows}
    assert {key for key, count in exact_counts.items() if 100 * count >= key[2]} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert 200 * exact_counts[key] >= key[2]
        assert 0 <= exact_counts[key] - estimate <= key[2] / 400


def test_approx_word_cloud_within_error_bound(spark, data_dir):
    assert_close_word_cloud(approx_word_cloud(spark, data_dir), data_dir)


def exact_page_rank(adjacency: np.ndarray) -> np.ndarray:
    n = len(adjacency)
    weights = np.where(adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n))


def test_source_influence_matches_exact_page_rank(spark, data_dir):
    sql = """SELECT source,
            first_value(source) OVER (PARTITION BY title ORDER BY min(crawled_at), source)
        FROM @listed_items GROUP BY title, source"""
    edges = run_reference_sql(sql, data_dir)
    sources = sorted({source for source, _ in edges})
    adjacency = np.array(
        [[edges.count((a, b)) * (a != b) for b in sources] for a in sources]
    )
    result = values(queries.source_influence(spark, data_dir))
    assert [row[:3] for row in result] == list(
        zip(sources, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in result] == pytest.approx(
        exact_page_rank(adjacency), abs=1e-8
    )


def test_dangling_nodes_distribute_influence_uniformly(spark):
    rows = [
        make_item(1, 0, source="a"),
        make_item(2, 1, source="b"),
        make_item(3, title="other", source="c"),
    ]
    result = values(spread.compute_influence(items(spark, rows)), "source", "influence")
    expected = exact_page_rank(np.array([[0, 0, 0], [1, 0, 0], [0, 0, 0]]))
    assert [influence for _, influence in result] == pytest.approx(expected, abs=1e-8)


def test_page_rank_converges_on_sparsely_connected_clusters(spark):
    weights = np.kron(
        np.eye(5), np.random.default_rng(1).integers(1, 50, (12, 12))
    ).astype(int)
    weights[np.arange(0, 48, 12), np.arange(12, 60, 12)] = 1
    weights[7] = 0
    rows = [(a, b, weights[a, b], weights[a].sum()) for a, b in zip(*weights.nonzero())]
    edges_df = create_df(
        spark, rows, "node bigint, target bigint, weight bigint, total bigint"
    )
    ranks_df = page_rank(
        spark.range(60).toDF("node"),
        edges_df.selectExpr("node", "target", "weight / total AS share"),
        damping=0.85,
        tolerance=1e-7,
    )
    assert (
        np.abs([rank for _, rank in values(ranks_df)] - exact_page_rank(weights)).sum()
        < 1e-7
    )


def test_polarity_propagation_matches_exact_solution(spark, data_dir):
    sql = """SELECT title, @score_value AS score, @title_terms AS terms
        FROM trend_items WHERE title IS NOT NULL GROUP BY title ORDER BY title"""
    titles, scores, terms = zip(*run_reference_sql(sql, data_dir))
    vocabulary = set().union(*terms)
    incidence = np.array(
        [
            [term in title_terms for term in vocabulary]
            for title_terms in map(set, terms)
        ],
        dtype=float,
    )
    incidence = incidence[:, incidence.sum(axis=0) > 1]
    scores = np.array(scores)
    term_counts = incidence.sum(axis=1)
    is_unclamped = (scores == 0) & (term_counts > 0)
    transition_matrix = (incidence / np.maximum(term_counts, 1)[:, None]) @ (
        incidence / incidence.sum(axis=0)
    ).T
    system = np.eye(len(titles)) - 0.8 * transition_matrix * is_unclamped[:, None]
    expected = np.linalg.solve(system, np.where(is_unclamped, 0.1, (scores + 1) / 2))

    result = values(queries.polarity_propagation(spark, data_dir))
    assert [row[:2] for row in result] == list(zip(titles, scores))
    assert [row[2] for row in result] == pytest.approx(expected, abs=1e-8)
