"""Tests for query plans and skew: hot keys must not change results or end up in a single task."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import create_df, make_item, items, count_shuffled_rows, values
from trendloom.analytics import co_trending, overlap
from trendloom.analytics.overlap import find_similar_sources
from trendloom.catalog import QUERIES
from trendloom.operators.decode import parse_messages
from trendloom.operators.enrich import enrich
from trendloom.plans.components import connected_components
from trendloom.plans.ordered import (
    previous_value,
    running_count,
    running_min,
    with_running_aggregates,
    with_blocks,
)
from trendloom.plans.partitioning import join_null_safe, tiled_join
from trendloom.plans.similar_sets import connecting_pairs, similar_pairs
from trendloom.plans.workspace import cached, materialize
from trendloom.session import temporary_settings
from trendloom.sources.tables import read_table

MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_term_sets_df(spark, term_sets):
    rows = [(set_id, " ".join(terms)) for set_id, terms in enumerate(term_sets)]
    df = create_df(spark, rows, "set_id bigint, terms string")
    return df.withColumn("terms", F.split("terms", " "))


def test_parse_and_enrich_run_in_single_jvm_stage(spark, odd_dir, plan_of):
    df = enrich(
        parse_messages(read_table(spark, odd_dir, "feed_messages")).filter(
            "rank_num > 0"
        )
    )
    plan = plan_of(df)
    assert "Exchange" not in plan and "Python" not in plan
    # Every message is parsed once, with a conditional second parse for ambiguous ones.
    assert plan.count("from_json(") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["daily_top_topics"](spark, odd_dir))
    assert "GreaterThan(rank_num,0)" in plan and "first_crawled" not in plan
    assert "10, Partial" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_small_cached_df_is_coalesced_and_preserves_partitioning(spark, plan_of):
    df = spark.range(1000).withColumn("key", F.col("id") % 50)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        with cached(df.repartition("key")) as partitioned_df:
            assert len(materialize(partitioned_df).inputFiles()) == 1
            totals_df = partitioned_df.select(
                F.sum("id").over(Window.partitionBy("key"))
            )
            assert len(totals_df.collect()) == 1000
            assert "ENSURE_REQUIREMENTS" not in plan_of(totals_df)


def test_running_aggregates_split_hot_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id", "id * id AS seq")
    with temporary_settings(spark, MANY_TASKS_CONF):
        preceding_aggs = {"position": running_count()}
        following_aggs = {"next": running_min(F.col("id"))}
        result_df = with_running_aggregates(
            with_blocks(df, "seq"), ["key"], ["seq"], preceding_aggs, following_aggs
        )
        assert max_partition_share(result_df.filter("position > 0 AND next > 0")) < 0.25
        expected = [
            (n, n or None, n + 1 if n < 19_999 else None) for n in range(20_000)
        ]
        assert values(result_df, "id", "position", "next") == expected


def test_running_aggregates_resume_from_previous_state(spark):
    # Key "a" skips a block, and its second value is null.
    rows = [
        ("a", 0, 1, 10),
        ("a", 0, 2, None),
        ("a", 2, 5, 50),
        ("a", 3, 6, 60),
        (None, 1, 3, 30),
    ]
    df = create_df(spark, rows, "key string, block int, seq int, value int")
    state_df = create_df(
        spark, [("a", 7, 100), ("gone", 1, 1)], "key string, last int, count bigint"
    )
    preceding_aggs = {"last": previous_value(F.col("value")), "count": running_count()}
    result_df = with_running_aggregates(
        df, ["key"], ["seq"], preceding_aggs, carried=state_df
    )
    expected = [
        (1, 7, 100),
        (2, 10, 101),
        (3, None, None),
        (5, None, 102),
        (6, 50, 103),
    ]
    assert values(result_df, "seq", "last", "count") == expected


def test_null_safe_join_splits_hot_key(spark, plan_of):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, MANY_TASKS_CONF | low_skew_threshold_conf):
        joined_df = join_null_safe(
            df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        counts_df = joined_df.filter("id < last").groupBy("key").count()
        assert counts_df.collect() == [(None, 29_999)]
    assert "skew=true" in plan_of(counts_df)


def test_tiled_join_splits_hot_key(spark):
    df = spark.range(1500).withColumn("key", F.col("id") - F.col("id"))
    with temporary_settings(spark, MANY_TASKS_CONF):
        pairs_df = tiled_join(df, ["key"], "id", left=F.col("id") < 1000)
        assert max_partition_share(pairs_df) < 0.3
        counts = pairs_df.select(F.count("*"), F.count_distinct("a.id", "b.id")).first()
        assert counts == (1_500_000, 1_500_000)


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(2).sample(range(600), 600)
    chains = nodes[:500], nodes[500:]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = create_df(spark, edges, "a bigint, b bigint")
    expected = sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
    assert values(connected_components(edges_df, "a", "b")) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(9, 10)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    sizes = rng.choices([1, 2, 3, 5, 12, 24, 25, 40, 41, 66], k=250)
    term_sets = list(
        {frozenset(map(str, rng.sample(range(size + 4), size))) for size in sizes}
    )
    expected = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(term_sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert (
        values(similar_pairs(create_term_sets_df(spark, term_sets), threshold))
        == expected
    )


def test_near_duplicate_cluster_is_connected_by_few_edges(spark):
    near_duplicates = [[*"abcdefgh", f"n{number}"] for number in range(2000)]
    borderline_set = [*"abcde", "n7", "x"]
    unmatched_set = [*"abcde", "y", "z"]
    term_sets_df = create_term_sets_df(
        spark, [*near_duplicates, borderline_set, unmatched_set]
    )
    edges_df = materialize(connecting_pairs(term_sets_df, Fraction(3, 5)))
    assert edges_df.count() < 3 * len(near_duplicates)
    components_df = connected_components(edges_df, "id_a", "id_b")
    assert values(components_df) == [(node, 0) for node in range(1, 2001)]


def test_pruning_frequent_titles_preserves_similar_source_pairs(spark):
    rng = random.Random(5)

    def sample_titles():
        return {str(int(rng.paretovariate(0.3))) for _ in range(rng.randrange(80))}

    titles_by_source = {
        f"list {n:02}": {"everywhere", *sample_titles()} for n in range(40)
    }
    rows = [
        make_item(0, title=title, source=source)
        for source, titles in titles_by_source.items()
        for title in titles
    ]
    expected = [
        (source_a, source_b, len(a & b), len(a | b))
        for (source_a, a), (source_b, b) in combinations(titles_by_source.items(), 2)
        if 10 * len(a & b) >= len(a | b)
    ]
    assert (
        values(
            find_similar_sources(items(spark, rows), wide_reach=2).drop("similarity")
        )
        == expected
    )


def test_top_partners_handles_many_titles_with_identical_crawl_sets(spark):
    titles = [f"{n:04}" for n in range(3000)]
    rows = [
        make_item(0, minutes=crawl, title=title)
        for crawl in range(5)
        for title in titles
    ]
    rows += [make_item(0, minutes=crawl, title="longer") for crawl in range(10)]
    expected = [
        (title, rank, partner, 5, 0.5 if title == "longer" else 1.0)
        for title in [*titles, "longer"]
        for rank, partner in enumerate(
            [other for other in titles[:6] if other != title][:5], 1
        )
    ]
    assert values(co_trending.find_top_partners(items(spark, rows))) == expected


def reference_top_partners(crawls):
    crawl_ids_by_title = defaultdict(set)
    for crawl_id, titles in enumerate(crawls):
        for title in titles:
            crawl_ids_by_title[title].add(crawl_id)
    frequent_titles = {
        title: ids for title, ids in sorted(crawl_ids_by_title.items()) if len(ids) >= 5
    }
    for title, ids in frequent_titles.items():
        candidates = sorted(
            (
                -len(ids & partner_ids) / len(ids | partner_ids),
                -len(ids & partner_ids),
                partner,
            )
            for partner, partner_ids in frequent_titles.items()
            if partner != title and len(ids & partner_ids) >= 5
        )
        for rank, (neg_jaccard, neg_shared_count, partner) in enumerate(
            candidates[:5], 1
        ):
            yield title, rank, partner, -neg_shared_count, -neg_jaccard


def create_crawl_items_df(spark, crawls):
    rows = [
        make_item(0, minute, title)
        for minute, titles in enumerate(crawls)
        for title in titles
    ]
    return items(spark, rows)


def test_pruning_oversized_crawls_preserves_top_partners(spark):
    rng = random.Random(6)
    titles = [f"{n:03}" for n in range(600)]
    crawls = [rng.sample(titles, rng.randint(260, 300)) for _ in range(7)]
    crawls += [rng.sample(titles[:80], 12) for _ in range(70)]
    rng.shuffle(crawls)
    partners_df = co_trending.find_top_partners(create_crawl_items_df(spark, crawls))
    assert values(partners_df) == list(reference_top_partners(crawls))


def test_crawl_with_all_topics_adds_no_candidate_pairs(spark, monkeypatch):
    title_pairs = [[f"{n:03} a", f"{n:03} b"] for n in range(400)]
    crawls = [*(title_pairs * 4), [title for pair in title_pairs for title in pair]]
    original_fn = co_trending._meetings
    pair_counts = []

    def spy_candidate_pairs(masks):
        pair_counts.append(original_fn(masks).count())
        return original_fn(masks)

    monkeypatch.setattr(co_trending, "_meetings", spy_candidate_pairs)
    partners_df = co_trending.find_top_partners(create_crawl_items_df(spark, crawls))
    assert values(partners_df) == list(reference_top_partners(crawls))
    assert pair_counts == [len(title_pairs)]


def test_titles_shared_by_all_sources_add_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def spy_tiled_join(*args, **kwargs):
        pairs_df = tiled_join(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlap, "tiled_join", spy_tiled_join)
    rows = [
        make_item(
            0, title=f"common {n}" if n < 15 else f"{source} {n}", source=str(source)
        )
        for source in range(600)
        for n in range(100)
    ]
    assert values(find_similar_sources(items(spark, rows))) == []
    assert pair_counts == [0]


def test_title_pairs_from_large_crawls_are_not_shuffled(spark):
    rng = random.Random(7)
    titles = [f"{n:04}" for n in range(1500)]
    crawls = [rng.sample(titles, 750) for _ in range(20)]
    partners_df = co_trending.find_top_partners(create_crawl_items_df(spark, crawls))
    assert count_shuffled_rows(partners_df) < 1500 * 1499 / 2 / 5
    assert values(partners_df) == list(reference_top_partners(crawls))
