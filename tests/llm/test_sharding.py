import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from trendloom.llm import sharding
from trendloom.llm.bin_packing import best_fit_decreasing, find_bin_capacity
from trendloom.llm.sharding import assign_shards, write_shards

SIZES = st.lists(st.integers(1, 60), max_size=120)


def reference_bin_packing(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def group_sizes_by_shard(sharded_df):
    """Return each shard's group sizes in descending order.

    Also asserts that row sizes are correct, slots are contiguous and no group spans shards.
    """
    shards = defaultdict(Counter)
    slots = defaultdict(list)
    for text, size, shard, slot in corpus.collect_sorted_rows(
        sharded_df, "text", "size", "shard", "slot"
    ):
        assert size == len((text or "").encode()) + 1
        shards[shard][text or ""] += size
        slots[shard].append(slot)
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )
    assert sum(map(len, shards.values())) == len(set().union(*shards.values()))
    return [
        sorted(shards[shard].values(), reverse=True) for shard in range(len(shards))
    ]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(14)
    texts = [corpus.random_text(rng, rng.choice([1, 2, 30, 200])) for _ in range(400)]
    return [
        *enumerate(rng.choices(texts, k=700)),
        *corpus.make_edge_case_documents(1000),
    ]


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 100))
def test_best_fit_decreasing_matches_reference(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(Counter(sizes), capacity):
        bins[run.bin] += [run.size] * (run.last - run.first + 1)
    assert list(bins.values()) == reference_bin_packing(sizes, capacity)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 8))
def test_find_bin_capacity_respects_bin_limit(sizes, max_bins):
    assert (
        len(reference_bin_packing(sizes, find_bin_capacity(Counter(sizes), max_bins)))
        <= max_bins
    )


def test_tree_stays_shallow_when_bins_are_inserted_in_order():
    runs = best_fit_decreasing(dict.fromkeys(range(1, 20_001), 1), 20_001)
    assert max(run.bin for run in runs) == 9999


def test_shard_assignment_matches_reference_bin_packing(spark, docs, monkeypatch):
    monkeypatch.setattr(sharding, "_PAGE", 4)
    group_sizes = Counter()
    for _, text in docs:
        group_sizes[text or ""] += len((text or "").encode()) + 1
    input_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, docs), "size", "Shard", "slot"
    )
    sharded_df = assign_shards(input_df, capacity=5000)
    assert group_sizes_by_shard(sharded_df) == reference_bin_packing(
        group_sizes.values(), 5000
    )
    corpus.assert_passthrough_columns_unchanged(sharded_df)


@pytest.mark.parametrize("hot_copies", [0, 400])
def test_fixed_shard_count_balances_shards_except_oversized_groups(
    spark, docs, hot_copies
):
    rows = docs + [(2000 + i, "hot " * 100) for i in range(hot_copies)]
    sharded_df = assign_shards(corpus.create_df(spark, rows), shard_count=8)
    shard_sizes = [sum(sizes) for sizes in group_sizes_by_shard(sharded_df)]
    regular_sizes = shard_sizes[1:] if hot_copies else shard_sizes
    assert len(shard_sizes) == 8 and max(regular_sizes) < 1.01 * min(regular_sizes)


def test_duplicate_rows_are_shuffled_within_shard(spark):
    df = corpus.create_df(spark, [(1, "one"), (2, "two")] * 200)
    assert (
        30
        < assign_shards(df, shard_count=1).filter("slot < 100 AND doc_id = 1").count()
        < 70
    )


def test_written_shards_are_in_slot_order(spark, docs, tmp_path):
    write_shards(
        assign_shards(corpus.create_df(spark, docs), shard_count=2),
        f"{tmp_path}/shards",
    )
    shards = [pq.read_table(f"{tmp_path}/shards/shard={shard}") for shard in range(2)]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum(map(len, shards)) == len(docs)


def test_handles_empty_input_and_rejects_conflicting_limits(spark):
    assert assign_shards(corpus.create_df(spark, []), shard_count=8).count() == 0
    with pytest.raises(ValueError):
        assign_shards(corpus.create_df(spark, []), capacity=10, shard_count=8)
