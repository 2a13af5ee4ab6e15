"""Tests that streaming results are independent of micro-batch boundaries, restarts and crashes.

The malformed messages and failures are simulated.
"""

import os
import time
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    create_arrow_table,
    time_at,
    create_df,
    make_item,
    make_message,
    messages,
    sum_plan_metric,
    values,
    write_rows,
)
from trendloom import plain_sql, schemas
from trendloom.sinks import keyed_table
from trendloom.sinks.keyed_table import KeyedTable, load_table
from trendloom.sources.files import stream_folder
from trendloom.sources.message_log import (
    RECORD_SCHEMA,
    KafkaLog,
    as_messages,
    resequence_by_time,
)
from trendloom.sources.tables import read_table, table_path
from trendloom.streaming import (
    arrival_order,
    runner,
    sessions,
    windows,
    word_cloud,
)
from trendloom.streaming.lateness import deduplicate_within_batches
from trendloom.streaming.recovery import run_with_two_stops
from trendloom.streaming.runner import TriggerPolicy

RUN_ONCE = TriggerPolicy(interval_ms=None, max_retries=0)
WITH_RETRIES = TriggerPolicy(interval_ms=None, retry_pause_ms=0)
ORDER_INDEPENDENT_QUERIES = {
    "window_stats",
    "stream_negative_alerts",
    "stream_leaderboard",
    "stream_minute_top_topics",
    "stream_topic_sessions",
    "stream_silent_sources",
}


@dataclass
class StreamHarness:
    """Writes files to a streaming job's input directory and restarts the job for each one."""

    spark: object
    folder: Path
    schema: str
    deliveries: int = 0

    def run(self, start_query, rows, trigger_policy=RUN_ONCE):
        input_dir = self.folder / "inbox"
        input_dir.mkdir(exist_ok=True)
        self.deliveries += 1
        table = (
            create_arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        )
        pq.write_table(table, input_dir / f"{self.deliveries}.parquet")
        stream = stream_folder(self.spark, str(input_dir), self.schema)
        start_query(
            stream, progress=f"{self.folder}/progress", pacing=trigger_policy
        ).awaitTermination()


def simulate_crash(*args, **kwargs):
    raise OSError("power cut")


def test_feed_match_is_independent_of_interleaving(spark, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.MESSAGES_SCHEMA)
    message_table = pq.read_table(table_path(odd_dir, "feed_messages"))
    item_table = pq.read_table(table_path(odd_dir, "trend_items"))
    (tmp_path / "items").mkdir()
    item_stream = stream_folder(spark, f"{tmp_path}/items", schemas.ITEMS_SCHEMA)
    start_query = partial(
        windows.start_feed_match, items=item_stream, target=f"{tmp_path}/matches"
    )

    for i, (message_batch, item_batch) in enumerate(
        [(message_table[:900], item_table[:50]), (message_table[900:], item_table[50:])]
    ):
        pq.write_table(item_batch, tmp_path / f"items/{i}.parquet")
        harness.run(start_query, message_batch)
    expected = run_sql(plain_sql.load_statement("stream_two_feed_match"), odd_dir)
    assert_tables_equal(load_table(spark, f"{tmp_path}/matches"), expected)


@pytest.mark.parametrize(
    "job, rows_per_item",
    [
        (sessions.start_topic_waves, 1),
        (partial(windows.start_negative_alerts, min_sightings=1), 10),
    ],
)
def test_drops_late_rows_only_beyond_max_lateness(spark, tmp_path, job, rows_per_item):
    harness = StreamHarness(spark, tmp_path, schemas.ITEMS_SCHEMA)
    start_query = partial(
        job, target=f"{tmp_path}/table", max_lateness=timedelta(hours=1)
    )
    harness.run(start_query, [make_item(1, 0, "bad"), make_item(2, 500, "bad")])
    harness.run(
        start_query,
        [make_item(3, 0, "bad"), make_item(2, 500, "bad"), make_item(4, 470, "bad")],
    )
    counts = values(load_table(spark, f"{tmp_path}/table"), "sightings")
    assert counts == [(1,)] * 3 * rows_per_item


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS seq"
    )
    counts_df = deduplicate_within_batches(skewed_df).selectExpr(
        "count_if(seq = 0)", "count_if(seq > 0)"
    )
    hot_key_count, other_count = counts_df.first()
    assert 1 <= hot_key_count <= 10 and other_count == 40_000


def test_alert_is_retracted_by_later_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.ITEMS_SCHEMA)
    start_query = partial(
        windows.start_negative_alerts, target=f"{tmp_path}/alerts", min_sightings=2
    )
    harness.run(
        start_query, [make_item(1, title="bad", heat="1"), make_item(2, heat="3")]
    )
    assert load_table(spark, f"{tmp_path}/alerts").count() == 10
    harness.run(start_query, [make_item(3, minutes=1, heat="1")])
    assert values(load_table(spark, f"{tmp_path}/alerts"), "window_start") == [
        (time_at(-9),)
    ]


def test_ongoing_source_gap_is_reported_and_corrected_by_late_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.ITEMS_SCHEMA)
    start_query = partial(sessions.start_silences, target=f"{tmp_path}/report")
    harness.run(
        start_query, [make_item(1, minutes=0), make_item(2, minutes=40, source=None)]
    )
    assert values(load_table(spark, f"{tmp_path}/report")) == [
        ("list", time_at(0), None, 2400)
    ]
    harness.run(start_query, [make_item(3, minutes=30)])
    assert values(load_table(spark, f"{tmp_path}/report")) == [
        ("list", time_at(0), time_at(30), 1800)
    ]
    harness.run(start_query, [make_item(4, minutes=15)])
    assert values(load_table(spark, f"{tmp_path}/report")) == []


def test_kafka_records_keep_their_order_within_a_partition(spark):
    positions = [(0, 1), (1, 1), (0, 2), (0, 2**40)]
    schema = RECORD_SCHEMA.removeprefix("seq bigint, ")
    records_df = create_df(
        spark, [(b"k", b"v", *position, time_at(0)) for position in positions], schema
    )
    ordered_rows = values(as_messages(records_df), "seq", "partition_id", "msg_offset")
    assert [row[1:] for row in ordered_rows] == positions


def test_kafka_subscription_options():
    assert KafkaLog(
        "broker.example:9092", "trends", "readers", 1000
    ).stream_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "trends",
        "kafka.group.id": "readers",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_resequence_interleaves_partitions_by_time_not_offset(spark):
    positions = [
        (0, 900, time_at(0)),
        (1, 1, time_at(1)),
        (1, 2, time_at(0)),
        (0, 901, time_at(2)),
    ]
    schema = RECORD_SCHEMA.removeprefix("seq bigint, ")
    records_df = create_df(
        spark, [(b"k", b"v", *position) for position in positions], schema
    )
    ordered_rows = values(resequence_by_time(as_messages(records_df)))
    assert [row[1:4] for row in ordered_rows] == positions


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_backlog_is_processed_in_bounded_batches_oldest_first(spark, tmp_path):
    for seq in range(5):
        path = tmp_path / f"inbox/{9 - seq}.parquet"
        write_rows([make_message(seq)], schemas.MESSAGES_SCHEMA, path)
        backdate(path, 50 - 10 * seq)
    stream = stream_folder(
        spark, f"{tmp_path}/inbox", "seq bigint", path.stat().st_size * 5 // 2
    )
    batches = []
    query = runner.start_foreach_batch(
        stream, lambda df, _: batches.append(values(df)), tmp_path, RUN_ONCE
    )
    query.awaitTermination()
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,)]]


@pytest.mark.parametrize(
    "job",
    [
        arrival_order.start_late_rows,
        arrival_order.start_rank_jumps,
        sessions.start_topic_waves,
    ],
)
def test_small_batch_scans_small_fraction_of_state(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(keyed_table, "_PAGE_BYTES", 1000)
    harness = StreamHarness(spark, tmp_path, schemas.ITEMS_SCHEMA)
    original_lookup = KeyedTable.lookup
    rows_scanned = []

    def start_query(stream, progress, pacing):
        return job(stream, f"{tmp_path}/result", progress, pacing=pacing)

    def spy_lookup(table, keys_df):
        rows_scanned.append(
            sum_plan_metric(original_lookup(table, keys_df), "Scan parquet")
        )
        return original_lookup(table, keys_df)

    harness.run(
        start_query, [make_item(seq, title=f"topic {seq}") for seq in range(100_000)]
    )
    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    harness.run(
        start_query, [make_item(100_000 + seq, 1, f"topic {seq}") for seq in range(2)]
    )
    assert 0 < sum(rows_scanned) <= 10_000


def test_stored_word_summary_size_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    monkeypatch.setattr(word_cloud, "RESOLUTION", 20)
    for batch in range(10):
        rows = [make_item(0, title=f"word{batch}_{n}") for n in range(10)]
        write_rows(rows, schemas.ITEMS_SCHEMA, tmp_path / f"inbox/{batch}.parquet")
    stream = stream_folder(
        spark, f"{tmp_path}/inbox", schemas.ITEMS_SCHEMA, batch_bytes=1
    )
    word_cloud.start_word_summaries(
        stream, f"{tmp_path}/t", tmp_path, RUN_ONCE
    ).awaitTermination()
    unused_folders = KeyedTable(spark, f"{tmp_path}/t").unused_folders()
    active_folders = [
        folder
        for folder in (tmp_path / "t/data").iterdir()
        if str(folder) not in unused_folders
    ]
    assert sum(pq.read_table(folder).num_rows for folder in active_folders) <= 25


def test_window_stats_with_custom_window_duration(spark, tmp_path):
    start_query = partial(
        windows.start_window_stats, target=f"{tmp_path}/stats", window_ms=2500
    )
    message_rows = [
        make_message(second, first_crawled=second) for second in range(1, 6)
    ]
    StreamHarness(spark, tmp_path, schemas.MESSAGES_SCHEMA).run(
        start_query, message_rows
    )
    stats = values(load_table(spark, f"{tmp_path}/stats"), "window_start", "messages")
    assert stats == [(0, 2), (2500, 2), (5000, 1)]
