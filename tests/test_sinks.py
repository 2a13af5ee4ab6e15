"""Tests for the keyed table sink and write retries."""

import pytest
from pyspark.sql import functions as F

from tests.rows import time_at, create_df, sum_plan_metric, count_shuffled_rows, values
from trendloom.session import temporary_settings
from trendloom.sinks import keyed_table
from trendloom.sinks.keyed_table import KeyedTable, TableLayout, load_table, save_table
from trendloom.sinks.retry import with_retries
from trendloom.streaming import runner

PAIRS_LAYOUT = TableLayout("name string, n bigint", keys=["name"])


def with_failing_rows(df):
    error_expr = F.when(F.col("n") >= 0, F.raise_error("disk full")).otherwise(0)
    return df.union(df.withColumn("n", error_expr))


def test_column_merge_rules_are_preserved_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    schema = "name string, first bigint, last bigint, total bigint, peak bigint"
    layout = TableLayout(
        schema, ["name"], ["first"], add_up=["total"], keep_greatest=["peak"]
    )
    table = KeyedTable(spark, tmp_path, layout)
    for batch_id, n in enumerate([None, 9, 2, 3, 4, 5]):
        rows = [(None, n, n, n, n), (str(batch_id % 2), n, n, n, n)]
        table.upsert(create_df(spark, rows, schema), str(batch_id))

    expected = [(None, None, 5, 23, 9), ("0", None, 4, 6, 4), ("1", 9, 5, 17, 9)]
    assert values(load_table(spark, tmp_path)) == expected
    assert len(table.unused_folders()) == 4
    assert values(table.read(version=2), "total") == [(None,), (9,), (9,)]


def test_deleted_keys_stay_deleted_until_reinserted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    table = KeyedTable(spark, tmp_path, PAIRS_LAYOUT)
    table.replace(create_df(spark, [("a", 1), ("b", 1), ("c", 1)], PAIRS_LAYOUT.schema))
    table.upsert(
        create_df(spark, [("a", 2)], PAIRS_LAYOUT.schema), "one", replacing=table.read()
    )
    assert values(table.read()) == [("a", 2)]
    table.upsert(create_df(spark, [("b", 3)], PAIRS_LAYOUT.schema), "two")
    assert values(table.read()) == [("a", 2), ("b", 3)]


def test_upsert_is_idempotent_for_replayed_batch(spark, tmp_path):
    layout = TableLayout(PAIRS_LAYOUT.schema, ["name"], add_up=["n"])
    for batch_id in ("one", "two", "two"):
        KeyedTable(spark, tmp_path, layout).upsert(
            create_df(spark, [("a", 1)], PAIRS_LAYOUT.schema), batch_id
        )
    assert values(load_table(spark, tmp_path)) == [("a", 2)]


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, TableLayout(PAIRS_LAYOUT.schema, ["name"], add_up=["n"])
    )
    df = create_df(spark, [("a", 1)], PAIRS_LAYOUT.schema)
    table.upsert(df, "one")
    table.upsert(df, "two")
    table.compact()
    KeyedTable(spark, tmp_path).upsert(df, "two")
    assert values(load_table(spark, tmp_path)) == [("a", 2)]
    assert len(table.unused_folders()) == 2


def test_timestamp_lookup_is_pushed_down_to_file_scan(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_FEW_PAGES", 0)
    layout = TableLayout(
        "time timestamp, n bigint", keys=["time"], looked_up_by=["time"]
    )
    table = KeyedTable(spark, tmp_path, layout)
    for n in (1, 2):
        table.upsert(
            create_df(
                spark, [(time_at(minute), n) for minute in range(5)], layout.schema
            ),
            str(n),
        )

    result_df = table.lookup(
        create_df(spark, [(time_at(1),), (time_at(3),)], "time timestamp")
    )
    result_df.explain("formatted")
    assert "GreaterThanOrEqual(time" in capsys.readouterr().out
    assert values(result_df) == [(time_at(1), 2), (time_at(3), 2)]
    assert values(table.lookup(create_df(spark, [], "time timestamp"))) == []


def create_pairs_df(spark, num_rows, n):
    return spark.range(num_rows).selectExpr("md5(string(id)) AS name", f"{n}L AS n")


def test_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    table = KeyedTable(
        spark,
        tmp_path,
        TableLayout(PAIRS_LAYOUT.schema, ["name"], looked_up_by=["name"]),
    )
    table.replace(create_pairs_df(spark, 500_000, 1))
    table.upsert(create_pairs_df(spark, 2, 2), "one")
    result_df = table.lookup(create_pairs_df(spark, 25, 0))
    assert sum_plan_metric(result_df, "Scan parquet") < 500_000 / 15
    assert values(result_df, "n") == [(1,)] * 23 + [(2,)] * 2
    assert table.lookup(create_pairs_df(spark, 20_000, 0)).count() == 20_000
    assert table.lookup(create_pairs_df(spark, 0, 0)).count() == 0


def test_lookup_handles_largest_pushdown_filters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_PAGE_BYTES", 1)
    table = KeyedTable(
        spark,
        tmp_path,
        TableLayout(PAIRS_LAYOUT.schema, ["name"], looked_up_by=["name"]),
    )
    table.replace(create_pairs_df(spark, 50_000, 1))
    with temporary_settings(spark, runner._LOOKUP_PUSHDOWN_SETTINGS):
        assert table.lookup(create_pairs_df(spark, 25_000, 0)).count() == 25_000


def test_read_after_small_upsert_does_not_shuffle_base_data(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIRS_LAYOUT)
    table.replace(create_pairs_df(spark, 100_000, 1))
    table.upsert(
        create_pairs_df(spark, 3, 10), "one", replacing=create_pairs_df(spark, 5, 0)
    )
    table.upsert(create_df(spark, [(None, 100)], PAIRS_LAYOUT.schema), "two")
    assert count_shuffled_rows(table.read()) < 100
    assert values(table.read().groupBy("n").count()) == [(1, 99_995), (10, 3), (100, 1)]


def test_table_rejects_mismatched_key_columns(spark, tmp_path):
    df = create_df(spark, [("a", 1)], PAIRS_LAYOUT.schema)
    KeyedTable(spark, tmp_path, PAIRS_LAYOUT).upsert(df, "one")
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, tmp_path, TableLayout(PAIRS_LAYOUT.schema, ["n"])).upsert(
            df, "two"
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    saved_df = save_table(create_df(spark, [("a", 1)], PAIRS_LAYOUT.schema), tmp_path)
    with pytest.raises(Exception, match="disk full"):
        save_table(with_failing_rows(saved_df), tmp_path)
    assert values(load_table(spark, tmp_path)) == [("a", 1)]
    assert values(save_table(saved_df.withColumn("n", F.col("n") + 1), tmp_path)) == [
        ("a", 2)
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = KeyedTable(spark, tmp_path, PAIRS_LAYOUT)
    second_writer = KeyedTable(spark, tmp_path, PAIRS_LAYOUT)
    first_writer.upsert(create_df(spark, [("a", 1)], PAIRS_LAYOUT.schema), "one")
    with pytest.raises(FileExistsError):
        second_writer.upsert(create_df(spark, [("a", 2)], PAIRS_LAYOUT.schema), "other")
    assert values(load_table(spark, tmp_path)) == [("a", 1)]


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, tmp_path)


@pytest.mark.parametrize("failures, calls", [(0, 1), (3, 4), (4, 4)])
def test_retries_are_bounded(failures, calls):
    attempts = []

    def write():
        attempts.append(None)
        if len(attempts) <= failures:
            raise OSError

    if failures < calls:
        with_retries(write, max_retries=3, pause_ms=0)
    else:
        with pytest.raises(OSError):
            with_retries(write, max_retries=3, pause_ms=0)
    assert len(attempts) == calls
