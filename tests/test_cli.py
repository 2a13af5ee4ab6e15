"""Tests for the command-line interface."""

import gzip
import json
import os
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import START_TIME, make_item, make_message, values, write_rows
from trendloom import schemas
from trendloom.cli import build_parser, main
from trendloom.cli.commands import COMMANDS
from trendloom.session import temporary_settings
from trendloom.sinks.keyed_table import KeyedTable, load_table
from trendloom.sources import files


@pytest.fixture
def run(spark):
    """Return a CLI runner. Commands reuse the active test SparkSession."""
    return lambda command: main(command.split())


@pytest.fixture
def backlog(tmp_path, monkeypatch):
    """Return CLI options for a multi-batch inbox whose older file has a message's latest copy."""
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 1)
    for mtime, seqs in enumerate([(2, 4, 6), (1, 3, 5)], 1):
        path = tmp_path / f"inbox/{mtime}"
        write_rows(
            [make_message(seq, title="topic") for seq in seqs],
            schemas.MESSAGES_SCHEMA,
            path,
        )
        os.utime(path, (mtime, mtime))
    return f"--inbox {tmp_path}/inbox --progress {tmp_path}/progress --max-batch-records 3 --once"


def stream_folder_args(base_dir) -> str:
    return f"--inbox {base_dir}/inbox --side-output {base_dir}/side --progress {base_dir}/progress"


@pytest.mark.parametrize("command", COMMANDS)
def test_help_includes_command_description(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert COMMANDS[command].__doc__.splitlines()[0] in capsys.readouterr().out


def test_options_use_parameter_types_and_defaults():
    command = "negative-alerts --items i --target t --progress p --min-share 1/3 --max-lateness 2d"
    args = build_parser().parse_args(command.split())
    assert (args.min_share, args.max_lateness) == (Fraction(1, 3), timedelta(days=2))
    assert (args.length, args.interval_ms, args.max_retries) == (
        timedelta(minutes=10),
        2000,
        3,
    )
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args([*command.split(), "--length", "soon"])


def test_dumps_are_applied_in_file_name_and_line_order(run, spark, tmp_path):
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    lines = [
        json.dumps({"title": "BB", "rank": 1, "hot_count": n}) for n in range(3000)
    ]
    (dumps_dir / "b.txt").write_text("\n".join(lines))
    # The second line is intentionally malformed.
    (dumps_dir / "a.txt.gz").write_bytes(
        gzip.compress(b'{"title":"Aa","rank":1}\n{"title\n')
    )

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        run(f"load-dumps --dumps {dumps_dir} --output {tmp_path} --clock-ms 5")
    topics_df = load_table(spark, tmp_path / "topics")
    assert values(topics_df, "title", "hot_count", "event_time") == [("Aa", 2999, 5)]
    quarantine_df = load_table(spark, tmp_path / "quarantine")
    assert values(quarantine_df, "file_name", "msg_value") == [("a.txt.gz", '{"title')]


def test_stream_resumes_from_rebuilt_table(run, spark, tmp_path, capsys):
    write_rows(
        [make_message(1, title="Aa", hot_count=1)],
        schemas.MESSAGES_SCHEMA,
        tmp_path / "log",
    )
    write_rows(
        [make_message(2, title="BB", hot_count=2)],
        schemas.MESSAGES_SCHEMA,
        tmp_path / "inbox/1",
    )

    run(f"rebuild --messages {tmp_path}/log --output {tmp_path}")
    run(f"stream {stream_folder_args(tmp_path)} --table {tmp_path}/topics --once")
    run(f"compact {tmp_path}/topics")
    assert len(capsys.readouterr().out.splitlines()) == 2
    run(f"export {tmp_path}/topics --output {tmp_path}/plain")
    assert values(spark.read.parquet(f"{tmp_path}/plain"), "title", "hot_count") == [
        ("Aa", 2)
    ]


def test_backlog_is_applied_exactly_once_in_seq_ranges(
    run, spark, tmp_path, monkeypatch, backlog
):
    original_upsert = KeyedTable.upsert

    def fail_after_second_upsert(table, rows, batch):
        original_upsert(table, rows, batch)
        if table.version == 2:
            raise OSError("a failure made up for the test")

    command = (
        f"stream {backlog} --side-output {tmp_path}/side --table {tmp_path}/topics"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
        run(f"{command} --max-retries 0")
    run(command)
    assert values(load_table(spark, tmp_path / "topics"), "last_seq", "applied") == [
        (6, 6)
    ]


def test_item_job_uses_custom_thresholds(run, tmp_path, capsys):
    rank_jump_rows = [
        make_item(1, 0, "climber", rank=3),
        make_item(2, 45, "climber", rank=1),
    ]
    write_rows(rank_jump_rows, schemas.ITEMS_SCHEMA, tmp_path / "items/1")
    path_args = f"--items {tmp_path}/items --output {tmp_path}/alerts --progress {tmp_path}/progress"
    run(f"rank-jumps {path_args} --min-places 2 --within 1h --once")
    run(f"export {tmp_path}/alerts")
    assert "climber" in capsys.readouterr().out


def test_maintenance_commands_update_table_in_place(run, spark, tmp_path):
    write_rows(
        [("old id", 1, "sunny", 9, 0, "NEUTRAL", 5)],
        schemas.TOPICS_SCHEMA,
        tmp_path / "stored",
    )
    write_rows([("sunny", 1, None)], schemas.LEXICON_SCHEMA, tmp_path / "words")
    table_path = tmp_path / "topics"
    run(f"migrate-ids --stored {tmp_path}/stored --target {table_path}")
    run(
        f"rescore --stored {table_path} --user-terms {tmp_path}/words --target {table_path}"
    )
    assert values(load_table(spark, table_path), "hot_count", "sentiment_label") == [
        (9, "POSITIVE")
    ]
    assert values(load_table(spark, table_path, version=1), "sentiment_label") == [
        ("NEUTRAL",)
    ]


def test_archiving_same_day_twice_exports_no_duplicates(run, spark, tmp_path):
    write_rows([make_item(1)], schemas.ITEMS_SCHEMA, tmp_path / "items")
    for day_arg in ("", f"--day {START_TIME.date()}"):
        run(f"archive --items {tmp_path}/items --archive {tmp_path}/archive {day_arg}")
    run(f"export {tmp_path}/archive --output {tmp_path}/plain")
    assert values(spark.read.parquet(f"{tmp_path}/plain"), "seq") == [(1,)]


def test_log_inspection_prints_records_and_partitions(run, tmp_path, capsys):
    write_rows(
        [make_message(4, text="hello"), make_message(9)],
        schemas.MESSAGES_SCHEMA,
        tmp_path / "log",
    )
    run(f"records --messages {tmp_path}/log")
    assert "offset = 4, key = null, value = hello" in capsys.readouterr().out
    run(f"partitions --messages {tmp_path}/log")
    assert "missing_offsets" in capsys.readouterr().out


def test_queries_can_be_listed_and_run(run, odd_dir, capsys):
    run("list")
    assert "lexicon_accuracy" in capsys.readouterr().out
    run(f"query lexicon_accuracy --data {odd_dir}")
    assert "share_of_human" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        run("list unheard_of")
