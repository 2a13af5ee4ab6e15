"""Tests for batch job behavior that the reference SQL comparisons do not cover."""

from datetime import timedelta
from itertools import groupby, pairwise

from tests.odd_tables import reference_topic_id
from tests.rows import (
    START_TIME,
    create_df,
    make_item,
    items,
    make_message,
    messages,
    count_shuffled_rows,
    values,
)
from trendloom import schemas
from trendloom.audits.topic_table import find_drift_from_log
from trendloom.jobs.archive import archive_items, read_archive
from trendloom.jobs.daily_report import refresh_daily_report
from trendloom.jobs.dead_letters import replay_dead_letters
from trendloom.jobs.history import build_row_versions
from trendloom.jobs.maintenance import migrate_ids
from trendloom.jobs.merge import merge_items
from trendloom.jobs.outside_scores import score_titles
from trendloom.jobs.rebuild import rebuild_topic_table
from trendloom.schemas import TOPIC_COLUMNS
from trendloom.sinks.keyed_table import load_table
from trendloom.sources.tables import read_items, read_table


def test_rearchiving_overwrites_only_target_day(spark, tmp_path):
    first_day = START_TIME.date()
    second_day = START_TIME.date() + timedelta(days=1)
    archive_items(
        items(spark, [make_item(1, minutes=179), make_item(2, minutes=180)]), tmp_path
    )
    corrected_df = items(spark, [make_item(3, minutes=179), make_item(4, minutes=180)])
    assert archive_items(corrected_df, tmp_path, second_day) == [second_day]
    archived = values(read_archive(spark, tmp_path), "seq", "crawl_day")
    assert archived == [(1, first_day), (4, second_day)]
    assert values(read_archive(spark, tmp_path, first_day), "seq") == [(1,)]

    archive_items(items(spark, []), tmp_path, first_day)
    assert values(read_archive(spark, tmp_path), "seq") == [(4,)]


def test_history_shuffles_each_item_once(spark):
    items_df = items(
        spark,
        [make_item(n, title=f"topic {n % 200}", heat=str(n)) for n in range(1000)],
    )
    assert count_shuffled_rows(build_row_versions(items_df, clock_ms=5)) == 1000


def test_history_merges_hot_key_versions_across_blocks(spark):
    # "Aa" and "BB" have the same id, as do a null title and "null". Some versions span blocks.
    heats = [7 if 100 < n < 400 or n > 520 else n // 3 % 4 for n in range(600)]
    version_starts = [next(run) for _, run in groupby(range(600), heats.__getitem__)]
    rows, expected = [], []
    for offset, (first_title, later_title) in enumerate([("Aa", "BB"), (None, "null")]):
        for n, heat in enumerate(heats):
            rows.append(
                make_item(
                    2 * n + offset,
                    title=later_title if n else first_title,
                    heat=str(heat),
                )
            )
        for version_no, (start, end) in enumerate(pairwise([*version_starts, None]), 1):
            to_seq = None if end is None else 2 * end + offset
            expected.append(
                (2 * start + offset, to_seq, version_no, first_title, heats[start])
            )
    versions_df = build_row_versions(items(spark, rows + rows[::5]), clock_ms=5)
    columns = "from_seq", "to_seq", "version_no", "title", "hot_count"
    assert values(versions_df, *columns) == sorted(expected)


def test_in_place_merge_is_idempotent(spark, odd_dir, tmp_path):
    batch_df = read_items(spark, odd_dir)
    stored_df = read_table(spark, odd_dir, "stored_topics")
    first_run_df = merge_items(batch_df, stored_df, tmp_path, clock_ms=5)
    second_run_df = merge_items(batch_df, first_run_df, tmp_path, clock_ms=5)
    assert values(second_run_df, *TOPIC_COLUMNS) == values(first_run_df, *TOPIC_COLUMNS)
    assert second_run_df.filter("action = 'INSERTED'").isEmpty()


def test_in_place_id_migration_is_idempotent(spark, odd_dir, tmp_path):
    migrated_df = migrate_ids(read_table(spark, odd_dir, "stored_topics"), tmp_path)
    assert values(migrate_ids(migrated_df, tmp_path), *TOPIC_COLUMNS) == values(
        migrated_df, *TOPIC_COLUMNS
    )


def test_rebuilt_table_has_no_drift_regardless_of_clock(spark, odd_dir, tmp_path):
    messages_df = read_table(spark, odd_dir, "feed_messages")
    assert find_drift_from_log(
        rebuild_topic_table(messages_df, tmp_path), messages_df
    ).isEmpty()


def test_drift_reports_missing_rows_and_stale_columns(spark):
    stored_df = create_df(
        spark,
        [(reference_topic_id("old", 1), 1, "old", 10, 0, "NEUTRAL", 7000)],
        schemas.TOPICS_SCHEMA,
    )
    message_rows = [
        make_message(1, title="old", rank=1, hot_count=10, first_crawled=7),
        make_message(2, title="old", rank=1, hot_count=20, first_crawled=7),
        make_message(3, title="new", rank=1),
    ]
    drift_df = find_drift_from_log(stored_df, messages(spark, message_rows))
    actual = values(drift_df, "title", "is_missing", "stale_columns", "last_seq")
    assert actual == [("new", True, "", 3), ("old", False, "hot_count", 2)]


def test_merge_by_title_and_rank_distinguishes_topics_with_colliding_ids(
    spark, tmp_path
):
    rows = [
        (reference_topic_id(title, 1), 1, title, 0, 0, "NEUTRAL", 0)
        for title in ("Aa", None)
    ]
    batch_df = items(
        spark,
        [make_item(seq, title=title) for seq, title in enumerate(["BB", "null", None])],
    )
    merged_df = merge_items(
        batch_df,
        create_df(spark, rows, schemas.TOPICS_SCHEMA),
        tmp_path,
        key="title-and-rank",
    )
    expected = [
        (None, "UPDATED"),
        ("Aa", "KEPT"),
        ("BB", "INSERTED"),
        ("null", "INSERTED"),
    ]
    assert values(merged_df, "title", "action") == expected


def test_dead_letter_replay_retains_unrepaired_messages_and_is_idempotent(
    spark, tmp_path
):
    # The first and last messages are intentionally malformed.
    message_rows = [
        make_message(1, title="Aa", rank=1, source=[]),
        make_message(2, title="BB", rank=1, hot_count=2),
        make_message(3, text="{"),
    ]
    rebuild_topic_table(messages(spark, message_rows), tmp_path)
    for expected_outcomes in (
        [(1, "SUPERSEDED"), (3, "UNREPAIRED")],
        [(3, "UNREPAIRED")],
    ):
        replayed_df = replay_dead_letters(
            spark, f"{tmp_path}/quarantine", f"{tmp_path}/topics"
        )
        assert values(replayed_df, "seq", "outcome") == expected_outcomes
        assert values(
            load_table(spark, f"{tmp_path}/topics"), "title", "hot_count"
        ) == [("Aa", 2)]
        assert values(load_table(spark, f"{tmp_path}/quarantine"), "msg_value") == [
            ("{",)
        ]


def test_scorer_is_called_only_for_uncached_titles(spark, tmp_path):
    request_log = tmp_path / "requests"

    def run_scoring(titles, failing_title):
        def scorer(batch):
            """Mock a service that times out on first attempts and gives `failing_title` an invalid score."""
            is_retry = "".join(batch) in request_log.read_text().split()
            with request_log.open("a") as log_file:
                log_file.write("".join(batch) + " ")
            if not is_retry:
                raise TimeoutError
            return [7 if title == failing_title else 1 for title in batch]

        request_log.write_text("")
        items_df = items(spark, [make_item(0, title=title) for title in titles * 2])
        scored_df = score_titles(
            items_df, scorer, f"{tmp_path}/answers", f"{tmp_path}/t", 2, 1, 0
        )
        return (
            dict(values(scored_df, "title", "scored_by")),
            request_log.read_text().split(),
        )

    scored_by, requests = run_scoring("abcdefgh", failing_title="c")
    assert scored_by == dict.fromkeys("abdefgh", "ASKED") | {"c": "FALLBACK"}
    assert max(map(len, requests)) == 2
    scored_by, requests = run_scoring("acz", failing_title=None)
    assert scored_by == {"a": "KEPT", "c": "ASKED", "z": "ASKED"}
    assert set("".join(requests)) == {"c", "z"}
