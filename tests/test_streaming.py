"""Test stream restarts, batch replays and out-of-order data. All messages are synthetic."""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkmail import Links, Store
from linkmail.plans.mail_ingest import LoadCounts
from linkmail.schemas import TABLES
from linkmail.streaming import ingest, views
from linkmail.streaming.backfill import backfill
from linkmail.streaming.sink import run_available_now, create_store_writer
from tests.support import (
    arrow_table,
    day,
    payload,
    rows,
    make_snapshot_json,
    table,
    utc,
)


class StreamFeeder:
    """Parquet stream source for an input table. Each ``land`` call writes rows to a new file."""

    def __init__(self, spark, base_dir, name):
        self._folder = base_dir / name
        self._name = name
        self._files = 0
        self._folder.mkdir()
        self.stream = spark.readStream.schema(TABLES[name]).parquet(str(self._folder))

    def land(self, *records):
        self._files += 1
        pq.write_table(
            arrow_table(self._name, records), self._folder / f"{self._files}.parquet"
        )


class CrashingStore(Store):
    """Store that fails a micro-batch just after the commit if ``commits`` is true, else just before."""

    def __init__(self, store, commits):
        super().__init__(store.spark, store.root.uri)
        self._commits = commits

    def commit(self, changes, label):
        if self._commits:
            super().commit(changes, label)
        raise OSError("power cut")


def reopen_store(store) -> Store:
    return Store(store.spark, store.root.uri)


def tab(capture_id, position, name="g", at=0, url="https://a.example/"):
    return (capture_id, position, day(at), day(0), name, None, "t", url)


def test_watch_snapshots_raises_for_missing_folder(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.watch_snapshots(store, str(tmp_path / "nowhere"))


def test_watch_snapshots_ingests_backlog_then_new_files_regardless_of_mtime(
    store, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "old").mkdir(parents=True)
    run_available_now(ingest.watch_snapshots(store, str(landing_dir)))
    (landing_dir / "old" / "tabs.json").write_text("ignored")
    (landing_dir / "notes.json").write_text("ignored")
    (landing_dir / "tabs_1.json").write_text(make_snapshot_json({"first": "ab"}))
    run_available_now(ingest.watch_snapshots(store, str(landing_dir)))
    initial_ids = dict(rows(store.table("tab").select("url", "id")))

    (landing_dir / "tabs_2.json").write_text(make_snapshot_json({"repeat": "ba"}))
    (landing_dir / "tabs_3.json").write_text(make_snapshot_json({"second": "bc"}))
    os.utime(landing_dir / "tabs_3.json", (0, 1000))
    store = reopen_store(store)
    run_available_now(ingest.watch_snapshots(store, str(landing_dir)))

    final_ids = dict(rows(store.table("tab").select("url", "id")))
    assert sorted(final_ids) == ["a", "b", "c"]
    assert initial_ids.items() <= final_ids.items()
    assert sorted(rows(store.table("snapshot_log").select("path", "status"))) == [
        ("tabs_1.json", "ingested"),
        ("tabs_2.json", "duplicate_group"),
        ("tabs_3.json", "ingested"),
    ]


def test_overwritten_file_is_reingested_and_logged_across_restarts(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    snapshot_v1 = make_snapshot_json({"work": "ab"})
    snapshot_v2 = make_snapshot_json({"work": "ac"})
    log_writer = views.save_log(store, str(landing_dir), files_per_batch=1)
    for mtime, content in enumerate(
        [snapshot_v1, snapshot_v2, snapshot_v2, ""], start=1
    ):
        (landing_dir / "tabs_work.json").write_text(content)
        os.utime(landing_dir / "tabs_work.json", (0, mtime))
        run_available_now(log_writer)
        if mtime < 3:
            run_available_now(
                ingest.watch_snapshots(reopen_store(store), str(landing_dir))
            )
    run_available_now(views.save_log(store, str(landing_dir)))

    assert rows(store.table("tab_group").select("name")) == [("work",), ("work",)]
    assert sorted(
        rows(store.table("save_log").select("save_number", "change"))
    ) == list(enumerate(["first", "changed", "same", "changed"], start=1))


def test_out_of_order_fetch_does_not_overwrite_newer_record(spark, store, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "mail_message")
    load_counts = []

    def run_batch(*fetches):
        feeder.land(
            *({"id": "m", "fetch_seq": seq, "payload": body} for seq, body in fetches)
        )
        reopened_store = reopen_store(store)
        run_available_now(
            ingest.follow_mail(reopened_store, feeder.stream, report=load_counts.append)
        )
        return rows(reopened_store.table("email").select("id", "body"))

    [(first_id, _)] = run_batch((5, payload("five")), (5, payload("five")))
    assert run_batch((3, payload("three")), (9, payload(Date="junk"))) == [
        (first_id, "five")
    ]
    assert run_batch((7, payload("seven"))) == [(first_id, "seven")]
    assert load_counts == [
        LoadCounts(1, 1, 0),
        LoadCounts(0, 1, 1),
        LoadCounts(0, 1, 0),
    ]


def test_follow_mail_ingests_export_folder_with_cutoff_date(store, tmp_path):
    messages = [
        {"id": "old", "internalDate": "5"},
        {"id": "m", "payload": payload("first")},
        {"id": "m", "payload": payload("second")},
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.jsonl").write_text("\n".join(map(json.dumps, messages)))
    run_available_now(
        ingest.follow_mail(store, str(tmp_path / "in"), since=date(2024, 1, 1))
    )
    assert rows(store.table("email").select("message_id", "body")) == [("m", "second")]


def test_link_and_mail_streams_write_to_same_store_concurrently(spark, store, tmp_path):
    file_feeder = StreamFeeder(spark, tmp_path, "snapshot_file")
    mail_feeder = StreamFeeder(spark, tmp_path, "mail_message")
    file_feeder.land((1, "tabs.json", day(0), make_snapshot_json({"g": "ab"})))
    mail_feeder.land({"id": "m", "fetch_seq": 1})
    writers = [
        ingest.watch_snapshots(store, file_feeder.stream),
        ingest.follow_mail(store, mail_feeder.stream),
    ]
    for query in [writer.trigger(availableNow=True).start() for writer in writers]:
        query.awaitTermination()
    assert (store.table("tab_group_tab").count(), store.table("email").count()) == (
        2,
        1,
    )


@pytest.mark.parametrize("commits", [False, True])
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, store, tmp_path, commits
):
    feeder = StreamFeeder(spark, tmp_path, "tab_capture")
    feeder.land(tab(1, 0), tab(1, 1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(
            views.host_activity(CrashingStore(store, commits), feeder.stream)
        )

    feeder.land(tab(1, 1), tab(2, 0))
    store = reopen_store(store)
    run_available_now(views.host_activity(store, feeder.stream))
    assert rows(store.table("host_activity")) == [(date(2025, 1, 1), "a.example", 3, 0)]


@pytest.mark.parametrize("commits", [False, True])
def test_failed_stateful_batch_is_applied_exactly_once_after_restart(
    spark, store, tmp_path, commits
):
    feeder = StreamFeeder(spark, tmp_path, "email")
    feeder.land({"message_id": "a", "subject": "black friday", "date": utc(2024, 5, 1)})
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(
            views.standing_search(CrashingStore(store, commits), feeder.stream)
        )

    feeder.land({"message_id": "b", "subject": "black friday", "date": utc(2024, 1, 1)})
    store = reopen_store(store)
    run_available_now(views.standing_search(store, feeder.stream))
    assert rows(store.table("standing_search").select("message_id", "match_count")) == [
        ("a", 2)
    ]


def test_deduplication_distinguishes_positions_sharing_bitmap_offset_or_block(
    spark, store, tmp_path
):
    feeder = StreamFeeder(spark, tmp_path, "tab_capture")
    for positions in ([0, 63, -1], [64, 63, 127, 1], [0, -1, -64, 127, 1]):
        feeder.land(*(tab(1, position) for position in positions))
        run_available_now(views.host_activity(store, feeder.stream))
    assert rows(store.table("host_activity").select("tab_count")) == [(7,)]


def test_replayed_batch_is_not_double_counted_in_tag_index(spark, store, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "tab_group_tab")
    groups_df = table(spark, "tab_group", [(1, "work"), (2, "work")])
    links = Links(table(spark, "tab", [(1, "t", "u")]), groups_df, feeder.stream)
    feeder.land((1, 1, 1, 0, day(5)))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(
            views.url_tag_index(CrashingStore(store, commits=True), links)
        )

    feeder.land((2, 1, 2, 0, day(3)))
    store = reopen_store(store)
    run_available_now(views.url_tag_index(store, links))
    assert rows(store.table("url_tag_index")) == [("work", 1, "u", 2, day(3))]


def test_late_arriving_first_position_reassigns_capture_name(spark, store, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, "tab_capture")

    def run_batch(*tabs):
        feeder.land(*tabs)
        run_available_now(views.track_latest_captures(store, feeder.stream))
        return sorted(rows(store.table("latest_capture").drop("captured_at")))

    assert run_batch(tab(1, 0, "Work", at=1), tab(2, 5, "work ", at=2)) == [
        ("work", 2, 1)
    ]
    assert run_batch(tab(2, 6, "x"), tab(2, 5, "work ", at=2), tab(3, 0, "work")) == [
        ("work", 2, 2)
    ]
    assert run_batch(tab(2, 0, "other")) == [("other", 2, 3), ("work", 1, 1)]


def test_backfill_delivers_each_row_exactly_once_in_ordered_batches(spark, store):
    batches = []

    def collect_batch(batch_df, label):
        batches.append(sorted(rows(batch_df)))

    history_df = spark.range(90, numPartitions=2).selectExpr("id * 7 % 90 AS arrival")
    backfill(
        history_df,
        "arrival",
        lambda stream: create_store_writer(stream, store, "log", collect_batch),
    )
    assert len(batches) == 3
    assert sum(batches, []) == [(arrival,) for arrival in range(90)]
