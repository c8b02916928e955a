"""All messages and corrupt lines in this module are synthetic."""

import json
import os
import time
from datetime import date

from linkmail.plans import mail_ingest
from linkmail.plans.mail_ingest import LoadCounts, ingest_mail
from linkmail.sources.store import Replace
from tests.support import payload, rows, override_conf, table, utc

DISTANT_PAST_DATE = date(1990, 1, 1)


def line(message_id: str, subject: str, **fields) -> str:
    return (
        json.dumps({"id": message_id, "payload": payload(Subject=subject), **fields})
        + "\n"
    )


def test_ingest_upserts_latest_valid_fetch_and_is_idempotent(spark, store):
    existing_row = (7, "old", "a@x", ["b@x"], "s", "b", utc(2024, 1, 1), ["INBOX"])
    store.commit({"email": Replace(table(spark, "email", [existing_row]))})
    fetches = [
        {"fetch_seq": 1, "id": "old"},
        {"fetch_seq": 3, "id": "new", "payload": payload("second")},
        {"fetch_seq": 2, "id": "new", "payload": payload("first")},
        {"fetch_seq": 4, "id": "new", "payload": payload("third", Date="junk")},
    ]
    messages_df = table(spark, "mail_message", fetches)

    assert ingest_mail(store, messages_df, DISTANT_PAST_DATE) == LoadCounts(
        inserted=1, updated=2, rejected=1
    )
    updated_row, inserted_row = loaded_rows = sorted(rows(store.table("email")))
    assert updated_row == (
        7,
        "old",
        "Unknown Sender",
        [],
        "No Subject",
        "No body available",
        None,
        [],
    )
    assert (inserted_row[1], inserted_row[5]) == ("new", "second")

    assert ingest_mail(store, messages_df, DISTANT_PAST_DATE) == LoadCounts(
        inserted=0, updated=3, rejected=1
    )
    assert sorted(rows(store.table("email"))) == loaded_rows
    [(reason, record)] = rows(
        store.table(mail_ingest.QUARANTINE_TABLE).select("reject_reason", "record")
    )
    assert (reason, json.loads(record)["payload"]) == (
        "bad_date",
        fetches[3]["payload"],
    )


def test_default_cutoff_skips_mail_before_yesterday(spark, store, tmp_path):
    def epoch_millis_days_ago(days: int) -> str:
        return str(int(time.time() - days * 86_400) * 1000)

    export_path = tmp_path / "export.jsonl"
    export_path.write_text(
        line("today", "", internalDate=epoch_millis_days_ago(0))
        + line("earlier", "", internalDate=epoch_millis_days_ago(3))
        + line("undated", "")
    )
    ingest_mail(store, str(export_path))
    assert sorted(rows(store.table("email").select("message_id"))) == [
        ("today",),
        ("undated",),
    ]


def test_resolve_cutoff_date():
    assert mail_ingest.resolve_cutoff_date(days=134, today=date(2025, 3, 15)) == date(
        2024, 11, 1
    )
    assert (
        mail_ingest.resolve_cutoff_date(since=DISTANT_PAST_DATE, days=134)
        == DISTANT_PAST_DATE
    )


def test_deduplication_keeps_last_line_of_latest_file_across_input_splits(
    spark, store, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.jsonl").write_text(
        "".join(line("m", f"v{n}") for n in range(200)) + "\n{cut\n"
    )
    (export_dir / "b.jsonl").write_text(line("m", "from the older file"))
    os.utime(export_dir / "b.jsonl", (0, 1000))

    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert ingest_mail(store, str(export_dir), DISTANT_PAST_DATE) == LoadCounts(
            1, 200, 1
        )
    assert rows(store.table("email").select("subject")) == [("v199",)]
    quarantine_df = store.table(mail_ingest.QUARANTINE_TABLE).select(
        "file_name", "reject_reason", "record"
    )
    assert rows(quarantine_df) == [("a.jsonl", "corrupt_line", "{cut")]


def test_scan_exports_preserves_raw_text_of_corrupt_lines(spark, tmp_path):
    (tmp_path / "in").write_text(
        line("m", "") + "rate limited\n" + line("x", "", internalDate="5")
    )
    scanned_df = mail_ingest.scan_exports(
        spark, str(tmp_path / "in"), DISTANT_PAST_DATE, str(tmp_path / "out")
    )
    assert sorted(rows(scanned_df.select("status", "id", "corrupt_line"))) == [
        ("corrupt", None, "rate limited"),
        ("kept", "m", None),
    ]


def test_scan_exports_accepts_exactly_single_json_objects_with_string_id(
    spark, tmp_path
):
    expected_id_by_line = {
        '{"id":"a"},null]} junk': None,
        '{"id":"b","labelIds":"x","k":1,"k":2}': "b",
        '{"id":7,"labelIds":"x"}': None,
        '{"id":"c","internalDate":"999999999999999"}': "c",
    }
    export_df = table(
        spark,
        "mail_export_line",
        [(i, "f", text) for i, text in enumerate(expected_id_by_line)],
    )
    scanned_df = mail_ingest.scan_exports(
        spark, export_df, DISTANT_PAST_DATE, str(tmp_path / "out")
    )
    actual = rows(
        scanned_df.orderBy("seq").selectExpr("id", "unix_millis(received_at)")
    )
    assert actual == list(
        zip(expected_id_by_line.values(), [None, None, None, 999_999_999_999_999])
    )
