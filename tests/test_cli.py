"""Tests for the command-line interface. The email message is synthetic test data."""

import json

import pytest

from linkmail.cli import main
from tests.support import payload, make_snapshot_json


def test_ingest_query_and_restore_end_to_end(spark, tmp_path, capsys, caplog):
    def run_cli(*args) -> list[str]:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    store = tmp_path / "store"
    restored_store = tmp_path / "copy"
    mail_export = tmp_path / "mail.jsonl"
    (tmp_path / "tabs_work.json").write_text(
        make_snapshot_json({"Work todo": ["u2", "u1"]})
    )
    message = payload(
        "Black Friday!", From="a@shop.example", Date="29 Nov 2024 10:00 GMT"
    )
    mail_export.write_text(json.dumps({"id": "m1", "payload": message}))

    run_cli("init", store)
    assert run_cli("ingest", store, tmp_path) == ["tabs_work.json\tingested\t2\t1"]
    assert run_cli("open", store, "WORK TODO") == ["u2", "u1"]
    assert run_cli("urls", tmp_path / "tabs_work.json") == ["u2", "u1"]
    assert sorted(run_cli("open", store, "--tags", "todo", "Work")) == ["u1", "u2"]
    assert sorted(run_cli("tags", store)) == ["Work", "todo"]
    assert run_cli(
        "sql", store, "SELECT url FROM tab WHERE url = :u", "--bind", "u", "u1"
    ) == ["u1"]

    assert (
        "inserted=1"
        in run_cli("ingest-mail", store, mail_export, "--since", "2024-01-01")[0]
    )
    [hit] = run_cli("search", store)
    assert hit.startswith("shop.example\t") and hit.endswith("#inbox/m1")
    assert run_cli("search", store, "black friday", 2023) == []
    assert len(run_cli("size", store)) == 9
    assert run_cli("open", store, "unheard of") == []
    assert "No links found for name 'unheard of'" in caplog.text
    run_cli("dump", store, tmp_path / "dump")
    run_cli("import-dump", store, tmp_path / "dump")
    assert run_cli("check", store) == []

    run_cli("export", store, tmp_path / "backup")
    run_cli("init", restored_store)
    assert run_cli("restore", restored_store, tmp_path / "backup") == []
    run_cli("--output", tmp_path / "names", "names", restored_store)
    assert spark.read.parquet(str(tmp_path / "names")).first().name == "Work todo"


def test_runs_builtin_job_and_rejects_unknown_job(spark, awkward_dir, capsys):
    main(["job", "lookups.recent_tabs", awkward_dir])
    assert capsys.readouterr().out.startswith("1\t")
    with pytest.raises(SystemExit):
        main(["job", "lookups.unheard_of", awkward_dir])
    assert "has no job" in capsys.readouterr().err
