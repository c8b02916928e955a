"""Tests for importing native database dumps. The malformed line is synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from linkmail.plans.database_dump import verify_tables_match, import_dump
from linkmail.schemas import STORE_TABLES
from tests.support import rows, utc


def dump(dump_dir, **row_by_table: list[str]) -> str:
    for name in STORE_TABLES:
        lines = ["\t".join(row_by_table[name])] if name in row_by_table else []
        (dump_dir / name).write_text("".join(f"{line}\n" for line in [*lines, r"\."]))
    return str(dump_dir)


def test_parses_native_escapes_arrays_and_timestamps(store, tmp_path):
    group = ["1", r"a\b\f\v\\t", r'{plain, "two, words",null,"",x\\,y}', "h"]
    timestamps = ["2025-03-09 02:30:00", "2025-03-09 02:30:00.5", r"\N"]
    message = [
        "2",
        "m",
        "",
        "{}",
        r"\\N",
        r"\N",
        "2025-01-01 05:30:00.25+05:30",
        "{INBOX}",
    ]
    import_dump(store, dump(tmp_path, tab_group=group + timestamps, email=message))

    assert rows(store.table("tab_group")) == [
        (
            1,
            "a\b\f\v\\t",
            ["plain", "two, words", None, "", "x,y"],
            "h",
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 3, 9, 2, 30, 0, 500_000),
            None,
        )
    ]
    email_df = store.table("email")
    sent_at = utc(2025, 1, 1, 0, 0, 0, 250_000)
    assert rows(email_df) == [(2, "m", "", [], r"\N", None, sent_at, ["INBOX"])]
    verify_tables_match(store, {"email": email_df})
    with pytest.raises(ValueError, match="1 rows of email differ"):
        verify_tables_match(store, {"email": email_df.union(email_df)})


def test_malformed_or_incomplete_dump_leaves_store_unchanged(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_dump(store, str(tmp_path))
    with pytest.raises(PySparkException, match="Expected 6 values"):
        import_dump(
            store,
            dump(tmp_path, tab=["1", "cut off"], tab_group_tab=["1"] * 4 + [r"\N"]),
        )
    assert store.table("tab_group_tab").isEmpty()
