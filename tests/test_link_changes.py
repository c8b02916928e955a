"""Tests for the store contents after bulk changes, beyond the statuses they return."""

import pytest

from linkmail.operators.integrity import find_constraint_violations
from linkmail.operators.retrieval import join_tabs_with_groups
from linkmail.plans import backup, reports
from tests.support import day, make_links, rows, table


@pytest.fixture
def filled(spark, store):
    backup.import_tables(store, vars(make_links(spark, {1: [1, 2], 2: [2, 3]})))
    return store


def captured(spark, *tabs):
    """Build a tab_capture DataFrame from (capture_id, position, group_name, title, url) tuples."""
    capture_rows = [
        (c, p, day(c), day(c + 0.5), name, None, *rest) for c, p, name, *rest in tabs
    ]
    return table(spark, "tab_capture", capture_rows)


def create_edits_df(spark, *edits):
    edit_rows = [
        {"edit_id": i, "edited_at": day(i), **edit} for i, edit in enumerate(edits)
    ]
    return table(spark, "store_edit", edit_rows * 2)


def test_blocklist_writes_only_allowed_tabs(spark, tmp_path):
    urls = ["https://ads.example/", "https://x.ADS.example/", "https://bads.example/"]
    batch_df = captured(spark, *((1, i, "g", "t", url) for i, url in enumerate(urls)))
    rules_df = table(spark, "url_rule", [(1, "block_host", "Ads.example")])
    reports.apply_blocklist(batch_df.union(batch_df), rules_df, str(tmp_path))
    assert (
        rows(spark.read.parquet(str(tmp_path / "tab_capture.parquet")))
        == rows(batch_df)[2:]
    )


def test_reports_all_constraint_violation_types(spark):
    invalid_tables = {
        "tab": [(1, "t", "u"), (1, None, "u"), (None, "t", None), (None, "t", None)],
        "tab_group": [(1, None, [], "h"), (2, "n", [], "h"), (3, "n", [], None)],
        "tab_group_tab": [(1, 1, 1), (2, 1, 1), (3, 8, 9), (4, None, 9), (4, 1, 2)],
        "email": [(1, "m"), (2, "m"), (3, None)],
    }
    violations_df = find_constraint_violations(
        {name: table(spark, name, data) for name, data in invalid_tables.items()}
    )
    assert sorted(rows(violations_df)) == [
        ("email", "message_id_null", "", 1),
        ("email", "message_id_unique", "m", 2),
        ("tab", "id_unique", "1", 2),
        ("tab", "title_null", "u", 1),
        ("tab", "url_null", "", 2),
        ("tab", "url_unique", "u", 2),
        ("tab_group", "name_null", "h", 1),
        ("tab_group", "url_hash_null", "", 1),
        ("tab_group", "url_hash_unique", "h", 2),
        ("tab_group_tab", "group_missing", "8:9", 1),
        ("tab_group_tab", "id_unique", "4", 2),
        ("tab_group_tab", "pair_null", ":9", 1),
        ("tab_group_tab", "pair_unique", "1:1", 2),
        ("tab_group_tab", "tab_missing", "8:9", 1),
    ]
