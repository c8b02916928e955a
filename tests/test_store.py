import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import greatest, raise_error
from pyspark.sql.types import StructType

from linkmail import Store, workspace
from linkmail.schemas import STORE_TABLES
from linkmail.session import RUNTIME_SETTINGS
from linkmail.sources import store as store_module
from linkmail.sources.files import Location
from linkmail.sources.store import Append, Replace, Upsert
from tests.support import rows, override_conf, table


def tabs(spark, **titles_by_url):
    """Build a tab DataFrame, where ``t5="x"`` creates a row with id 5, title "x" and URL "t5"."""
    return table(
        spark,
        "tab",
        [(int(url[1:]), title, url) for url, title in titles_by_url.items()],
    )


def titles(store) -> list[tuple]:
    return sorted(
        rows(Store(store.spark, store.root.uri).table("tab").select("id", "title"))
    )


def test_new_store_has_empty_tables_with_expected_schemas(store):
    for name, schema in STORE_TABLES.items():
        assert store.table(name).schema == StructType.fromDDL(schema)
        assert store.table(name).isEmpty()


def test_reading_uninitialized_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store"):
        Store(spark, str(tmp_path)).table("tab")


def test_unknown_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="no table 'tabs'"):
        store.table("tabs")


def test_create_does_not_overwrite_existing_store(spark, store):
    store.commit({"tab": Append(tabs(spark, t1="a"))})
    with pytest.raises(FileExistsError):
        Store.create(spark, store.root.uri)
    assert titles(store) == [(1, "a")]


def test_commits_apply_in_order_and_reads_are_snapshot_isolated(spark, tmp_path):
    store = Store.create(spark, str(tmp_path / "odd [name's] 100%"))
    store.commit({"tab": Replace(tabs(spark, t1="a", t2="a"))})
    snapshot_df = store.table("tab")
    store.commit({"tab": Append(tabs(spark, t3="b"))})
    store.commit({"tab": Upsert(tabs(spark, t2="c", t3="c"), ["url"])})
    store.commit({"tab": Upsert(tabs(spark, t3="d", t4="d"), ["url"])})
    assert titles(store) == [(1, "a"), (2, "c"), (3, "d"), (4, "d")]
    assert snapshot_df.count() == 2


def test_copied_store_is_self_contained(spark, store, tmp_path):
    store.commit({"tab": Append(tabs(spark, t1="a"))})
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    )
    assert titles(copied_store) == [(1, "a")]
    assert all("/copy/" in path for path in copied_store.table("tab").inputFiles())


def test_upsert_supports_nullable_composite_keys_and_merge_functions(spark, store):
    def make_upsert(*records):
        return Upsert(
            table(spark, "a int, b int, n int", records), ["a", "b"], {"n": greatest}
        )

    store.commit({"counts": make_upsert((None, 1, 5), (1, None, 5), (1, 1, 5))})
    store.commit({"counts": make_upsert((None, 1, 9), (1, None, 2), (None, None, 2))})
    merged_rows = rows(store.table("counts").orderBy("a", "b"))
    assert merged_rows == [(None, None, 2), (None, 1, 9), (1, None, 5), (1, 1, 5)]


def test_keyed_append_skips_existing_keys(spark, store):
    for records in ([(1, "a")], [(1, "b"), (2, "b")], [], [(2, "c"), (3, "c")]):
        store.commit(
            {"firsts": Append(table(spark, "k int, v string", records), key=["k"])}
        )
    assert sorted(rows(store.table("firsts"))) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_commit_publishes_no_changes(spark, store):
    failing_df = spark.range(1).select(raise_error("no").cast("int").alias("n"))
    with pytest.raises(PySparkException):
        store.commit(
            {"tab": Append(tabs(spark, t1="a")), "other": Append(failing_df)}, "job"
        )
    assert (titles(store), store.times_committed("job")) == ([], 0)
    store.commit({"tab": Append(tabs(spark, t2="b"))}, "job")
    assert (titles(store), store.times_committed("job")) == ([(2, "b")], 1)


def test_open_store_picks_up_commits_from_other_writers(spark, store):
    assert store.table("tab").isEmpty()
    Store(spark, store.root.uri).commit({"tab": Append(tabs(spark, t5="other"))})
    assert store.last_id("tab") == 5
    store.commit({"tab": Upsert(tabs(spark, t6="own"), ["url"])})
    assert titles(store) == [(5, "other"), (6, "own")]


def test_concurrent_commits_to_different_tables_succeed(spark, store):
    writers = {f"t{i}": Store(spark, store.root.uri) for i in range(6)}
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: writers[name].commit({name: Append(spark.range(1))}, name),
                writers,
            )
        )
    assert all(
        store.table(name).count() == store.times_committed(name) == 1
        for name in writers
    )


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the bucketed scans in a physical plan that have an Exchange ancestor."""
    shuffled_scans, ancestors = [], []
    for line in plan.splitlines():
        depth = re.match(r"[ :+|-]*", line).end()
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if "Bucketed:" in line and any("Exchange" in node for _, node in ancestors):
            shuffled_scans.append(line)
        ancestors.append((depth, line))
    return shuffled_scans


def test_deleted_row_ids_are_not_reused(spark, store):
    store.commit({"tab": Append(tabs(spark, t1="a", t9="a"))})
    store.commit({"tab": Replace(tabs(spark, t1="a"))})
    assert Store(spark, store.root.uri).last_id("tab") == 9


def test_table_is_rebucketed_when_buckets_exceed_size_limit(
    spark, tmp_path, monkeypatch
):
    store = Store.create(spark, str(tmp_path / "store"), buckets=2)
    store.commit({"tab": Replace(tabs(spark, **{f"t{i}": "a" for i in range(500)}))})
    assert len(store.table("tab").inputFiles()) == 2
    monkeypatch.setattr(store_module, "MAX_BUCKET_BYTES", 2000)
    store.commit({"tab": Upsert(tabs(spark, t0="b"), ["url"])})
    assert len(store.table("tab").inputFiles()) > 2
    assert titles(store) == [(0, "b"), *((i, "a") for i in range(1, 500))]


def test_reset_keeps_data_files_and_leaves_no_persistent_catalog_tables(
    spark, store, tmp_path
):
    store.commit({"tab": Append(tabs(spark, t1="a"))}, "job")
    data_files = set(tmp_path.rglob("*.parquet"))
    checkpoint_dir = store.stream_folder("s")

    store.reset()
    assert (titles(store), store.last_id("tab"), store.times_committed("job")) == (
        [],
        0,
        0,
    )
    assert store.stream_folder("s") != checkpoint_dir
    assert data_files == set(tmp_path.rglob("*.parquet"))
    assert all(
        catalog_table.isTemporary for catalog_table in spark.catalog.listTables()
    )


def test_store_applies_session_defaults_without_overriding_caller_config(
    spark, tmp_path
):
    unset_key, overridden_key, *_ = RUNTIME_SETTINGS
    with override_conf(spark, {unset_key: "false", overridden_key: "INT96"}):
        spark.conf.unset(unset_key)
        Store(spark, str(tmp_path))
        assert (spark.conf.get(unset_key), spark.conf.get(overridden_key)) == (
            "true",
            "INT96",
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        path = Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert path.exists()
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_child_names_are_sorted_and_preserve_special_characters(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    assert folder.child_names() == (folder / "missing").child_names() == []
    names = ["b, c", "a%20b", "[x]", "two\nlines", "_hidden"]
    for name in names:
        (tmp_path / name).mkdir()
    assert folder.child_names() == sorted(names)
