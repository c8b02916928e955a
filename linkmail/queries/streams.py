"""Streaming queries. Each backfills a job from an archived table and returns the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkmail.links import Links
from linkmail.plans.backup import import_tables
from linkmail.queries.common import (
    build_link_listing,
    build_mail_listing,
    create_working_store,
)
from linkmail.schemas import LINK_TABLES
from linkmail.sources.store import Store
from linkmail.sources.tables import read_links, read_table
from linkmail.streaming import ingest, views
from linkmail.streaming.backfill import backfill
from linkmail.workspace import new_scratch_path


def _create_result_store(spark: SparkSession) -> Store:
    return Store.create(spark, new_scratch_path(spark, "store"))


def watch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot files into the link tables. The result matches a single batch load."""
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    files = read_table(spark, data_dir, "snapshot_file")
    backfill(files, "modified_at", partial(ingest.watch_snapshots, store))
    return build_link_listing(store)


def watch_reused_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each snapshot save with its sequence number per path and whether its content changed."""
    store = _create_result_store(spark)
    files = read_table(spark, data_dir, "snapshot_file")
    backfill(files, "modified_at", partial(views.save_log, store))
    return store.table("save_log").drop("content_hash")


def mail_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched messages into ``email``, one commit per micro-batch, and return the table."""
    store = create_working_store(spark, data_dir, "email")
    messages = read_table(spark, data_dir, "mail_message")
    backfill(messages, "fetched_at", partial(ingest.follow_mail, store))
    return build_mail_listing(store)


def stream_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of open tabs and playing videos per day and host."""
    store = _create_result_store(spark)
    captures = read_table(spark, data_dir, "tab_capture")
    backfill(captures, "received_at", partial(views.host_activity, store))
    return store.table("host_activity")


def stream_latest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest capture and its tab count for each group name."""
    store = _create_result_store(spark)
    captures = read_table(spark, data_dir, "tab_capture")
    backfill(captures, "received_at", partial(views.track_latest_captures, store))
    return store.table("latest_capture")


def stream_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the first occurrence of each captured URL that is not in the ``tab`` table."""
    store = _create_result_store(spark)
    import_tables(store, {"tab": read_table(spark, data_dir, "tab")})
    captures = read_table(spark, data_dir, "tab_capture")
    backfill(captures, "received_at", partial(views.track_new_urls, store))
    return store.table("new_url")


def stream_url_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update an index, one row per tag and URL, from each batch of memberships."""
    store = _create_result_store(spark)
    links = read_links(spark, data_dir)
    backfill(
        links.tab_group_tab,
        "id",
        lambda membership_stream: views.url_tag_index(
            store, Links(links.tab, links.tab_group, membership_stream)
        ),
    )
    return store.table("url_tag_index").drop("tab_id")


def stream_mail_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the default search's latest match and match count per year and sender domain."""
    store = _create_result_store(spark)
    backfill(
        read_table(spark, data_dir, "email"),
        "id",
        partial(views.standing_search, store),
    )
    return store.table("standing_search")
