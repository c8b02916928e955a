"""Test physical plan properties that can't be verified from query results on small tables."""

import re

import pytest

from linkmail import workspace
from linkmail.operators import capture_load, retrieval, sketches
from linkmail.queries import (
    captures,
    estimates,
    lookups,
    mail_loading,
    mailbox,
    tagging,
)
from linkmail.sources.tables import read_links, read_table
from tests.support import get_executed_plan, get_shuffled_columns


def monthly_sender_summaries(spark, data_dir):
    return sketches.build_monthly_sender_sketches(read_table(spark, data_dir, "email"))


@pytest.mark.parametrize(
    "job",
    [
        mail_loading.mail_normalize,
        mailbox.mail_match_text,
        tagging.group_tags,
        lookups.archive_search,
        lookups.recent_tabs,
        lookups.random_urls,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [estimates.approx_hot_urls, estimates.approx_mail_sizes, monthly_sender_summaries],
)
def test_sketch_jobs_do_not_coalesce_partitions(spark, sample_dir, job):
    assert "Coalesce" not in get_executed_plan(job(spark, sample_dir))


def test_search_year_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = get_executed_plan(mailbox.mail_search(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", plan)
    assert "partial_max_by" in plan


def test_group_lookup_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(lookups.latest_group_urls(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(group_id,", plan)
    assert "ReadSchema: struct<id:bigint,url:string>" in plan


@pytest.mark.parametrize(
    "job",
    [mailbox.mail_search_params, tagging.domain_auto_tags, captures.video_resume_urls],
)
def test_rule_and_request_joins_add_no_shuffle_or_cross_join(
    spark, sample_dir, cluster_like, job
):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


def test_large_parameter_table_is_not_broadcast(spark):
    def get_join_plan(num_rows: int) -> str:
        parameters_df = workspace.broadcast_if_small(spark.range(num_rows))
        return get_executed_plan(spark.range(10**12).join(parameters_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(100)
    assert "Broadcast" not in get_join_plan(10**9)


def test_get_accepted_tabs_does_not_shuffle_urls_or_titles(
    spark, awkward_dir, cluster_like
):
    captures_df, rules_df = (
        read_table(spark, awkward_dir, name) for name in ("tab_capture", "url_rule")
    )
    screened_df = capture_load.apply_block_rules(captures_df, rules_df, "watch")
    shuffles = get_shuffled_columns(
        capture_load.get_accepted_tabs(screened_df, captures_df.filter("position = 0"))
    )
    assert shuffles and not any(columns & {"url", "title"} for columns in shuffles)


def test_tab_group_join_scans_titles_once_and_shuffles_hashes_once(
    spark, awkward_dir, cluster_like
):
    joined_df = retrieval.join_tabs_with_groups(read_links(spark, awkward_dir))
    assert (
        len(
            re.findall(r"FileScan parquet \[[^\]]*title#", get_executed_plan(joined_df))
        )
        == 1
    )
    assert (
        sum("url_hash" in columns for columns in get_shuffled_columns(joined_df)) == 1
    )
