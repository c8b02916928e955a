from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from linkmail.llm.shards import assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    sort_by_id,
    edge_case_rows,
    prose,
    rows_with_skewed_ids,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def reference_shard_assignment(docs: list[tuple], num_shards: int) -> list[tuple]:
    doc_sizes = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in sort_by_id(docs)
    ]
    total = sum(size for _, size in doc_sizes)
    offset = 0
    slots = Counter()
    result = []
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        result.append((doc_id, size, shard, slots[shard]))
        offset, slots[shard] = offset + size, slots[shard] + 1
    return result


def layout(sharded_df) -> list[tuple]:
    return rows(
        sharded_df.select("doc_id", "size", "shard", "slot").orderBy("shard", "slot")
    )


@pytest.mark.parametrize("shards", [1, 16, 500])
def test_shard_assignment_matches_reference_on_edge_cases(spark, shards):
    sharded_df = assign_shards(
        add_conflicting_columns(create_docs_df(spark, edge_case_rows())), shards
    )
    assert layout(sharded_df) == reference_shard_assignment(edge_case_rows(), shards)
    assert sharded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert "SinglePartition" not in get_executed_plan(sharded_df)
    assert get_executed_plan(sharded_df).count("Exchange") == 1


def test_written_shards_are_balanced_and_ordered(spark, tmp_path):
    docs = [(i**3, prose(i, 5 + i % 70)) for i in range(600)]
    written_df = write_shards(create_docs_df(spark, docs), str(tmp_path / "shards"), 3)
    assert layout(written_df) == reference_shard_assignment(docs, 3)

    shard_files = [
        sorted((tmp_path / f"shards/shard={n}").glob("*.parquet")) for n in range(3)
    ]
    shards = [
        [t for f in files for t in pq.read_table(f)["text"].to_pylist()]
        for files in shard_files
    ]
    assert sum(shards, []) == [text for _, text in docs]
    sizes = [sum(len(text) + 1 for text in shard) for shard in shards]
    assert all(
        abs(size - sum(sizes) / 3) <= max(len(text) for _, text in docs)
        for size in sizes
    )


def test_skewed_ids_are_spread_across_partitions(spark):
    docs = rows_with_skewed_ids()
    sharded_df = assign_shards(create_docs_df(spark, docs), 16)
    assert layout(sharded_df) == reference_shard_assignment(docs, 16)
    partition_sizes = Counter(
        pid for pid, _ in rows(sharded_df.select(spark_partition_id(), "slot"))
    )
    assert max(partition_sizes.values()) < len(docs) / 5


def test_preserves_order_of_ids_beyond_double_precision(spark):
    docs = [(2**62 + i, prose(i, 5)) for i in range(200)]
    assert layout(
        assign_shards(create_docs_df(spark, docs), 4)
    ) == reference_shard_assignment(docs, 4)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        layout(write_shards(create_docs_df(spark, []), str(tmp_path / "shards"), 16))
        == []
    )
