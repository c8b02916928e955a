"""Helpers for building small test tables and comparing results."""

import base64
import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmail import Links
from linkmail.schemas import TABLES

# Disable automatic broadcast joins and AQE partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def day(offset: float) -> datetime:
    """Return the naive datetime ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=offset)


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def fingerprint(urls: Iterable[str]) -> str:
    return hashlib.sha256(b"".join(sorted(url.encode() for url in urls))).hexdigest()


def encode_base64url(text: str | bytes) -> str:
    return base64.urlsafe_b64encode(
        text.encode() if isinstance(text, str) else text
    ).decode()


def payload(body: str | None = None, **headers: str | None) -> dict:
    header_list = [
        {"name": name.replace("_", "-"), "value": value}
        for name, value in headers.items()
    ]
    return {
        "headers": header_list,
        "body": {"data": None if body is None else encode_base64url(body)},
    }


def make_snapshot_json(
    groups: Mapping[str, Iterable[str]], title: str = "t", **extra
) -> str:
    """Build a snapshot JSON document that declares the given groups of URLs."""
    tabs = [
        {"title": title, "url": url, "group": name}
        for name, urls in groups.items()
        for url in urls
    ]
    return json.dumps(
        {"groups": [{"name": name} for name in groups], "tabs": tabs, **extra}
    )


def arrow_table(schema: str, data: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; omitted values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, data: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, data), TABLES.get(schema, schema))


def make_links(
    spark: SparkSession, members: Mapping[int, Iterable[int]], **names: str
) -> Links:
    """Build link tables from a mapping of group id to tab ids; ``g3="work"`` names group 3."""
    pairs = [
        (tab, group, i) for group, tabs in members.items() for i, tab in enumerate(tabs)
    ]
    return Links(
        table(
            spark,
            "tab",
            [(tab, f"t{tab}", f"u{tab}") for tab in {pair[0] for pair in pairs}],
        ),
        table(
            spark,
            "tab_group",
            [(g, names.get(f"g{g}", f"g{g}"), [], f"h{g}") for g in members],
        ),
        table(
            spark,
            "tab_group_tab",
            [(row_id, *pair) for row_id, pair in enumerate(pairs, 1)],
        ),
    )


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write every archive table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, converting timezone-aware timestamps to UTC."""
    arrow = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(_to_utc, column.to_pylist()) for column in arrow.columns)))


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect non-nested rows into a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows(result)
    )


def evaluate(
    spark: SparkSession, schema: str, inputs: Iterable, expression: Column
) -> list:
    """Evaluate an expression for each input, given as a row tuple or a single column's value."""
    input_rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        value for (value,) in rows(table(spark, schema, input_rows).select(expression))
    ]


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [
        set(re.findall(r"(\w+)#\d+", column_list)) for column_list in exchange_inputs
    ]
