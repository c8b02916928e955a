"""Integrity constraints on the store's tables. Parquet doesn't enforce them, so a job checks them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    nullif,
    when,
)

from linkmail.functions.groups import url_hash
from linkmail.links import Links
from linkmail.operators.fingerprints import compute_fingerprints
from linkmail.workspace import materialize, prepare_for_join


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on one table. In addition, ``id`` must be unique, but is null until assigned."""

    # The natural key must be unique and not null. It identifies the violating rows in the report.
    key_name: str
    key: Sequence[str]
    required: Sequence[str] = ()
    # Foreign keys: maps a key column to the table whose ids it references.
    parents: Mapping[str, str] = field(default_factory=dict)


TABLE_CONSTRAINTS = {
    "tab": TableConstraints("url", ["url"], required=["title"]),
    "tab_group": TableConstraints("url_hash", ["url_hash"], required=["name"]),
    "tab_group_tab": TableConstraints(
        "pair",
        ["tab_id", "group_id"],
        parents={"tab_id": "tab", "group_id": "tab_group"},
    ),
    "email": TableConstraints("message_id", ["message_id"]),
}


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, rule, key_value, row_count)`` for each violation in the four tables."""
    reports = [
        report.select(lit(name).alias("table_name"), "rule", "key_value", "row_count")
        for name, constraints in TABLE_CONSTRAINTS.items()
        for report in (
            _find_violations_by_natural_key(tables[name], constraints, tables),
            _find_duplicate_ids(tables[name]),
        )
    ]
    return reduce(DataFrame.union, reports)


def _find_violations_by_natural_key(
    table: DataFrame, constraints: TableConstraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Check all of a table's declared constraints using a single aggregation by natural key."""
    key_counts = table.groupBy(*constraints.key).agg(
        count("*").alias("rows"),
        *(
            count_if(col(name).isNull()).alias(f"{name}_null")
            for name in constraints.required
        ),
    )
    row_count = col("rows")
    has_null_key = reduce(or_, (col(name).isNull() for name in constraints.key))
    violation_counts: dict[str, Column] = {
        f"{constraints.key_name}_null": when(has_null_key, row_count),
        f"{constraints.key_name}_unique": when(
            ~has_null_key & (row_count > 1), row_count
        ),
        **{f"{name}_null": col(f"{name}_null") for name in constraints.required},
    }
    for foreign_key, parent in constraints.parents.items():
        found_column = f"{foreign_key}_found"
        parent_ids = (
            tables[parent].select(col("id").alias(foreign_key)).dropna().distinct()
        )
        parent_ids = prepare_for_join(parent_ids, partner=table).withColumn(
            found_column, lit(True)
        )
        key_counts = key_counts.join(parent_ids, foreign_key, "left")
        rule = f"{foreign_key.removesuffix('_id')}_missing"
        violation_counts[rule] = when(
            ~has_null_key & col(found_column).isNull(), row_count
        )

    key_text = array_join(
        array(*(col(name).cast("string") for name in constraints.key)), ":", ""
    )
    counts_by_rule = create_map(
        *(part for rule, n in violation_counts.items() for part in (lit(rule), n))
    )
    return key_counts.select(
        key_text.alias("key_value"), explode(counts_by_rule).alias("rule", "row_count")
    ).filter("row_count > 0")


def _find_duplicate_ids(table: DataFrame) -> DataFrame:
    return (
        table.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
        .withColumns({"rule": lit("id_unique"), "key_value": col("id").cast("string")})
    )


def audit_group_hashes(links: Links) -> DataFrame:
    """Find groups whose stored hash doesn't match their members, or that duplicate an older group."""
    members = links.bridge().join(links.tabs("url"), "tab_id")
    hashes = compute_fingerprints(members, "group_id", source=links.tab_group_tab)
    current_hash = coalesce("url_hash", url_hash(array().cast("array<string>")))
    recomputed = materialize(
        links.groups(col("url_hash").alias("stored_hash"))
        .join(hashes, "group_id", "left")
        .select(
            "group_id",
            current_hash.alias("current_hash"),
            coalesce("member_count", lit(0)).alias("member_count"),
            (current_hash != col("stored_hash")).alias("is_stale"),
        )
    )
    duplicate_hashes = (
        recomputed.groupBy("current_hash")
        .agg(F.min("group_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_of = nullif("original", "group_id").alias("duplicate_of")
    return (
        recomputed.join(
            prepare_for_join(duplicate_hashes, partner=recomputed),
            "current_hash",
            "left",
        )
        .select(*recomputed.columns, duplicate_of)
        .filter("is_stale OR duplicate_of IS NOT NULL")
    )
