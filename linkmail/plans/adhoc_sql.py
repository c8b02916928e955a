"""Ad-hoc Spark SQL over the store."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from linkmail.links import Links
from linkmail.operators.tags import get_group_tags, get_url_tags

_GROUP_HASH_FUNCTION = """
    CREATE OR REPLACE TEMPORARY FUNCTION calculate_group_hash(urls ARRAY<STRING>)
    RETURNS STRING
    RETURN sha2(concat_ws('', sort_array(urls)), 256)
"""


def register_views(links: Links, email: DataFrame) -> None:
    """Register the four tables, both tag views and ``calculate_group_hash`` in the session."""
    views = {
        "tab": links.tab,
        "tab_group": links.tab_group,
        "tab_group_tab": links.tab_group_tab,
        "email": email,
        "tab_group_with_combined_tags": get_group_tags(links.tab_group),
        "combined_tags_per_url": get_url_tags(links),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    email.sparkSession.sql(_GROUP_HASH_FUNCTION)


def run_sql(
    links: Links,
    email: DataFrame,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Run a SQL statement. Values for ``:name`` or ``?`` are bound, never interpolated."""
    register_views(links, email)
    args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return email.sparkSession.sql(statement, args=args)
