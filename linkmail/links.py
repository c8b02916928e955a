"""The three link tables and the base joins shared by most operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Links:
    """Saved URLs (``tab``), saved versions of collections (``tab_group``) and their bridge table.

    A bridge row is a *membership*, and its tab a *member*, only if both its tab and its group
    exist.
    """

    tab: DataFrame
    tab_group: DataFrame
    tab_group_tab: DataFrame

    def tabs(self, *columns: str | Column) -> DataFrame:
        """Select ``tab_id`` and the given columns from the tab table."""
        return self.tab.select(col("id").alias("tab_id"), *columns)

    def groups(self, *columns: str | Column) -> DataFrame:
        """Select ``group_id`` and the given columns from the group table."""
        return self.tab_group.select(col("id").alias("group_id"), *columns)

    def bridge(self, *columns: str | Column) -> DataFrame:
        """Select ``tab_id``, ``group_id`` and ``columns`` from all bridge rows, even orphans."""
        return self.tab_group_tab.select("tab_id", "group_id", *columns)

    def memberships(self, *columns: str | Column) -> DataFrame:
        """Like :meth:`bridge`, but exclude orphaned rows whose tab or group is missing."""
        bridge_df = self.bridge(*columns)
        return (
            bridge_df.join(self.tabs(), "tab_id", "left_semi")
            .join(self.groups(), "group_id", "left_semi")
            .select(*bridge_df.columns)
        )
