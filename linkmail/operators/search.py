"""Text search over mail, and over the whole archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, exists, lit, lower

from linkmail.functions import mail
from linkmail.functions.binding import with_computed_columns
from linkmail.functions.text import contains_pattern, build_search_pattern
from linkmail.functions.times import ntz_to_utc_timestamp
from linkmail.links import Links
from linkmail.operators.keyed import last_per_key
from linkmail.workspace import broadcast_if_small

# The default search finds the latest sale announcement from each retailer.
DEFAULT_SEARCH_TERM = "black friday"
DEFAULT_SEARCH_YEAR = 2024

_SEARCH_RESULT_COLUMNS = ("message_id", "sender", "subject", "date")


def filter_by_term(email: DataFrame, term: str) -> DataFrame:
    """Return messages whose subject and body text contains ``term`` (wildcards: ``%``, ``_``)."""
    return email.filter(
        contains_pattern(mail.searchable_text(), build_search_pattern(lit(term)))
    )


def filter_by_year(email: DataFrame, year: int) -> DataFrame:
    """Return the messages in ``year``, with a cutoff of 00:00 UTC on 31 December."""
    return email.filter(mail.in_search_year(col("date"), lit(year)))


def with_link_and_domain(email: DataFrame) -> DataFrame:
    """Add the ``gmail_link`` that opens each message, and its ``sender_domain``."""
    return email.withColumns(
        {
            "gmail_link": mail.message_link("message_id"),
            "sender_domain": mail.sender_domain(col("sender")),
        }
    )


def search_mail(
    email: DataFrame, term: str = DEFAULT_SEARCH_TERM, year: int = DEFAULT_SEARCH_YEAR
) -> DataFrame:
    """Return the latest match in ``year`` per sender domain, sorted by domain with nulls last."""
    latest = _latest_per_domain(
        filter_by_term(filter_by_year(email, year), term), within=[]
    )
    return latest.orderBy(asc_nulls_last("sender_domain"))


def search_mail_by_year(email: DataFrame, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Return the latest match and ``match_count`` per year and sender domain. Supports streams."""
    matches = _with_year(filter_by_term(email, term)).select(
        *_SEARCH_RESULT_COLUMNS, "target_year"
    )
    return _latest_per_domain(matches, ["target_year"], match_count=count("*")).select(
        "message_id", "target_year", "sender_domain", "subject", "date", "match_count"
    )


def run_search_requests(email: DataFrame, requests: DataFrame) -> DataFrame:
    """Run :func:`search_mail` for a table of terms and years in a single scan of the mail.

    Each message is lowercased once and joined only to the requests for its year.
    """
    pattern = build_search_pattern(col("term")).alias("pattern")
    searches = broadcast_if_small(requests.select("request_id", "target_year", pattern))
    candidates = _with_year(email).join(searches, "target_year", "left_semi")
    matches = (
        with_computed_columns(candidates, text=mail.searchable_text())
        .join(searches, "target_year")
        .filter(contains_pattern(col("text"), col("pattern")))
        .select(*_SEARCH_RESULT_COLUMNS, "request_id", "target_year")
    )
    return _latest_per_domain(matches, ["request_id"]).select(
        "request_id",
        "message_id",
        "target_year",
        "sender_domain",
        "sender",
        "subject",
        "date",
    )


def _with_year(email: DataFrame) -> DataFrame:
    email_with_year = email.withColumn("target_year", mail.search_year(col("date")))
    return email_with_year.filter("target_year IS NOT NULL")


def _latest_per_domain(
    matches: DataFrame, within: Sequence[str], **aggregates: Column
) -> DataFrame:
    keys = [*within, "sender_domain"]
    return last_per_key(
        with_link_and_domain(matches), keys, ["date", "message_id"], **aggregates
    )


def search_archive(links: Links, email: DataFrame, term: str) -> DataFrame:
    """Search links, groups and messages for a case-insensitive literal, with UTC event times."""
    lowercase_term = lower(lit(term))

    def contains_term(text: Column | str) -> Column:
        return lower(text).contains(lowercase_term)

    def select_matches(
        source: str,
        df: DataFrame,
        condition: Column,
        heading_col: str,
        timestamp: Column,
    ) -> DataFrame:
        return df.filter(condition).select(
            lit(source).alias("source"),
            "id",
            col(heading_col).alias("heading"),
            timestamp.alias("happened_at"),
        )

    tab_filter = contains_term("title") | contains_term("url")
    tabs = select_matches(
        "tab", links.tab, tab_filter, "title", ntz_to_utc_timestamp("updated_at")
    )
    group_filter = contains_term("name") | exists("tags", contains_term)
    groups = select_matches(
        "tab_group",
        links.tab_group,
        group_filter,
        "name",
        ntz_to_utc_timestamp("saved_at"),
    )
    message_filter = mail.searchable_text().contains(lowercase_term)
    messages = select_matches("email", email, message_filter, "subject", col("date"))
    return tabs.union(groups).union(messages)
