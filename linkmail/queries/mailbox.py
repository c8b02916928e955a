"""Mail search and summary queries."""

from pyspark.sql import DataFrame, SparkSession

from linkmail.operators import mail_reports, search
from linkmail.operators.mail_load import MESSAGE_VALUE_COLUMNS
from linkmail.queries.common import stringify_arrays
from linkmail.sources.tables import read_table

WILDCARD_TERM = "black_friday"


def _read_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "email")


def mail_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Black Friday message of 2024 for each sender domain, ordered by domain."""
    matches = search.search_mail(_read_email(spark, data_dir))
    return stringify_arrays(
        matches.select(
            "message_id", "gmail_link", "id", *MESSAGE_VALUE_COLUMNS, "sender_domain"
        )
    )


def mail_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every ``search_request`` in a single scan and return one row per request and domain."""
    requests = read_table(spark, data_dir, "search_request")
    return search.run_search_requests(_read_email(spark, data_dir), requests)


def mail_match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages matching ``WILDCARD_TERM``, with no year filter or deduplication."""
    matches = search.with_link_and_domain(
        search.filter_by_term(_read_email(spark, data_dir), WILDCARD_TERM)
    )
    return matches.select(
        "message_id", "gmail_link", "sender_domain", "subject", "date"
    )


def mail_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass the date filter for the default search year."""
    return search.filter_by_year(
        _read_email(spark, data_dir), search.DEFAULT_SEARCH_YEAR
    ).select("message_id", "date")


def mail_link_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's Gmail link and the sender domain used to group search results."""
    enriched_emails = search.with_link_and_domain(_read_email(spark, data_dir))
    return enriched_emails.select("message_id", "gmail_link", "sender_domain")


def mail_domain_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, unread count and share of monthly volume per domain and month."""
    return mail_reports.compute_domain_volume(_read_email(spark, data_dir))


def mail_correspondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and date range for each sender-recipient pair."""
    return mail_reports.summarize_correspondents(_read_email(spark, data_dir))


def mail_saved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL found in a message body, with its tab id if the URL has been saved."""
    return mail_reports.extract_mentioned_links(
        _read_email(spark, data_dir), read_table(spark, data_dir, "tab")
    )


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched message with its thread id and thread size."""
    return mail_reports.assign_threads(read_table(spark, data_dir, "mail_message"))
