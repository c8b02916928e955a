"""Jobs that parse fetched mail and load it into the ``email`` table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from linkmail.functions import mail
from linkmail.functions.binding import with_computed_columns
from linkmail.operators import mail_load, search
from linkmail.plans import mail_ingest
from linkmail.queries.common import (
    stringify_arrays,
    build_mail_listing,
    create_working_store,
)
from linkmail.sources.mail_feeds import parse_fetches
from linkmail.sources.tables import read_table
from linkmail.workspace import new_scratch_path

CUTOFF_DATE = mail_ingest.resolve_cutoff_date(days=134, today=date(2025, 3, 15))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_message")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fetches(spark, _read_messages(spark, data_dir))


def mail_scan_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per exported message received since ``CUTOFF_DATE`` and per corrupt line."""
    lines = read_table(spark, data_dir, "mail_export_line")
    scanned = mail_ingest.scan_exports(
        spark, lines, CUTOFF_DATE, new_scratch_path(spark, "scan")
    )
    return scanned.select(
        "file_name", "status", col("id").alias("message_id"), "received_at"
    )


def mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's sender and subject (with defaults) and its raw To and Date headers."""
    header_columns = mail_load.build_header_columns()
    payload = col("payload")
    return _read_messages(spark, data_dir).select(
        "fetch_seq",
        header_columns["sender"].alias("sender"),
        header_columns["subject"].alias("subject"),
        mail.get_header(payload, "To").alias("to_header"),
        mail.get_header(payload, "Date").alias("date_header"),
    )


def mail_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetch's To header into one row per recipient."""
    recipients = posexplode(mail_load.build_header_columns()["recipient"]).alias(
        "position", "recipient"
    )
    return _read_messages(spark, data_dir).select("fetch_seq", recipients)


def mail_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetch's sent date, with a status of ``ok``, ``absent`` or ``unreadable``."""
    parsed = with_computed_columns(
        _read_messages(spark, data_dir), sent=mail.parse_sent_date(col("payload"))
    )
    return parsed.select("fetch_seq", "sent.status", "sent.date")


def mail_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's decoded body text and the MIME part it came from, if any."""
    decoded = with_computed_columns(
        _read_messages(spark, data_dir), content=mail.extract_text_body(col("payload"))
    )
    return decoded.select("fetch_seq", "content.*").toDF(
        "fetch_seq", "body_source", "body"
    )


def mail_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fetch to its stored form. An invalid date or body sets ``reject_reason``."""
    flattened = mail_load.flatten(_read_fetches(spark, data_dir)).withColumnRenamed(
        "seq", "fetch_seq"
    )
    return stringify_arrays(
        flattened.select(
            "fetch_seq", "message_id", *mail_load.MESSAGE_VALUE_COLUMNS, "reject_reason"
        )
    )


def ingest_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetches received on or after ``CUTOFF_DATE`` and return the full ``email`` table.

    Each message takes all its values from its latest valid fetch. Existing messages keep their id.
    """
    store = create_working_store(spark, data_dir, "email")
    mail_ingest.ingest_mail(store, _read_messages(spark, data_dir), CUTOFF_DATE)
    return build_mail_listing(store)


def mail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exported lines, with no date cutoff, and return the ``email`` table."""
    store = create_working_store(spark, data_dir, "email")
    lines = read_table(spark, data_dir, "mail_export_line")
    mail_ingest.load_fetches(store, parse_fetches(spark, lines))
    return build_mail_listing(store)


def mail_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the mail load and count the outcomes by UTC fetch date."""
    return mail_load.count_daily_outcomes(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "email")
    )


def mail_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per fetch and label added or removed, e.g. when mail is read or archived."""
    email = read_table(spark, data_dir, "email")
    changes = mail_load.compute_label_changes(_read_fetches(spark, data_dir), email)
    return changes.withColumnRenamed("seq", "fetch_seq")


def ingest_then_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported lines, then run the default mail search and flag newly inserted hits."""
    store = create_working_store(spark, data_dir, "email")
    is_new = (col("id") > store.last_id("email")).alias("is_new")
    lines = read_table(spark, data_dir, "mail_export_line")
    mail_ingest.load_fetches(store, parse_fetches(spark, lines))
    hits = search.search_mail(store.table("email"))
    return hits.select(
        "message_id", "sender_domain", "sender", "subject", "date", is_new
    )
