"""Transform fetched messages (see :mod:`linkmail.sources.mail_feeds`) into mail table rows."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from linkmail.functions import mail
from linkmail.functions.binding import with_computed_columns
from linkmail.functions.times import utc_date, utc_midnight
from linkmail.operators.keyed import semi_join_batch
from linkmail.operators.ordering import with_sequence_columns

MESSAGE_VALUE_COLUMNS = ("sender", "recipient", "subject", "body", "date", "labels")

_RAW_FIELDS = ("id", "internaldate", "labelids", "payload")


def filter_received_since(fetches: DataFrame, since: date) -> DataFrame:
    """Add ``received_at`` and keep the fetches received at or after 00:00 UTC on ``since``.

    Fetches with an unknown receipt time, including corrupt lines, are also kept.
    """
    parsed_time = mail.received_at(col("internaldate"), col("payload"))
    timestamped = with_computed_columns(
        fetches, received_at=when(col("id").isNotNull(), parsed_time)
    )
    received_at = col("received_at")
    return timestamped.filter(
        received_at.isNull() | (received_at >= utc_midnight(lit(since)))
    )


def build_header_columns() -> dict[str, Column]:
    """Build the ``sender``, ``recipient`` and ``subject`` expressions for a fetch."""
    payload = col("payload")
    return {
        "sender": coalesce(mail.get_header(payload, "From"), lit(mail.DEFAULT_SENDER)),
        "recipient": mail.parse_recipients(mail.get_header(payload, "To")),
        "subject": coalesce(
            mail.get_header(payload, "Subject"), lit(mail.DEFAULT_SUBJECT)
        ),
    }


def flatten(fetches: DataFrame) -> DataFrame:
    """Flatten each fetch into ``message_id`` and ``MESSAGE_VALUE_COLUMNS``, without a shuffle.

    A malformed fetch doesn't fail the batch. It gets null values, a ``reject_reason``
    (``corrupt_line``, ``bad_date`` or ``bad_body``) and its original text as ``record``.
    """
    passthrough_columns = [
        name for name in fetches.columns if name not in (*_RAW_FIELDS, "corrupt_line")
    ]
    parsed_fields, output_columns = _build_flatten_expressions()
    return with_computed_columns(fetches, **parsed_fields).select(
        *passthrough_columns, *output_columns
    )


@cache
def _build_flatten_expressions() -> tuple[dict[str, Column], list[Column]]:
    """Build the large :func:`flatten` expressions, cached so streams don't rebuild them per batch."""
    payload = col("payload")
    parsed_fields = {
        "sent": mail.parse_sent_date(payload),
        "content": mail.extract_text_body(payload),
    }
    reject_reason = (
        when(col("id").isNull(), "corrupt_line")
        .when(col("sent.status") == "unreadable", "bad_date")
        .when(col("content.source") == "undecodable", "bad_body")
    )
    values = build_header_columns() | {
        "body": col("content.text"),
        "date": col("sent.date"),
        "labels": coalesce("labelids", array()),
    }
    raw_record = coalesce("corrupt_line", to_json(struct(*_RAW_FIELDS)))
    return parsed_fields, [
        col("id").alias("message_id"),
        *(
            when(reject_reason.isNull(), values[name]).alias(name)
            for name in MESSAGE_VALUE_COLUMNS
        ),
        reject_reason.alias("reject_reason"),
        when(reject_reason.isNotNull(), raw_record).alias("record"),
    ]


def accepted(flattened: DataFrame) -> DataFrame:
    return flattened.filter("reject_reason IS NULL").select(
        "seq", "message_id", *MESSAGE_VALUE_COLUMNS
    )


def rejected(flattened: DataFrame) -> DataFrame:
    """Return each distinct rejected record with its reason and a ``fingerprint`` stable across reruns."""
    fingerprint = sha2(concat_ws("\n", "file_name", "record"), 256).alias("fingerprint")
    return (
        flattened.filter("reject_reason IS NOT NULL")
        .select(fingerprint, "file_name", "message_id", "reject_reason", "record")
        .distinct()
    )


def get_latest_fetches(messages: DataFrame) -> DataFrame:
    """Return ``(message_id, seq)`` for the latest fetch of each accepted message."""
    return messages.groupBy("message_id").agg(F.max("seq").alias("seq"))


def plan_writes(
    latest_fetches: DataFrame, email: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Add the stored ``id`` (null for a new message) to the output of :func:`get_latest_fetches`.

    A message is skipped unless its latest fetch is newer than the ``seq`` already ``applied`` for
    it. Only key columns are used, so message bodies don't pass through these joins.
    """
    key = "message_id"
    writes = latest_fetches.join(email.select(key, "id"), key, "left")
    if applied is not None:
        applied_seqs = applied.withColumnRenamed("seq", "applied_seq")
        writes = writes.join(applied_seqs, key, "left").filter(
            "applied_seq IS NULL OR seq > applied_seq"
        )
    return writes.select(key, "seq", "id")


def build_upsert_rows(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Build an ``email`` row for each planned write, taking all values from the fetch it refers to."""
    # A fetch that was delivered twice matches twice in the join, so deduplicate the result.
    row_number = F.row_number().over(Window.partitionBy("message_id").orderBy("id"))
    matched = messages.join(writes, ["message_id", "seq"]).withColumn(
        "copy", row_number
    )
    return matched.filter("copy = 1").select("id", "message_id", *MESSAGE_VALUE_COLUMNS)


def count_daily_outcomes(fetches: DataFrame, email: DataFrame) -> DataFrame:
    """Count the fetches that a load would insert, update and reject, per UTC day.

    The first accepted fetch of a message that isn't stored counts as an insert. Every other
    accepted fetch counts as an update, even if nothing changes.
    """
    is_accepted = col("reject_reason").isNull()
    daily_counts = (
        flatten(fetches)
        .groupBy("message_id", utc_date("fetched_at").alias("fetch_day"))
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
            F.min(when(is_accepted, col("seq"))).alias("first_seq"),
        )
    )
    # After the aggregation a message has one row per day, however often it was fetched.
    is_first = col("first_seq") == F.min("first_seq").over(
        Window.partitionBy("message_id")
    )
    fetched_ids = fetches.select(col("id").alias("message_id"))
    stored = semi_join_batch(
        email.select("message_id", "id"), fetched_ids, ["message_id"]
    )
    insert_count = count_if(col("is_first") & col("id").isNull())
    return (
        daily_counts.withColumn("is_first", is_first)
        .join(stored, "message_id", "left")
        .groupBy("fetch_day")
        .agg(
            insert_count.alias("inserted"),
            (F.sum("accepted") - insert_count).alias("updated"),
            F.sum("rejected").alias("rejected"),
        )
    )


def compute_label_changes(fetches: DataFrame, email: DataFrame) -> DataFrame:
    """Return the labels each fetch ``added`` or ``removed`` since the previous fetch or stored row."""

    def normalize_labels(column: str) -> Column:
        return array_compact(coalesce(column, array())).alias("labels")

    fetched = fetches.select(
        col("id").alias("message_id"), "seq", normalize_labels("labelids")
    )
    # The stored labels are the initial state: their null ``seq`` sorts before every fetch.
    stored = semi_join_batch(
        email.select("message_id", normalize_labels("labels")), fetched, ["message_id"]
    )
    states = fetched.unionByName(stored, allowMissingColumns=True)
    changes = create_map(
        lit("added"),
        array_except("labels", "previous_labels"),
        lit("removed"),
        array_except("previous_labels", "labels"),
    )
    return (
        with_sequence_columns(states, "message_id", ["seq"], previous=["labels"])
        .select("seq", "message_id", explode(changes).alias("change", "changed"))
        .select("seq", explode("changed").alias("label"), "message_id", "change")
    )
