"""Mail reports: volume by domain, correspondents, mentioned links and threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    trim,
    trunc,
    try_element_at,
)

from linkmail.functions import mail
from linkmail.functions.times import utc_date
from linkmail.operators.components import link_by_shared_keys, summarize_components
from linkmail.operators.keyed import last_per_key
from linkmail.workspace import materialize


def compute_domain_volume(email: DataFrame) -> DataFrame:
    """Compute the message count, unread count and monthly share per sender domain and UTC month."""
    with_month = email.withColumn("month", trunc(utc_date("date"), "month"))
    volume = with_month.groupBy(
        mail.extract_sender_domain(col("sender")).alias("domain"), "month"
    ).agg(
        count("*").alias("messages"),
        count_if(array_contains("labels", "UNREAD")).alias("unread"),
    )
    # Safe to broadcast: there is one row per calendar month regardless of mail volume.
    monthly_totals = broadcast(
        with_month.groupBy(col("month").alias("whole_month")).count()
    )
    return volume.join(
        monthly_totals, col("month").eqNullSafe(col("whole_month"))
    ).select(*volume.columns, (col("messages") / col("count")).alias("month_share"))


def summarize_correspondents(email: DataFrame) -> DataFrame:
    """Return the message count and date range for each pair of sender and recipient addresses."""
    recipients = array_distinct(mail.extract_addresses(array_join("recipient", " ")))
    pairs = email.select(
        try_element_at(mail.extract_addresses("sender"), lit(-1)).alias("from_address"),
        explode(recipients).alias("to_address"),
        "date",
    )
    return (
        pairs.filter("from_address IS NOT NULL")
        .groupBy("from_address", "to_address")
        .agg(
            count("*").alias("messages"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def extract_mentioned_links(email: DataFrame, tab: DataFrame) -> DataFrame:
    """Return each URL in the bodies with its message count, latest date and ``tab_id``, if saved."""
    return (
        email.select(explode(mail.extract_links("body")).alias("url"), "date")
        .groupBy("url")
        .agg(count("*").alias("messages"), F.max("date").alias("last_date"))
        .join(tab.select("url", col("id").alias("tab_id")), "url", "left")
    )


def assign_threads(messages: DataFrame) -> DataFrame:
    """Assign each message in a message table to a thread, identified by its lowest message id.

    Messages are linked by the ``Message-ID`` and ``In-Reply-To`` headers of their latest fetch, so
    replies to the same missing message still share a thread.
    """
    header_values = [
        nullif(trim(mail.get_header(col("payload"), name, any_case=True)), lit(""))
        for name in ("Message-ID", "In-Reply-To")
    ]
    fetches = messages.select(
        col("id").alias("message_id"),
        col("fetch_seq").alias("item"),
        array_distinct(array_compact(array(*header_values))).alias("keys"),
    )
    latest_fetches = materialize(last_per_key(fetches, ["message_id"], ["item"]))
    component_labels = link_by_shared_keys(
        latest_fetches.select("item", explode("keys").alias("key"))
    )
    return summarize_components(latest_fetches, component_labels, "message_id").select(
        "message_id", col("lowest").alias("thread_id"), col("size").alias("thread_size")
    )
