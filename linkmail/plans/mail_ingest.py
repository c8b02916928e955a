"""Load fetched mail into a store, quarantining unparseable records in ``rejected_message``."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, when

from linkmail.operators import mail_load
from linkmail.operators.ids import fill_ids
from linkmail.sources.files import escape_glob
from linkmail.sources.mail_feeds import parse_fetches
from linkmail.sources.store import Append, Store, Upsert
from linkmail.workspace import materialize_with_metrics, scratch_scope, run_concurrently

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_message"


@dataclass(frozen=True)
class LoadCounts:
    """Fetch counts by outcome for one load. A no-op update still counts as updated."""

    inserted: int
    updated: int
    rejected: int


def resolve_cutoff_date(
    since: date | None = None, days: int = 1, today: date | None = None
) -> date:
    """Return ``since`` if given, otherwise the date ``days`` days before today in UTC."""
    return since or (today or datetime.now(UTC).date()) - timedelta(days=days)


def ingest_mail(
    store: Store, source: str | DataFrame, since: date | None = None, days: int = 1
) -> LoadCounts:
    """Upsert the messages received on or after the cutoff date, which defaults to yesterday.

    ``source`` is a message table, a table of exported lines, or a JSON Lines file or directory.
    """
    fetches = parse_fetches(store.spark, source)
    return load_fetches(
        store,
        mail_load.filter_received_since(fetches, resolve_cutoff_date(since, days)),
    )


@scratch_scope()
def load_fetches(
    store: Store,
    fetches: DataFrame,
    sequence_table: str | None = None,
    label: str = "mail",
) -> LoadCounts:
    """Upsert the latest valid fetch of each message into ``email`` in a single commit.

    By default a load takes precedence over all earlier loads. For feeds that can deliver out of
    order, pass a ``sequence_table`` to track the last fetch applied to each message.
    """
    (flattened, fetch_metrics), email, applied_fetches = run_concurrently(
        store.spark,
        lambda: materialize_with_metrics(
            mail_load.flatten(fetches),
            fetches=count("*"),
            rejected=count("reject_reason"),
        ),
        lambda: store.table("email"),
        lambda: _read_applied_fetches(store, sequence_table),
    )
    messages = mail_load.accepted(flattened)
    latest_fetches = store.aligned("email", mail_load.get_latest_fetches(messages))
    writes, write_metrics = materialize_with_metrics(
        mail_load.plan_writes(latest_fetches, email, applied_fetches),
        inserted=count_if(isnull("id")),
    )
    writes_with_ids = fill_ids(writes, ["message_id"], store.last_id("email"))
    changes = {
        "email": Upsert(
            mail_load.build_upsert_rows(messages, writes_with_ids), ["message_id"]
        )
    }
    if fetch_metrics["rejected"] or not store.has(QUARANTINE_TABLE):
        changes[QUARANTINE_TABLE] = Append(
            mail_load.rejected(flattened), key=["fingerprint"]
        )
    if sequence_table:
        changes[sequence_table] = Upsert(
            writes.select("message_id", "seq"), ["message_id"]
        )
    store.commit(changes, label)

    updated = (
        fetch_metrics["fetches"] - fetch_metrics["rejected"] - write_metrics["inserted"]
    )
    counts = LoadCounts(write_metrics["inserted"], updated, fetch_metrics["rejected"])
    log.info("Loaded mail: %s.", counts)
    return counts


def _read_applied_fetches(store: Store, sequence_table: str | None) -> DataFrame | None:
    return (
        store.table(sequence_table)
        if sequence_table and store.has(sequence_table)
        else None
    )


def scan_exports(
    spark: SparkSession, source: str | DataFrame, since: date, output: str
) -> DataFrame:
    """Write exported lines to ``output`` partitioned by status, and return the written rows.

    ``status=kept`` holds the messages received on or after ``since``, with their nested schema.
    ``status=corrupt`` holds the lines that do not parse as messages, with their raw text.
    """
    fetches = mail_load.filter_received_since(parse_fetches(spark, source), since)
    classified = fetches.withColumn(
        "status", when(isnull("id"), "corrupt").otherwise("kept")
    )
    classified.write.partitionBy("status").parquet(output)
    return spark.read.schema(classified.schema).parquet(escape_glob(output))
