"""Jobs that write their results to a new output directory without modifying the store."""

import logging

from pyspark.sql import DataFrame

from linkmail.links import Links
from linkmail.operators import retrieval, sites, sketches
from linkmail.sources.tables import write_table
from linkmail.workspace import materialize

log = logging.getLogger(__name__)


def serve_open_requests(links: Links, requests: DataFrame, output: str) -> DataFrame:
    """Write and return the ``answers`` table, and write unmatched requests to ``unanswered``."""
    results = write_table(
        retrieval.resolve_open_requests(links, requests), output, "answers"
    )
    unmatched = write_table(
        retrieval.find_unmatched_requests(requests, results), output, "unanswered"
    )
    log.info(
        "%d requests found nothing; they are listed in %s.", unmatched.count(), output
    )
    return results


def serve_allowed_links(
    links: Links, requests: DataFrame, rules: DataFrame, output: str
) -> DataFrame:
    """Write the unblocked links to ``links_to_open`` and return the outcome of each request."""
    results = materialize(retrieval.resolve_open_requests(links, requests))
    flagged = sites.with_blocked_by(results, rules)
    write_table(
        flagged.filter("blocked_by IS NULL").drop("blocked_by"), output, "links_to_open"
    )
    return retrieval.compute_request_outcomes(requests, flagged, links.tab_group)


def warn_if_empty(df: DataFrame, description: str) -> DataFrame:
    """Log a warning if a single open request matched no links, and return ``df`` unchanged."""
    if df.isEmpty():
        log.warning("No links found for %s.", description)
    return df


def apply_blocklist(captures: DataFrame, rules: DataFrame, output: str) -> DataFrame:
    """Write the allowed tabs to ``tab_capture`` and return all tabs with a ``blocked_by`` column.

    Redelivered rows are deduplicated.
    """
    flagged = sites.with_blocked_by(captures, rules)
    allowed = flagged.filter("blocked_by IS NULL").drop("blocked_by").distinct()
    blocked = flagged.filter("blocked_by IS NOT NULL").distinct()
    written = write_table(allowed, output, "tab_capture")
    return written.unionByName(blocked, allowMissingColumns=True)


def count_senders(email: DataFrame, output: str) -> DataFrame:
    """Write monthly sender sketches and estimate the counts for all periods from them alone."""
    monthly_sketches = write_table(
        sketches.build_monthly_sender_sketches(email), output, "sender_summary"
    )
    return sketches.estimate_sender_counts(monthly_sketches)
