"""Spark jobs that load, maintain and search a large archive of saved links and mail."""

from linkmail.links import Links
from linkmail.session import session_builder
from linkmail.sources.store import Store

__all__ = ["Links", "Store", "session_builder"]
