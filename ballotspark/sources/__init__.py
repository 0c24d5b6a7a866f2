"""Readers and writers for the ballot store, result tables and lookups."""

from ballotspark.sources.tables import (
    read_ballots, read_feed, read_table, scan_documents,
)
from ballotspark.sources.sinks import append_table, overwrite_table

__all__ = ["read_ballots", "read_feed", "read_table", "scan_documents",
           "append_table", "overwrite_table"]
