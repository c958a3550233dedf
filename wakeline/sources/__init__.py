"""Readers of the raw feed and of stored tables, and the curated/reject store."""

from wakeline.sources.feed import SchemaMismatch, read_curated, read_feed, read_rejects, sample_rows, validate_feed_schema
from wakeline.sources.store import TrackStore

__all__ = [
    "SchemaMismatch",
    "TrackStore",
    "read_curated",
    "read_feed",
    "read_rejects",
    "sample_rows",
    "validate_feed_schema",
]
