"""Readers and writers: stored tables, request feeds, the legacy dump, JDBC."""

from innkeep.sources.tables import Lodging, read_feed, read_table

__all__ = ["Lodging", "read_feed", "read_table"]
