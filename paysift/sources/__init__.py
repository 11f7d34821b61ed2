"""Readers for the payment feeds and the raw CSV drops."""

from paysift.sources.tables import (
    FEEDS,
    Feeds,
    read_feeds,
    read_table,
)

__all__ = ["FEEDS", "Feeds", "read_feeds", "read_table"]
