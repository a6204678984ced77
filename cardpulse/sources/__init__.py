"""Readers and writers for the raw exports and the tables derived from them."""

from cardpulse.sources.raw import RawTables, read_cards, read_feed, read_holders, read_lookup_source

__all__ = ["RawTables", "read_cards", "read_feed", "read_holders", "read_lookup_source"]
