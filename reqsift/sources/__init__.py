"""Readers and writers for tables, CSV uploads, reports and incrementally merged tables."""
