"""Readers and writers for source tables, CSV exports, the label log and persisted results."""
