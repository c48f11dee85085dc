"""Queries that conform the source tables and rate sellers and products."""
