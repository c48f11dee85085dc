"""Queries that build point-in-time history and model features."""
