"""Queries that show where bad reviews occur and what they cost."""
