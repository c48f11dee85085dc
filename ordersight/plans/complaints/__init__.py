"""Queries that label review texts and analyse the labels."""
