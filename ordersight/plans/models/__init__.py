"""Queries that train, apply and evaluate risk models."""
