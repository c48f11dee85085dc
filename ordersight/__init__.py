"""Identify the marketplace orders, sellers and products most likely to receive a bad review, using Apache Spark."""

from ordersight.session import build_session
from ordersight.sources.marketplace import Marketplace, MissingInputError

__all__ = ["Marketplace", "MissingInputError", "build_session"]
