"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans.complaints import queries as complaints
from ordersight.plans.diagnostics import queries as diagnostics
from ordersight.plans.facts import queries as facts
from ordersight.plans.features import queries as features
from ordersight.plans.models import queries as models

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (facts, diagnostics, complaints, features, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
