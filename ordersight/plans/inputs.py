"""Load order facts from a data directory, selecting only the columns a query needs."""

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators.facts import order_facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import materialize


def facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the requested fact columns for single-pass use."""
    return order_facts(Marketplace(spark, data_dir), columns)


def stored_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the requested fact columns for reuse across multiple passes."""
    return materialize(facts(spark, data_dir, *columns))
