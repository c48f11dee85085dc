"""Queries for data quality and for the distribution and cost of bad reviews."""

from pyspark.sql import DataFrame, SparkSession

from ordersight.jobs.audit import audit_foreign_keys
from ordersight.jobs.diagnostics import write_diagnostics
from ordersight.operators import effects, traits
from ordersight.operators.facts import DISTANCE, PURCHASED
from ordersight.plans.inputs import facts, stored_facts
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.storage import materialize, create_scratch_folder


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostic tables as CSV and return their names and sizes."""
    return write_diagnostics(Marketplace(spark, data_dir), create_scratch_folder(spark))


def trait_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bad-review rates by quintile of weight, photo count, description length, seller tenure and catalog size."""
    market = Marketplace(spark, data_dir)
    orders = stored_facts(spark, data_dir, *traits.TRAIT_FACTS)
    return traits.trait_bands(
        traits.order_traits(orders, market["order_items"], market["products"])
    )


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the source tables. The orphaned rows are also written out."""
    return audit_foreign_keys(
        Marketplace(spark, data_dir), create_scratch_folder(spark)
    )


def adjusted_risk_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller, product, category and customer state effects on the bad-review rate, adjusted for each other."""
    return effects.adjusted_effects(
        stored_facts(spark, data_dir, "bad_review", *effects.DIMENSIONS)
    )
