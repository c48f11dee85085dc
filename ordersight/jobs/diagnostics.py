"""Run all order outcome diagnostics on the source tables and write the results as CSV."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ordersight.complaints import analysis, reviews
from ordersight.complaints.labels import get_labelled_complaints
from ordersight.operators import concentration, customers, quality, segments, targets
from ordersight.operators.facts import order_facts
from ordersight.operators.scorecards import SCORECARD_FACTS, entity_scorecards
from ordersight.session import run_concurrently
from ordersight.sources.csv_files import empty_csv, write_csv
from ordersight.sources.marketplace import Marketplace
from ordersight.sources.schemas import CORE_TABLES
from ordersight.sources.storage import exists, local_table, materialize, scratch_scope

REPORT_DECIMALS = 4
COMPLAINT_TABLES = (
    "complaint_value",
    "complaint_crosstab",
    "complaint_hotspots",
    "complaint_distribution",
    "complaints_by_lateness",
    "complaint_coverage",
    "late_label_agreement",
)

_REQUIRED_FACT_COLUMNS = sorted(
    {
        "order_status",
        "days_late",
        *SCORECARD_FACTS,
        *quality.CANDIDATE_FEATURES,
        *targets.ORDER_MEASURES,
        *segments.MIN_REGION_ORDERS,
        *customers.BUYER_FACTS,
        *reviews.SAMPLE_COLUMNS,
    }
)

Analyses = dict[str, Callable[[], DataFrame]]

logger = logging.getLogger(__name__)


def _build_outcome_analyses(market: Marketplace, facts: DataFrame) -> Analyses:
    scorecards = materialize(entity_scorecards(market["order_items"], facts))
    on_time_complaints = reviews.filter_on_time_complaints(facts)
    return {
        "missing_profile": lambda: quality.missing_profile(facts),
        "zero_installments": lambda: quality.zero_installments(
            market["order_payments"]
        ),
        "geolocation_duplicates": lambda: quality.geolocation_duplicates(
            market["geolocation"]
        ),
        "status_score_counts": lambda: quality.status_score_counts(facts),
        "target_prevalence": lambda: targets.target_prevalence(facts),
        "reviews_by_lateness": lambda: targets.reviews_by_lateness(facts),
        "target_overlap": lambda: targets.target_overlap(facts),
        "entity_coverage": lambda: concentration.entity_coverage(scorecards),
        "worst_entities": lambda: concentration.worst_entities(scorecards),
        "worst_decile_share": lambda: concentration.worst_decile_share(scorecards),
        "driver_comparison": lambda: concentration.compare_risk_factors(
            facts, scorecards
        ),
        "category_rates": lambda: segments.category_rates(facts).orderBy("risk_rank"),
        "price_by_outcome": lambda: targets.price_by_outcome(facts),
        "payment_type_rates": lambda: segments.payment_type_rates(facts).orderBy(
            "risk_rank"
        ),
        "distance_effect": lambda: targets.distance_effect(facts),
        "monthly_trend": lambda: segments.monthly_trend(facts).orderBy(
            "purchase_month"
        ),
        "region_rates": lambda: segments.region_rates(facts).orderBy(
            "dimension", "risk_rank"
        ),
        "lane_rates": lambda: segments.lane_rates(facts).orderBy("risk_rank"),
        "revenue_at_risk": lambda: customers.revenue_at_risk(facts),
        "repurchase_cohorts": lambda: customers.repurchase_cohorts(facts),
        "downstream_gap": lambda: customers.downstream_gap(
            customers.repurchase_cohorts(facts), facts
        ),
        "on_time_complaint_words": lambda: reviews.get_top_words(on_time_complaints),
        "on_time_complaint_sample": lambda: reviews.sample_reviews(
            on_time_complaints.select(*reviews.SAMPLE_COLUMNS)
        ),
    }


def _build_complaint_analyses(market: Marketplace, facts: DataFrame) -> Analyses:
    if "label_log" not in market:
        logger.info("There is no label_log, so the complaint tables are skipped.")
        return {}
    log = market["label_log"]
    taxonomy = market["complaint_taxonomy"]
    labelled = get_labelled_complaints(facts, log)
    complaints = materialize(
        labelled.select("category_id", "is_late", "primary_category", "order_value")
    )
    return {
        "complaint_value": lambda: analysis.complaint_value(
            complaints, taxonomy
        ).orderBy("value_rank"),
        "complaint_crosstab": lambda: analysis.complaint_crosstab(complaints, taxonomy),
        "complaint_hotspots": lambda: analysis.complaint_hotspots(
            analysis.complaint_crosstab(complaints, taxonomy)
        ),
        "complaint_distribution": lambda: analysis.complaint_distribution(
            complaints, taxonomy
        ),
        "complaints_by_lateness": lambda: analysis.complaints_by_lateness(
            complaints, taxonomy
        ),
        "complaint_coverage": lambda: analysis.complaint_coverage(facts, log),
        "late_label_agreement": lambda: analysis.late_label_agreement(complaints),
    }


def write_diagnostics(
    market: Marketplace, folder: str, facts: DataFrame | None = None
) -> DataFrame:
    """Write every analysis to ``<folder>/<name>`` and return the ``table_name`` and ``n_rows`` of each.

    The facts and scorecards are built once, and the analyses run concurrently on them, each reading only the columns
    it needs. Pass ``facts`` if they are already materialized. Without a ``label_log`` the complaint tables are skipped,
    and any from a previous run are truncated to their header, so that stale results are not mixed with new ones.
    """
    market.require(*CORE_TABLES)

    def write_analysis(name: str, build: Callable[[], DataFrame]) -> int:
        return write_csv(build(), f"{folder}/{name}", REPORT_DECIMALS).count()

    with scratch_scope(market.spark):
        facts = (
            materialize(order_facts(market, _REQUIRED_FACT_COLUMNS))
            if facts is None
            else facts
        )
        analyses = _build_complaint_analyses(market, facts) | _build_outcome_analyses(
            market, facts
        )
        writes = {
            name: partial(write_analysis, name, build)
            for name, build in analyses.items()
        }
        row_counts = run_concurrently(market.spark, writes)
    for path in (
        f"{folder}/{name}" for name in COMPLAINT_TABLES if name not in row_counts
    ):
        if exists(market.spark, path):
            empty_csv(market.spark, path)
    return local_table(
        market.spark, sorted(row_counts.items()), "table_name string, n_rows bigint"
    )
