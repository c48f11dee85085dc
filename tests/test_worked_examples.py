"""Tests with hand-computed expected results on both sides of each threshold, independent of the SQL queries."""

import math
from datetime import datetime, timedelta

import pytest
from ordersight.models.baselines import smoothing_sweep
from ordersight.operators import history, rollups
from ordersight.operators.facts import PURCHASED
from ordersight.sources.storage import local_table
from tests.comparison import assert_rows

SCORECARD_SCHEMA = "entity_type string, entity_id string, n_orders bigint, bad_review_count bigint, bad_review_rate double"


def day(offset: float) -> datetime:
    return datetime(2023, 1, 1) + timedelta(days=offset)


def orders(n_orders: int, n_bad: int, **columns) -> list[dict]:
    """Build `n_orders` reviewed orders, plus one unreviewed order that must not be counted."""
    return [{"bad_review": i < n_bad, **columns} for i in range(n_orders)] + [columns]


def make_scorecards(spark, rows):
    return local_table(
        spark, [(*row, row[3] / row[2]) for row in rows], SCORECARD_SCHEMA
    )


@pytest.fixture(scope="module")
def taxonomy(spark):
    return local_table(
        spark,
        [(1, "late"), (3, "wrong"), (4, "broken")],
        "category_id bigint, category_name string",
    )


def make_purchase(
    customer_unique_id: str,
    day_offset: float,
    order_value: float | None = 1.0,
    bad_review: bool | None = False,
) -> dict:
    return {
        "customer_unique_id": customer_unique_id,
        PURCHASED: day(day_offset),
        "order_value": order_value,
        "bad_review": bad_review,
    }


def test_payment_totals_select_payment_type_by_row_count_not_amount(spark):
    rows = [
        ("a", "card", 6, 90.0),
        ("a", "voucher", 1, 5.0),
        ("a", "voucher", 1, 5.0),
        ("a", None, None, 1.0),
    ]
    rows += [("b", "slip", 1, 2.0), ("b", "card", 0, None), ("c", None, None, None)]
    schema = "order_id string, payment_type string, payment_installments int, payment_value double"
    payments_df = local_table(spark, rows, schema)
    expected = [
        ("a", 101.0, 6, 2, "voucher"),
        ("b", 2.0, 1, 2, "card"),
        ("c", 0.0, None, 0, None),
    ]
    assert_rows(rollups.payment_totals(payments_df), expected)


def make_complaints(counts_by_category: dict[int, int], **columns) -> list[dict]:
    return [
        {"category_id": category_id, **columns}
        for category_id, n in counts_by_category.items()
        for _ in range(n)
    ]
