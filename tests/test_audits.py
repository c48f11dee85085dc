"""Tests for referential integrity, adjusted effects and feature drift, using small synthetic marketplaces."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from ordersight import Marketplace, cli
from ordersight.jobs.audit import audit_foreign_keys
from ordersight.models.drift import feature_drift
from ordersight.operators import effects
from ordersight.operators.effects import DIMENSIONS, adjusted_effects
from ordersight.plans.diagnostics import queries
from ordersight.sources.storage import local_table, materialize
from tests.comparison import assert_rows
from tests.markets import write_market
from tests.measuring import measured


def test_audit_writes_full_orphan_rows_and_overwrites_previous_run(
    spark, awkward_dir, tmp_path
):
    assert cli.main(["audit", "--data", awkward_dir, "--output", str(tmp_path)]) == 0
    for foreign_key in pd.read_parquet(tmp_path / "audit" / "link_report").itertuples():
        orphans = pd.read_parquet(
            tmp_path
            / "audit"
            / "orphans"
            / f"{foreign_key.child_table}.{foreign_key.child_column}"
        )
        assert len(orphans) == foreign_key.n_orphan_rows
        assert (
            len({row[foreign_key.child_column] for row in orphans.row})
            == foreign_key.n_orphan_keys
        )

    payments = [
        {"order_id": order_id, "payment_value": 2.5}
        for order_id in ("a", "A", "A", "a ", "")
    ]
    orders = [{"order_id": "a"}, {"order_id": "b"}]
    data_dir = write_market(
        tmp_path / "data", market_orders=orders, order_payments=payments
    )
    report = audit_foreign_keys(Marketplace(spark, data_dir), f"{tmp_path}/audit")
    foreign_key = "order_payments", "order_id", "market_orders"
    assert_rows(report.where("n_orphan_rows > 0"), [(*foreign_key, 5, 0, 4, 3, 1, 2)])
    orphans = spark.read.parquet(f"{tmp_path}/audit/orphans/order_payments.order_id")
    assert_rows(
        orphans,
        [
            (*foreign_key, (order_id, None, None, 2.5))
            for order_id in ("A", "A", "a ", "")
        ],
    )
    assert pd.read_parquet(
        tmp_path / "audit" / "orphans" / "order_items.seller_id"
    ).empty


def test_seller_effect_controls_for_destination_state(spark):
    shipments = {
        ("far", "remote"): 900,
        ("far", "near"): 100,
        ("local", "remote"): 100,
        ("local", "near"): 900,
    }
    rows = [
        (*pair, n % 10 < (5 if "remote" in pair else 1))
        for pair, size in shipments.items()
        for n in range(size)
    ]
    facts_df = local_table(
        spark, rows, "seller string, state string, bad_review boolean"
    )
    actual = {
        row.group_id: row
        for row in adjusted_effects(facts_df, ["seller", "state"]).collect()
    }
    assert actual["far"].unadjusted_effect == pytest.approx(160 / 1_020)
    assert actual["far"].effect < 0.01 and actual["remote"].effect > 0.18


def test_adjusted_effects_converge_across_tiles_with_bounded_shuffle_per_group(
    spark, monkeypatch
):
    monkeypatch.setattr(effects, "_TILE_COMBINATIONS", 700, raising=False)
    dimensions = {
        "seller": "id div 60",
        "product": "id div 6",
        "category": "id div 6 % 7",
        "state": "nullif(id % 5, 0)",
    }
    columns = [f"string({expr}) AS {name}" for name, expr in dimensions.items()]
    facts_df = materialize(
        spark.range(6_000).selectExpr(
            *columns, "pmod(hash(id), 9) <= id % 5 AS bad_review"
        )
    )
    with measured(spark) as metrics:
        actual = (
            adjusted_effects(facts_df, list(dimensions))
            .toPandas()
            .set_index(["dimension", "group_id"])
            .effect
        )
    assert metrics.rows_shuffled < 50 * len(actual)

    orders = facts_df.toPandas()
    fitted = orders.bad_review.mean() + sum(
        orders[name].map(actual[name]).fillna(0) for name in dimensions
    )
    for name in dimensions:
        assert (
            (
                (orders.bad_review - fitted).groupby(orders[name]).sum() / 20
                - actual[name]
            )
            .abs()
            .lt(0.001)
            .all()
        )


def test_effects_are_zero_for_single_order_and_empty_for_empty_input(
    spark, one_order_dir, empty_dir
):
    expected = [
        ("primary_seller_id", "s", 1, 1, 0.0, 0.0),
        ("primary_product_id", "p", 1, 1, 0.0, 0.0),
    ]
    assert_rows(queries.adjusted_risk_effects(spark, one_order_dir), expected)
    assert_rows(queries.adjusted_risk_effects(spark, empty_dir), [])


def test_feature_drift_matches_hand_computed_values(spark):
    rows_by_month = {
        None: [(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, "c"), (math.nan, None)],
        1: [(1.0, "c"), (2.0000001, "b"), (3.0, "a"), (4.0, "a")],
        2: [(4.0, "A"), (9.0, "b")],
        3: [(None, None)],
    }
    rows = [
        ("test" if month else "train", month and datetime(2023, month, 5), *values)
        for month, month_rows in rows_by_month.items()
        for values in month_rows
    ]
    df = local_table(
        spark,
        rows,
        "split string, order_purchase_timestamp timestamp_ntz, price double, kind string",
    )
    expected = [("2023-01", name, 4, 0.0, 0.2, 0.0) for name in ("price", "kind")]
    expected += [("2023-02", name, 2, 0.0, 0.2, 0.75) for name in ("price", "kind")]
    expected += [("2023-03", name, 1, 1.0, 0.2, None) for name in ("price", "kind")]
    assert_rows(feature_drift(df, ["price", "kind"]), expected)
