"""Tests that the scalable replacements for windows, percentiles and joins give the same results under skew."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight import Marketplace
from ordersight.operators import history, joins, ordering, quantiles, rollups
from ordersight.operators.facts import order_facts
from ordersight.operators.joins import lookup
from ordersight.operators.ordering import (
    SLICE,
    desc_nulls_last,
    asc_nulls_last,
    running_totals,
    with_rank,
    with_slices,
)
from ordersight.session import DEFAULT_SETTINGS
from ordersight.sources.schemas import SCHEMAS
from ordersight.sources.storage import local_table, materialize
from tests.comparison import assert_rows, physical_plan
from tests.measuring import measured

EVENT_SCHEMA = "id int, time int, seller string, product int, amount int"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Generate skewed events: about half share one seller and a third share one time value."""
    rng = random.Random(3)
    return [
        (
            event_id,
            rng.choice([7, None, rng.randrange(99)]),
            rng.choice(["hot", "hot", None, f"s{rng.randrange(40)}"]),
            rng.randrange(500),
            rng.choice([None, -1, 0, 2]),
        )
        for event_id in range(3_000)
    ]


def reference_running_totals(events: list[tuple]) -> list[tuple]:
    sums, result = Counter(), []
    for event in sorted(
        events, key=lambda event: (event[1] is None, event[1] or 0, event[0])
    ):
        group_keys = [(), (event[2],), (event[2], event[3])]
        result.append((*event, *[sums[key] for key in group_keys]))
        sums.update(dict.fromkeys(group_keys, event[4] or 0))
    return result


def sliced_running_totals(df, **options):
    scopes = {"all": [], "seller": ["seller"], "listing": ["seller", "product"]}
    return running_totals(
        df, [*asc_nulls_last("time"), "id"], {"sum": F.col("amount")}, scopes, **options
    )


def test_running_totals_match_reference(finely_sliced, events):
    assert_rows(
        sliced_running_totals(local_table(finely_sliced, events, EVENT_SCHEMA)),
        reference_running_totals(events),
    )


def test_settled_rows_count_toward_totals_but_are_excluded_from_output(
    finely_sliced, events
):
    totals_df = sliced_running_totals(
        local_table(finely_sliced, events, EVENT_SCHEMA), settled=F.col("time") < 50
    )
    assert_rows(
        totals_df,
        [
            row
            for row in reference_running_totals(events)
            if row[1] is None or row[1] >= 50
        ],
    )


def test_running_totals_split_hot_keys_and_times_across_partitions(
    finely_sliced, events
):
    totals_df = sliced_running_totals(local_table(finely_sliced, events, EVENT_SCHEMA))
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in totals_df.select(
            F.spark_partition_id(), "seller_sum"
        ).collect()
    )
    assert max(rows_per_partition.values()) <= len(events) / 15


def test_slice_size_accounts_for_row_width_and_sort_count(spark, events, monkeypatch):
    monkeypatch.setattr(ordering, "_MAX_SORTED_FIELDS", 60_000)
    extra_columns = {f"extra_{i}": F.col("id") for i in range(30)}
    totals_df = sliced_running_totals(
        local_table(spark, events, EVENT_SCHEMA).withColumns(extra_columns)
    )
    assert_rows(totals_df.drop(*extra_columns), reference_running_totals(events))
    rows_per_partition = Counter(
        row[0] for row in totals_df.select(F.spark_partition_id(), "*").collect()
    )
    assert max(rows_per_partition.values()) * len(totals_df.columns) * 3 <= 60_000


def test_history_audit_slice_size_stays_bounded_as_input_grows(spark, monkeypatch):
    sliced_dfs = []
    monkeypatch.setattr(ordering, "_MAX_SORTED_FIELDS", 12_000)
    monkeypatch.setattr(
        history,
        "with_slices",
        lambda *args: sliced_dfs.append(with_slices(*args)) or sliced_dfs[-1],
    )
    order_exprs = (
        "id AS order_id",
        "timestamp_ntz'2023-01-01' AS order_purchase_timestamp",
    )
    history_exprs = (
        "0L AS primary_seller_id",
        "id % 100 AS seller_n",
        "id AS primary_product_id",
        "0L AS product_n",
    )
    for n_orders in (1_000, 4_000):
        audit_df = history.history_audit(
            materialize(spark.range(n_orders).selectExpr(*order_exprs, *history_exprs))
        )
        assert_rows(
            audit_df,
            [("seller", n_orders, n_orders // 100 - 1), ("product", n_orders, 0)],
        )
        assert (
            max(Counter(row[SLICE] for row in sliced_dfs[-1].collect()).values()) <= 300
        )


@pytest.mark.parametrize("n_points", [20_000, 60_000])
@pytest.mark.parametrize("n_copies", [0, 20_000])
def test_zip_coordinates_bounds_rows_per_task_for_large_or_duplicated_input(
    spark, monkeypatch, n_points, n_copies
):
    monkeypatch.setattr(joins, "MAX_JOINED_ROWS", 2_000)
    # The first ten points appear twice. The extra duplicates repeat the first point, with latitude 0.0 or -0.0.
    points_df = (
        spark.range(n_points)
        .union(spark.range(10))
        .selectExpr("id % 10", "double(id div 10)")
    )
    duplicates_df = spark.range(n_copies).selectExpr(
        "0L", "if(id % 2 = 0, 1D, -1D) * 0D"
    )
    combined_df = points_df.union(duplicates_df).selectExpr(
        "*", "double('NaN') AS lng", "string(NULL) AS city", "'SP' AS state"
    )
    geolocation_df = materialize(combined_df.toDF(*SCHEMAS["geolocation"]))
    with measured(spark) as metrics:
        coordinates_df = materialize(rollups.zip_coordinates(geolocation_df))
    assert_rows(
        coordinates_df,
        [(prefix, (n_points // 10 - 1) / 2, None) for prefix in range(10)],
    )
    assert metrics.most_rows_shuffled_to_a_task <= 2_300


@pytest.mark.parametrize("n_slices", [2, 3, 16, 1_000])
def test_slices_follow_sort_order_and_are_non_empty(spark, n_slices):
    sliced_df = with_slices(spark.range(4_000), ["id"], 4_000, n_slices)
    slice_ids = [row[SLICE] for row in sorted(sliced_df.collect())]
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(n_slices))


def test_ranks_put_nulls_last_and_break_ties_by_code_point(finely_sliced):
    sorted_rows = [
        (math.inf, "x"),
        (0.5, ""),
        (0.5, '"'),
        (0.5, "Z"),
        (0.5, "a"),
        (0.5, "é"),
        (0.5, "ｚ"),
        (0.5, "𝐀"),
    ]
    sorted_rows += [(0.0, "a"), (-0.0, "b"), (0.0, "c"), (-math.inf, "x"), (None, "a")]
    df = local_table(finely_sliced, sorted_rows[::-1], "rate double, name string")
    ranked_df = with_rank(df, [*desc_nulls_last("rate"), "name"], "place")
    assert_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.fixture(scope="module")
def samples() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "long tail": rng.lognormal(size=20_000),
        "mostly one value": np.where(
            rng.random(9_000) < 0.9, 3.0, rng.normal(size=9_000)
        ),
        "few values": rng.integers(1, 6, 3_000).astype(float),
        "tiny": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([-4.0]),
    }


def make_measure_values(spark, samples):
    rows = [
        (name, value) for name, values in samples.items() for value in values.tolist()
    ]
    return materialize(local_table(spark, rows, "measure string, value double"))


def test_exact_quantiles_match_numpy_and_sort_only_a_small_subset(
    finely_sliced, samples, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        quantiles,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    probabilities = [0, 0.25, 0.5, 0.8, 1]
    result = quantiles.exact_quantiles(
        make_measure_values(finely_sliced, samples), probabilities
    ).collect()

    assert {row.measure: row.n for row in result} == {
        name: len(values) for name, values in samples.items()
    }
    for row in result:
        assert row.quantiles == pytest.approx(
            np.quantile(samples[row.measure], probabilities), rel=1e-12
        )
    assert (
        materialized_dfs[-1].groupBy("measure").count().agg(F.max("count")).first()[0]
        <= 400
    )


def test_exact_quantiles_do_not_interpolate_at_integer_positions(spark):
    values_df = local_table(
        spark, [("m", float(n * n)) for n in range(91)], "measure string, value double"
    )
    deciles = (
        quantiles.exact_quantiles(values_df, [step / 10 for step in range(11)])
        .first()
        .quantiles
    )
    assert deciles == [float((9 * step) ** 2) for step in range(11)]


def test_approximate_quantiles_stay_within_error_bound(spark, samples):
    probabilities = [0.25, 0.5, 0.75, 0.95]
    for row in quantiles.approximate_quantiles(
        make_measure_values(spark, samples).repartition(7), probabilities
    ).collect():
        values = samples[row.measure]
        for probability, estimate in zip(probabilities, row.quantiles):
            assert (values < estimate).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * row.n - 1


def test_lookup_against_large_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    for config_key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(config_key, value)
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id % 1000) AS zip"
    )
    dimension_df = session.range(1_800).groupBy(F.expr("id % 900").alias("zip")).count()

    joined_df = lookup(
        skewed_df.withColumn("zip", F.nullif("zip", F.lit(4))), dimension_df, "zip"
    )
    assert Counter(row["count"] for row in joined_df.collect()) == {
        2: 58_440,
        None: 1_560,
    }
    assert "skew=true" in physical_plan(joined_df)

    aggregated_df = joined_df.groupBy("zip").agg(F.sum(F.col("id") * F.col("count")))
    aggregated_df.collect()
    assert "skew=true" in physical_plan(aggregated_df)


def shuffle_partition_sizes(node) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffle_partition_sizes(node.executedPlan())
    if node_type == "ShuffleQueryStageExec":
        return [
            list(node.mapStats().get().bytesByPartitionId()),
            *shuffle_partition_sizes(node.plan()),
        ]
    if node_type.endswith("QueryStageExec"):
        return shuffle_partition_sizes(node.plan())
    children = node.children()
    return [
        sizes
        for i in range(children.size())
        for sizes in shuffle_partition_sizes(children.apply(i))
    ]


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins disabled and Spark's default AQE settings."""
    new_session = spark.newSession()
    for config_key in (
        name for name in DEFAULT_SETTINGS if name.startswith("spark.sql.adaptive")
    ):
        new_session.conf.unset(config_key)
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.shuffle.partitions", "16")
    return new_session


def shuffle_skew_ratio(executed_df) -> float:
    """Return the largest partition size in any shuffle divided by the largest per-shuffle mean partition size."""
    shuffles = shuffle_partition_sizes(executed_df._jdf.queryExecution().executedPlan())
    return max(map(max, shuffles)) / max(map(np.mean, shuffles))


def test_range_compaction_avoids_skew_for_single_group_with_hot_value(session):
    columns = (
        "'only' AS measure",
        "double(if(id % 3 = 0, 0, id)) AS value",
        "1 AS weight",
    )
    values_df = materialize(session.range(60_000, numPartitions=2).selectExpr(*columns))
    compacted_df = quantiles._compact_ranges(
        values_df, ["measure"], [Fraction(1, 2)], 60_000, 400
    )
    compacted_rows = compacted_df.collect()
    median = np.median(
        np.repeat(
            [row.value for row in compacted_rows],
            [row.weight for row in compacted_rows],
        )
    )
    assert median == np.median([i if i % 3 else 0 for i in range(60_000)])
    assert len(compacted_rows) < 2_000 and shuffle_skew_ratio(compacted_df) < 2


def test_fact_joins_avoid_skew_with_hot_and_null_join_keys(session):
    def make_table(name: str, n_rows: int, **column_exprs: str):
        schema = SCHEMAS[name]
        columns = [
            f"CAST({column_exprs.get(column, 'NULL')} AS {dtype}) AS {column}"
            for column, dtype in schema.items()
        ]
        return name, materialize(
            session.range(n_rows, numPartitions=2).selectExpr(*columns)
        )

    skewed_key = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    tables = [
        make_table("market_orders", 30_000, order_id="id", customer_id=skewed_key),
        make_table(
            "customers", 30_000, customer_id="id", customer_zip_code_prefix=skewed_key
        ),
        make_table(
            "order_items",
            30_000,
            order_id="id",
            order_item_id="1",
            price="1",
            product_id=skewed_key,
            seller_id=skewed_key,
        ),
        make_table(
            "products", 30_000, product_id="id", product_category_name=skewed_key
        ),
        make_table(
            "sellers", 30_000, seller_id="id", seller_zip_code_prefix=skewed_key
        ),
        make_table(
            "geolocation",
            30_000,
            geolocation_zip_code_prefix="id",
            geolocation_lat="1",
            geolocation_lng="1",
        ),
        make_table(
            "category_translation",
            30_000,
            product_category_name="id",
            product_category_name_english="'any'",
        ),
        make_table("order_payments", 30_000, order_id="id"),
        make_table("order_reviews", 30_000, order_id="id", review_seq="id"),
    ]
    facts_df = order_facts(Marketplace(session, **dict(tables)))
    actual_counts = Counter(
        (row.primary_category, row.customer_seller_distance_km)
        for row in facts_df.collect()
    )
    assert actual_counts == {("any", 0.0): 20_000, (None, None): 10_000}
    shuffles = shuffle_partition_sizes(facts_df._jdf.queryExecution().executedPlan())
    assert 10 < len(shuffles) < 20
    assert max(max(sizes) / np.mean(sizes) for sizes in shuffles) < 1.8
