"""Estimate the effects of seller, product, category and buyer state on the bad-review rate, controlling for each other.

This is a ridge regression with one effect per group. The number of effects grows with sellers and products, so they
stay in a table. The normal equations are solved with the conjugate gradient variant of Chronopoulos and Gear (1989),
which needs one matrix-vector product and one aggregation per iteration. Each matrix entry counts the orders that two
groups share.

The matrix is never materialized. Observed group combinations are sorted and packed into *tiles*, and a group has at
most one *slot* (the ``seat`` column) per tile. Most sellers and products have a single slot, while a state has one in
every tile. Tiles and effects are bucketed and never reshuffled, so an iteration shuffles only one value to each slot
and one back.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.numeric import SMOOTHING_STRENGTH, rate, total
from ordersight.operators.ordering import slice_count
from ordersight.sources.sorted_tables import write_buckets
from ordersight.sources.storage import OwnedFolders, materialize, create_scratch_folder

# Pickle the NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = (
    "primary_seller_id",
    "primary_product_id",
    "primary_category",
    "customer_state",
)

_MAX_ITERATIONS = 1_000
_TILE_COMBINATIONS = 10_000
# A slot ID holds the tile ID in its high bits and the group's index within the tile in this many low bits.
_LOCAL_INDEX_BITS = 32


def adjusted_effects(
    facts: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    strength: float = SMOOTHING_STRENGTH,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate the ``effect`` per ``dimension`` and non-null ``group_id`` from the reviewed orders of a stored table.

    An order's fitted rate is the overall rate plus the effects of its groups. The effects minimize the squared error
    plus an L2 penalty weighted by ``strength``. ``unadjusted_effect`` is the estimate when all other dimensions are
    ignored. Every eigenvalue of the system is at least ``strength``, so iteration stops once the residual guarantees
    that every effect is within ``tolerance`` of the exact solution.
    """
    if len(dimensions) < 2 or strength <= 0 or tolerance <= 0:
        raise ValueError(
            "Give at least two dimensions, and a positive strength and tolerance."
        )
    orders = facts.where(F.isnotnull("bad_review"))
    names = [F.concat(F.lit(f"{i}:"), F.col(name)) for i, name in enumerate(dimensions)]
    order_groups = orders.select(
        "bad_review", F.explode(F.array_compact(F.array(*names))).alias("group")
    )
    excess = (
        F.col("n_bad") - F.col("n_orders") * orders.agg(rate("bad_review")).scalar()
    )
    groups = order_groups.groupBy("group").agg(
        F.count("*").alias("n_orders"), F.count_if("bad_review").alias("n_bad")
    )
    groups = groups.withColumns(
        {"excess": excess, "diagonal": F.col("n_orders") + float(strength)}
    )

    n_buckets = slice_count(facts.sparkSession, orders.count())
    tiles = _tiles(orders, names, n_buckets)
    groups = materialize(groups.join(_index_group_slots(tiles), "group"))
    effects = _solve_effects(
        groups, tiles.drop("groups"), n_buckets, strength, strength * tolerance
    )
    dimension_index = F.substring_index("group", ":", 1)
    return groups.join(effects, "key").select(
        F.get(F.lit(list(dimensions)), dimension_index.cast("int")).alias("dimension"),
        F.substr("group", F.length(dimension_index) + 2).alias("group_id"),
        "n_orders",
        "n_bad",
        (F.col("excess") / F.col("diagonal")).alias("unadjusted_effect"),
        "effect",
    )


def _tiles(orders: DataFrame, names: list[Column], n_parts: int) -> DataFrame:
    """Build one row per ``tile``: its ``groups``, each combination's indices into them (``places``) and ``counts``."""
    columns = [f"group_{i}" for i in range(len(names))]
    combinations = orders.select(*names).toDF(*columns).groupBy(*columns).count()
    sorted_combinations = combinations.repartitionByRange(
        n_parts, *columns
    ).sortWithinPartitions(*columns)
    pack = partial(_pack_tiles, n_parts=n_parts)
    schema = "tile long, groups array<string>, places binary, counts binary"
    return materialize(
        sorted_combinations.withColumn("part", F.spark_partition_id()).mapInArrow(
            pack, schema
        )
    )


def _pack_tiles(
    batches: Iterator[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode combinations into tiles. Nulls get the index after the last group, whose value is always 0."""
    size = _TILE_COMBINATIONS
    for tile_index, rows in enumerate(
        batch.slice(i, size) for batch in batches for i in range(0, len(batch), size)
    ):
        *names, counts, partition_ids = rows.columns
        encoded = pa.concat_arrays(names).dictionary_encode()
        n_groups = len(encoded.dictionary)
        yield pa.record_batch(
            {
                "tile": [tile_index * n_parts + partition_ids[0].as_py()],
                "groups": pa.ListArray.from_arrays([0, n_groups], encoded.dictionary),
                "places": [encoded.indices.fill_null(n_groups).to_numpy().tobytes()],
                "counts": [counts.to_numpy().tobytes()],
            }
        )


def _index_group_slots(tiles: DataFrame) -> DataFrame:
    """Collect the slot IDs (``seats``) of each ``group``. The lowest is also its ``key``, far shorter than its name."""
    slot_id = F.shiftleft("tile", _LOCAL_INDEX_BITS) + F.col("place")
    slots = tiles.select("tile", F.posexplode("groups").alias("place", "group"))
    return slots.groupBy("group").agg(
        F.min(slot_id).alias("key"), F.collect_list(slot_id).alias("seats")
    )


def _multiply_matrix_vector(
    vector: DataFrame, tiles: DataFrame, n_buckets: int
) -> DataFrame:
    """Compute the matrix-vector ``product`` from each group's ``key``, ``seats`` and ``value``, partitioned by key."""
    slots = vector.select(F.explode("seats").alias("seat"), "key", "value")
    partitioned = slots.withColumn(
        "tile", F.shiftright("seat", _LOCAL_INDEX_BITS)
    ).repartition(n_buckets, "tile")
    tile_values = partitioned.groupBy("tile").agg(
        F.collect_list(F.struct(*slots.columns)).alias("values")
    )
    joined = tiles.join(tile_values.hint("merge"), "tile").select(
        "values", "places", "counts"
    )
    partial_products = joined.mapInArrow(
        _tile_products, "key long, product double"
    ).repartition(n_buckets, "key")
    return partial_products.groupBy("key").agg(F.sum("product").alias("product"))


def _tile_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each slot's partial product by summing the values of all groups on each of its orders."""
    for batch in batches:
        for slots, packed_indices, packed_counts in zip(*batch.columns, strict=True):
            _, keys, values = (
                column.to_numpy() for column in slots.values.sort(by="seat").flatten()
            )
            counts = np.frombuffer(packed_counts.as_py(), np.int64)
            indices = np.frombuffer(packed_indices.as_py(), np.int32).reshape(
                -1, len(counts)
            )
            weighted_sums = counts * np.append(values, 0.0)[indices].sum(axis=0)
            products = np.bincount(
                indices.ravel(), np.tile(weighted_sums, len(indices))
            )
            yield pa.record_batch({"key": keys, "product": products[: len(keys)]})


def _solve_effects(
    groups: DataFrame,
    tiles: DataFrame,
    n_buckets: int,
    strength: float,
    residual_tol: float,
) -> DataFrame:
    """Solve for each group's ``effect`` using conjugate gradients with a Jacobi (diagonal) preconditioner.

    Only the latest iteration's state is kept in storage.
    """
    spark = groups.sparkSession
    scaled_residual = F.col("residual") / F.col("diagonal")
    zeros = [F.lit(0.0).alias(name) for name in ("effect", "direction", "image")]
    state = groups.select(
        "key", "seats", "diagonal", F.col("excess").alias("residual"), *zeros
    )
    sums = [
        total(F.col("residual") ** 2),
        total(F.col("residual") * scaled_residual),
        total(F.col("product") * scaled_residual),
    ]
    checkpoints = OwnedFolders(spark)
    scratch_dir = create_scratch_folder(spark)
    prev_gamma = math.inf
    alpha = 1.0
    tiles = write_buckets(
        tiles.repartition(n_buckets, "tile"), f"{scratch_dir}/tiles", "tile", n_buckets
    )
    for iteration in range(_MAX_ITERATIONS):
        products = _multiply_matrix_vector(
            state.withColumn("value", scaled_residual), tiles, n_buckets
        )
        state = state.join(products.hint("merge"), "key").withColumn(
            "product", F.col("product") + strength * scaled_residual
        )
        checkpoints.add(f"{scratch_dir}/{iteration}")
        state = write_buckets(state, f"{scratch_dir}/{iteration}", "key", n_buckets)
        checkpoints.remove([f"{scratch_dir}/{iteration - 1}"])
        squared_norm, gamma, curvature = state.agg(*sums).first()
        if squared_norm <= residual_tol**2:
            return state.select("key", "effect")

        beta, prev_gamma = gamma / prev_gamma, gamma
        alpha = gamma / (curvature - beta * gamma / alpha)
        direction = scaled_residual + beta * F.col("direction")
        matvec = F.col("product") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * matvec,
        }
        state = state.withColumns(
            {"direction": direction, "image": matvec, **updates}
        ).drop("product")
    raise ArithmeticError(f"The effects did not settle in {_MAX_ITERATIONS} steps.")
