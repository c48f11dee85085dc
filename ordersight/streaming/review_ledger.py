"""Convert a stream of late, duplicate and updated reviews into additive deltas.

The latest review of each order is kept in Spark's state store. A batch reads and writes only the entries it affects.
Spark versions the state by batch, so a replayed batch starts from the same state and emits the same deltas.
"""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordersight.functions import outcomes
from ordersight.sources.storage import (
    read_commit_metadata,
    is_committed,
    local_table,
    mark_committed,
)
from ordersight.streaming.micro_batches import checkpoint_path

EXPECTED_ORDERS_SETTING = "spark.ordersight.expectedOrders"
# Passing a state entry to Python takes milliseconds regardless of size, so orders are hashed into groups (``cell``).
ORDERS_PER_STATE_GROUP = 256

_REVIEW_SCHEMA = "order_id string, review_seq bigint, n_reviewed bigint, n_bad bigint"
_STATE_SCHEMA = "order_id array<string>, review_seq array<bigint>, n_reviewed array<tinyint>, n_bad array<tinyint>"
_CORRECTION_SCHEMA = "order_id string, n_reviewed bigint, n_bad bigint"


class ReviewLedger:
    """Tracks the latest review outcome per order, including unknown orders, for the streaming job in ``folder``.

    The number of state groups is fixed on the first run. It is derived from the larger of the ``orders`` row count and
    ``spark.ordersight.expectedOrders``, so a new marketplace can use that setting to allow for growth.
    """

    def __init__(self, orders: DataFrame, folder: str):
        spark = orders.sparkSession
        path = f"{folder}/review_ledger"
        if not is_committed(spark, path):
            n_orders = max(
                orders.count(), int(spark.conf.get(EXPECTED_ORDERS_SETTING, "0")), 1
            )
            mark_committed(
                spark, path, {"n_cells": math.ceil(n_orders / ORDERS_PER_STATE_GROUP)}
            )
        self.n_cells = read_commit_metadata(spark, path)["n_cells"]
        self._spark = spark
        self._checkpoint = checkpoint_path(folder)

    def standing(self, n_batches: int) -> DataFrame:
        """Read each order's cumulative deltas after the first ``n_batches`` batches from the state store."""
        if not n_batches:
            return local_table(self._spark, [], _CORRECTION_SCHEMA)
        state_df = self._spark.read.load(
            self._checkpoint, "statestore", batchId=n_batches - 1
        )
        return state_df.select("value.groupState.*").selectExpr(
            "inline(arrays_zip(order_id, n_reviewed, n_bad))"
        )

    def corrections(self, reviews: DataFrame) -> DataFrame:
        """Return a stream of per-batch deltas (-1, 0 or 1) to each order's ``n_reviewed`` and ``n_bad``."""

        # Both functions are nested so that executors can run them without importing this package.
        def deduplicate_reviews(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            """Keep each order's latest review per batch to limit skew; stateful operators have no map-side combine."""
            return (
                pdf.sort_values("review_seq").drop_duplicates("order_id", keep="last")
                for pdf in batches
            )

        def update_state(
            _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = (
                {review[0]: review for review in zip(*state.get, strict=True)}
                if state.exists
                else {}
            )
            updates = {}
            for pdf in batches:
                for review in zip(
                    *[pdf[name].tolist() for name in pdf.columns[:-1]], strict=True
                ):
                    latest = updates.get(review[0]) or previous.get(review[0])
                    if latest is None or review[1] > latest[1]:
                        updates[review[0]] = review
            if updates:
                state.update(
                    tuple(map(list, zip(*(previous | updates).values(), strict=True)))
                )
            deltas = []
            for order_id, _, n_reviewed, n_bad in updates.values():
                *_, prev_reviewed, prev_bad = previous.get(order_id, (0, 0))
                if (n_reviewed, n_bad) != (prev_reviewed, prev_bad):
                    deltas.append(
                        (order_id, n_reviewed - prev_reviewed, n_bad - prev_bad)
                    )
            if deltas:
                yield pd.DataFrame(deltas, columns=["order_id", "n_reviewed", "n_bad"])

        is_bad = outcomes.bad_review()
        counts = {
            "n_reviewed": is_bad.isNotNull().cast("bigint"),
            "n_bad": is_bad.eqNullSafe(True).cast("bigint"),
        }
        return (
            reviews.withColumns(counts)
            .select("order_id", "review_seq", *counts)
            .dropna()
            .mapInPandas(deduplicate_reviews, _REVIEW_SCHEMA)
            .withColumn("cell", F.pmod(F.xxhash64("order_id"), F.lit(self.n_cells)))
            .groupBy("cell")
            .applyInPandasWithState(
                update_state,
                _CORRECTION_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
