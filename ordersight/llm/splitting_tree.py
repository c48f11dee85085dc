"""Assign exact block quotas to shards as a global shuffle would, using a tree of multivariate hypergeometric draws.

Each node holds a range of shards and a range of block slots for each source. It samples the left child's exact share
of its blocks without replacement and assigns the rest to the right child. Only counts are split, so no step reads a
block, and everything is expressed with built-in column functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frames import let

_LEVELS_PER_SHUFFLE = 6
# Appending to an array copies it, so each node accumulates its draws in batches of sources.
_SOURCES_PER_RUN = 256


def assign_slots_to_shards(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``slot`` below the ``quota`` of each ``source_index``.

    ``n_blocks`` is the sum of the quotas. Shard sizes differ by at most one block. All sources are collected into a
    single row, so the caller must limit the number of sources.
    """
    slot_range = F.struct(
        "source_index",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("count"),
    )
    nodes = quotas.where(F.col("quota") > 0).agg(
        F.sort_array(F.collect_list(slot_range)).alias("ranges")
    )
    nodes = nodes.select(
        F.lit(0).cast("long").alias("low"),
        F.lit(n_shards).cast("long").alias("high"),
        "ranges",
    )
    children = F.inline(_split_node(n_blocks, n_shards, seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).where(F.col("low") < F.col("high"))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(2**level, nodes.sparkSession.sparkContext.defaultParallelism), "low"
            )
    leaves = nodes.select(F.col("low").alias("shard"), F.inline("ranges"))
    return leaves.selectExpr(
        "shard", "source_index", "explode(sequence(first, first + count - 1)) AS slot"
    )


def sample_hypergeometric(
    good: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``total`` items.

    ``good`` is the number of successes in the population. The result is deterministic for a given ``seed``.
    Uses the Gumbel-max trick: pick the outcome with the highest log-probability plus Gumbel noise. Outcomes outside a
    window around the mean are skipped, since their combined probability is below 1e-21 by Hoeffding's bound.
    """
    mean = good / total * draws
    radius = 5 * F.sqrt(F.least(good, draws))
    lower_bound = F.greatest(F.lit(0), draws - (total - good), F.floor(mean - radius))
    upper_bound = F.least(good, draws, F.ceil(mean + radius))

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = F.struct(
            (acc["log_odds"] - F.log(-F.log(uniform))).alias("key"),
            outcome.alias("outcome"),
        )
        pmf_ratio = (
            (good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - good - draws + outcome + 1)
        )
        log_odds = acc["log_odds"] + F.log(pmf_ratio)
        return F.struct(
            log_odds.alias("log_odds"), F.greatest(acc["best"], candidate).alias("best")
        )

    initial_best = F.struct(F.lit(-math.inf).alias("key"), lower_bound.alias("outcome"))
    initial_state = F.struct(F.lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_best
    )["best"]["outcome"]


def _split_node(n_blocks: int, n_shards: int, seed: int) -> Column:
    """Split the node covering shards ``[low, high)`` into its two children."""
    low = F.col("low")
    high = F.col("high")
    middle = F.expr("(low + high) div 2")
    empty_array = F.array().cast("array<long>")

    def block_offset(shard: Column) -> Column:
        return F.call_function("div", shard * n_blocks, F.lit(n_shards))

    def sample_source(acc: Column, slots: Column) -> Column:
        source_seed = F.xxhash64(F.lit(seed), low, high, slots["source_index"])
        return let(
            sample_hypergeometric(
                slots["count"], acc["total"], acc["draws"], source_seed
            ),
            lambda n_drawn: F.struct(
                (acc["total"] - slots["count"]).alias("total"),
                (acc["draws"] - n_drawn).alias("draws"),
                F.concat(acc["drawn"], F.array(n_drawn)).alias("drawn"),
            ),
        )

    def sample_batch(acc: Column, start: Column) -> Column:
        updated = F.aggregate(
            F.slice("ranges", start, _SOURCES_PER_RUN),
            acc.withField("drawn", empty_array),
            sample_source,
        )
        return let(
            updated,
            lambda state: state.withField(
                "drawn", F.concat(acc["drawn"], state["drawn"])
            ),
        )

    def left_range(slots: Column, n_drawn: Column) -> Column:
        return slots.withField("count", n_drawn)

    def right_range(slots: Column, n_drawn: Column) -> Column:
        return slots.withField("first", slots["first"] + n_drawn).withField(
            "count", slots["count"] - n_drawn
        )

    def build_children(left_counts: Column) -> Column:
        def build_child(first_shard: Column, end_shard: Column, range_fn) -> Column:
            ranges = F.filter(
                F.zip_with("ranges", left_counts, range_fn),
                lambda slots: slots["count"] > 0,
            )
            return F.struct(
                first_shard.alias("low"),
                end_shard.alias("high"),
                ranges.alias("ranges"),
            )

        return F.array(
            build_child(low, middle, left_range), build_child(middle, high, right_range)
        )

    initial_state = F.struct(
        (block_offset(high) - block_offset(low)).alias("total"),
        (block_offset(middle) - block_offset(low)).alias("draws"),
        empty_array.alias("drawn"),
    )
    batch_starts = F.sequence(F.lit(1), F.size("ranges") + 1, F.lit(_SOURCES_PER_RUN))
    return let(
        F.aggregate(batch_starts, initial_state, sample_batch)["drawn"], build_children
    )
