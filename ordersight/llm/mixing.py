"""Mix sources by target weight into evenly interleaved shards, using only built-in DataFrame functions.

Each source's documents are concatenated in random order and repeated until the source's target size is reached. That
stream is split into the source's exact quota of equal-sized *blocks*. A document is assigned to the block containing
its midpoint, so documents are never split. A splitting tree assigns each source's block slots to shards, a permutation
maps blocks to slots, and each shard is shuffled locally. All randomness comes from hashes of the rows and the seed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.frames import with_duplicate_index, row_key, stage
from ordersight.llm.splitting_tree import assign_slots_to_shards
from ordersight.llm.text import word_count

# Limits the size of the broadcast sources table and the rows of the splitting tree.
MAX_SOURCES = 50_000
# A prime larger than any block count, so modular multiplication by it permutes the blocks of any source.
_STRIDE = 10**18 + 3


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix. ``row_key`` and ``copy`` together identify an input row.

    Attributes:
        sources: ``source``, ``source_index``, ``n_docs``, ``source_size``, ``weight``, ``target`` and ``quota``.
        documents: one row per input row, with ``doc_id``, ``row_key``, ``copy``, ``size`` and its source's columns.
        draws: one row each time a document is sampled, with those columns plus ``epoch``, ``shard`` and ``position``.
        n_shards: the number of shards. Shard ids start at 0.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame
    n_shards: int


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name. The key ``None`` matches the null source."""
    by_name = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_name)).cast("array<string>"), F.lit(list(by_name.values()))
    )
    lookup = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(weight_map, F.col("source"))
    )
    return F.coalesce(lookup, F.lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with the null source last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        F.col("source_index") % len(weights),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    block_size: int = 8_192,
    blocks_per_shard: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan each document's sample count and shard positions. Texts are read once and never shuffled.

    A budget of ``total_share`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources; if all are capped,
    the mix is smaller. A source's sampled size is within half its largest document of the target, and the sample
    counts of its documents differ by at most one.

    A null source is treated as a separate source. Documents of size 0 (null or blank text, null or negative size) are
    never sampled, nor are sources with a null, negative or non-finite weight. Duplicate rows and rows with null ids are
    treated as ordinary documents. Documents longer than a block or a shard are not split. Empty input gives empty
    DataFrames. The plan does not depend on the input partitioning.

    Args:
        weight: the source weight, as an expression over ``source``, ``source_index``, ``n_docs`` and ``source_size``.
            For example :func:`weights_by_name`, or ``F.pow("source_size", 0.7)`` for temperature sampling.
        size: the document size expression. Defaults to the word count.
        block_size: the approximate size of a block.
    """
    if total_share < 0 or min(max_epochs, block_size, blocks_per_shard) < 1:
        raise ValueError(
            "total_share must not be negative, and epochs, block and shard sizes must be positive."
        )
    size = F.greatest(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    ).alias("size")
    source = F.col("source").cast("string").alias("source")
    doc_sizes = stage(
        with_duplicate_index(
            docs.select("doc_id", source, row_key().alias("row_key"), size)
        )
    )

    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = _allocate_source_targets(
        totals.limit(MAX_SOURCES + 1), weight, total_share, max_epochs
    )
    sources = stage(sources.withColumn("quota", F.ceil(F.col("target") / block_size)))
    n_sources, n_blocks = sources.agg(
        F.count("*"), F.coalesce(F.sum("quota"), F.lit(0))
    ).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"source has more than {MAX_SOURCES} values; group them first."
        )

    source_lookup = F.broadcast(sources.withColumnRenamed("source", "known_source"))
    documents = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("known_source"))
    ).drop("known_source")
    n_shards = max(math.ceil(n_blocks / blocks_per_shard), 1)
    # Force a sort-merge join: the optimizer estimates the size of the slots from the single row they are generated
    # from, and would otherwise broadcast them regardless of their actual size.
    slots = assign_slots_to_shards(sources, n_blocks, n_shards, seed).hint("merge")
    sharded_samples = _sample_document_epochs(documents, seed).join(
        slots, ["source_index", "slot"]
    )
    key_cols = "row_key", "copy", "epoch"
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(*key_cols, F.lit(seed)), *key_cols
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    return MixPlan(
        sources,
        documents,
        sharded_samples.select(*documents.columns, "epoch", "shard", position),
        n_shards,
    )


def apply_mix(docs: DataFrame, plan: MixPlan, *, with_places: bool = True) -> DataFrame:
    """Sample ``docs`` according to the plan built for them, with one partition per shard, sorted by position.

    If ``with_places`` is set, append ``shard``, ``position`` and ``epoch``, replacing any columns with those names.
    """
    # Use positional aliases so that input column names cannot collide with the plan's columns.
    aliases = {f"column_{index}": name for index, name in enumerate(docs.columns)}
    # Pack the columns into a struct. With the key next to the columns it hashes, the optimizer would infer a
    # constraint for every subset of the aliases.
    packed = docs.select(
        F.struct("*").alias("row"), row_key().alias("row_key")
    ).dropDuplicates(["row_key"])
    unique_rows = packed.select("row_key", "row.*").toDF("row_key", *aliases)
    # Group the positions so that each row is shuffled to a shard only once, however often it is repeated there.
    positions = plan.draws.groupBy("row_key", "shard").agg(
        F.collect_list(F.struct("position", "epoch")).alias("places")
    )
    sharded = unique_rows.join(positions, "row_key").repartitionById(
        plan.n_shards, F.col("shard").cast("int")
    )
    exploded = sharded.select(*aliases, "shard", F.inline("places"))
    placement_cols = ("shard", "position", "epoch") if with_places else ()
    data_cols = [
        F.col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in placement_cols
    ]
    return exploded.sortWithinPartitions("shard", "position").select(
        *data_cols, *placement_cols
    )


def _allocate_source_targets(
    totals: DataFrame, weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate target sizes by water-filling: each target is the smaller of ``level * weight`` and the source's cap.

    Sources saturate in order of cap-to-weight ratio. Assuming that only the first k are saturated gives a lower bound
    on the level, which is exact for some k, so the true level is the maximum over all k.
    """
    all_rows = Window.partitionBy(F.lit(0))
    indexed = totals.withColumn(
        "source_index",
        F.row_number().over(all_rows.orderBy(F.asc_nulls_last("source"))) - 1,
    )
    raw_weight = weight.cast("double")
    weighted = indexed.withColumn(
        "weight",
        F.when((raw_weight > 0) & (raw_weight < math.inf), raw_weight).otherwise(0.0),
    )

    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    saturation_level = F.try_divide(cap, F.col("weight"))
    saturated_size = (
        F.sum(cap).over(all_rows.orderBy(saturation_level, "source_index")) - cap
    )
    remaining_weight = F.sum("weight").over(
        all_rows.orderBy(saturation_level.desc(), F.desc("source_index"))
    )
    budget = F.sum("source_size").over(all_rows) * float(total_share)
    levels = weighted.withColumn(
        "level", F.try_divide(budget - saturated_size, remaining_weight)
    )
    target = F.least(cap, F.max("level").over(all_rows) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def _sample_document_epochs(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``epoch`` in which a document's midpoint is below the target, with its block's ``slot``."""
    # Compute the cumulative sum in two levels, each over about sqrt(n_docs) rows, to avoid skew from large sources.
    hashed = documents.where(F.col("size") > 0).withColumn(
        "lot", F.xxhash64(F.lit(seed), "row_key", "copy")
    )
    hashed = hashed.withColumn("run", F.pmod("lot", F.ceil(F.sqrt("n_docs"))))
    run_sizes = hashed.groupBy("source_index", "run").agg(F.sum("size").alias("size"))
    run_start = F.sum("size").over(
        Window.partitionBy("source_index").orderBy("run")
    ) - F.col("size")
    offsets = hashed.join(
        run_sizes.select("source_index", "run", run_start.alias("run_start")),
        ["source_index", "run"],
    )
    end_in_run = F.sum("size").over(
        Window.partitionBy("source_index", "run").orderBy("lot", "row_key", "copy")
    )
    offsets = offsets.withColumn(
        "middle", F.col("run_start") + end_in_run - F.col("size") / 2
    )

    n_epochs = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    samples = offsets.withColumn(
        "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    )
    relative_offset = (F.col("epoch") * F.col("source_size") + F.col("middle")) / F.col(
        "target"
    )
    block_index = F.least(F.floor(relative_offset * F.col("quota")), F.col("quota") - 1)
    slot = F.pmod(
        block_index.cast("decimal(17, 0)") * _STRIDE
        + F.xxhash64(F.lit(seed), "source_index"),
        "quota",
    )
    return samples.withColumn("slot", slot.cast("long"))
