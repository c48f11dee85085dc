"""Pack documents into variable-capacity training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum capacity (Ding et al., 2024). Pieces are placed longest first, each
into the open sequence with the tightest fit. If none has space, a new sequence is opened at the capacity with the
lowest cost per token that fits the piece. Finally, each sequence is resized to the cheapest capacity that fits its
contents (Crainic et al., 2011). Pieces are hash-partitioned into bounded-size shards that are packed independently;
only piece lengths are shuffled, not text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersight.llm.frames import (
    hash_bucket,
    join_salted,
    let,
    with_duplicate_index,
    row_key,
    with_salt,
    collect_salts,
    stage,
)
from ordersight.llm.text import word_count, words
from ordersight.operators.ordering import running_totals

DEFAULT_CAPACITIES = (512, 1024, 2048, 4096, 8192)


def training_cost(capacity: int) -> float:
    """Estimate the cost of one sequence in tokens: fixed overhead, token count, and attention at model width 4096."""
    return 64 + capacity + capacity**2 / (12 * 4096)


def pack_documents(
    docs: DataFrame,
    capacities: Sequence[int] = DEFAULT_CAPACITIES,
    cost_fn: Callable[[int], float] = training_cost,
    *,
    length: Column | None = None,
    within: Column | None = None,
    pieces_per_shard: int = 8_192,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence.

    Returns one row per piece: ``doc_id``; ``row_key`` and ``copy``, which identify the input row; ``start`` and
    ``n_tokens``, its token span; and ``sequence_id``, ``offset`` and ``capacity``, its placement.

    A document with no tokens (null or blank text, null or negative length) yields one row with 0 tokens and a null
    placement. Duplicate rows are packed separately, and null ids get no special handling. Length ties are broken by
    row identity, so the result does not depend on partitioning. All other columns are dropped.

    Args:
        cost_fn: Returns the cost of one sequence given its capacity.
        length: Token count of a document. Defaults to its word count.
        within: Grouping key, such as the shard of a mix. Only documents with equal keys (null-safe) share a sequence.
            Sequences are numbered in key order, and ``copy`` is numbered within each group.
        pieces_per_shard: Approximate number of pieces packed per task. Larger values slightly reduce padding.
    """
    if not capacities or min(capacities) < 1 or pieces_per_shard < 1:
        raise ValueError(
            "Give at least one capacity; capacities and pieces_per_shard must be positive."
        )
    costs = {capacity: cost_fn(capacity) for capacity in sorted(capacities)}
    max_capacity = max(capacities)
    size = F.greatest(
        (word_count() if length is None else length).cast("long"), F.lit(0)
    )
    group_cols = (
        [] if within is None else [F.struct(within.alias("value")).alias("group")]
    )
    doc_sizes = with_duplicate_index(
        docs.select(
            "doc_id", row_key().alias("row_key"), size.alias("size"), *group_cols
        )
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_capacity)
    )
    pieces = doc_sizes.withColumn("start", F.explode(starts))
    pieces = stage(
        pieces.withColumn(
            "n_tokens", F.least(F.col("size") - F.col("start"), F.lit(max_capacity))
        ).drop("size")
    )

    shards, n_shards = _assign_shards(pieces, pieces_per_shard)
    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, capacity long"
    )
    schema = StructType([*shards.drop("shard").schema, *placement_schema])
    grouped_by_shard = shards.repartitionById(n_shards, "shard").groupBy("shard")
    return grouped_by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, costs), schema
    )


def assemble_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Build sequences from ``docs`` and the word-based placements returned by :func:`pack_documents`.

    Returns ``sequence_id``, ``capacity``, ``n_tokens`` and ``pieces``: the piece texts ordered by offset, with
    words joined by single spaces.
    """
    salted = with_salt(placements.where(F.isnotnull("sequence_id")), ["copy"])
    spans = salted.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "n_tokens")).alias("spans"), collect_salts()
    )
    texts = (
        docs.select(row_key().alias("row_key"), "text")
        .dropDuplicates(["row_key"])
        .join(spans, "row_key")
    )

    def split_into_pieces(tokens: Column) -> Column:
        def extract_piece(span: Column) -> Column:
            span_tokens = F.slice(
                tokens, (span["start"] + 1).cast("int"), span["n_tokens"].cast("int")
            )
            return F.struct(
                span["start"].alias("start"),
                F.array_join(span_tokens, " ").alias("piece"),
            )

        return F.transform("spans", extract_piece)

    pieces = join_salted(
        salted,
        texts.select("row_key", "salts", F.inline(let(words(), split_into_pieces))),
        ["row_key", "start"],
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "piece")))["piece"]
    return pieces.groupBy("sequence_id", "capacity").agg(
        F.sum("n_tokens").alias("n_tokens"), sorted_pieces.alias("pieces")
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack positive lengths by best fit in input order, returning each item's bin, offset and final bin capacity."""
    placements, loads = [], []
    # Bit r of ``free_mask`` is set if a bin has r free slots, so the best fit is the lowest set bit >= ``length``.
    bins_by_free_space = defaultdict(list)
    free_mask = 0
    for length in lengths:
        if fit_mask := free_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        else:
            free_space = min(
                (size for size in costs if size >= length),
                key=lambda size: (costs[size] / size, -size),
            )
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        bins_by_free_space[free_space - length].append(bin_id)
        free_mask |= 1 << (free_space - length)

    capacities = [
        min(
            (size for size in costs if size >= load),
            key=lambda size: (costs[size], size),
        )
        for load in loads
    ]
    return [(bin_id, offset, capacities[bin_id]) for bin_id, offset in placements]


def _assign_shards(pieces: DataFrame, pieces_per_shard: int) -> tuple[DataFrame, int]:
    """Hash-partition pieces into shards. Each ``group`` gets dedicated shards in proportion to its size."""
    key_cols = "row_key", "copy", "start"
    if "group" not in pieces.columns:
        n_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)
        return pieces.withColumn("shard", hash_bucket(n_shards, *key_cols)), n_shards
    salted = with_salt(pieces, key_cols)
    groups = stage(
        salted.groupBy("group").agg(
            collect_salts(), F.ceil(F.count("*") / pieces_per_shard).alias("n")
        )
    )
    shard_offsets = running_totals(
        groups, ["group"], {"shards": F.col("n")}, {"earlier": []}, stored=True
    )
    shard = (
        (F.col("earlier_shards") + hash_bucket(F.col("n"), *key_cols))
        .cast("int")
        .alias("shard")
    )
    sharded = join_salted(salted, shard_offsets, ["group"]).select(
        *pieces.drop("group").columns, shard
    )
    return sharded, groups.agg(F.sum("n")).first()[0] or 1


def _pack_shard(shard: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in ("row_key", "copy", "start")),
    ]
    pieces = shard.sort_by(sort_keys)
    lengths = pieces["n_tokens"].to_numpy()
    placements = np.zeros((len(pieces), 3), np.int64)
    placements[lengths > 0] = np.reshape(
        pack_best_fit(lengths[lengths > 0].tolist(), costs), (-1, 3)
    )
    placements[:, 0] += pieces["shard"][0].as_py() << 32
    for name, values in zip(
        ("sequence_id", "offset", "capacity"), placements.T, strict=True
    ):
        pieces = pieces.append_column(name, pa.array(values, mask=lengths == 0))
    return pieces.drop_columns("shard")
